"""Personal data (PII) detection using built-in Spark functions, in one pass without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums verify
them, and context words raise or lower their score. Entity types that look like any other number
start below the default threshold, so they are reported only when a context word supports them.

The patterns use lookarounds and possessive quantifiers so that Java matches them in linear time
and without recursion, even on a run of a million letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.columns import let, mask_spans, cumulative_sums

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.1
# Context words that suggest a span does not refer to a real person.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "version",
    "serial",
    "isbn",
)

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of personal data.

    ``sign`` is a cheap prefilter regex that must match every text containing a ``pattern`` match.
    ``confirm`` validates a matched string. ``score`` is a valid match's base score, before context
    adjustments.
    """

    kind: str
    sign: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(
        F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0), luhn_value
    )
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN, with or without spaces, has valid check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    characters = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.aggregate(characters, F.lit(0), update_remainder) == 1


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(number: Column) -> Column:
    return F.regexp_count(number, F.lit("[0-9]")).between(8, 15)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000$")


def _digit_run_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for digits, optionally grouped by spaces or hyphens, not part of a longer run."""
    return rf"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}(?![ -]?[0-9])"


def _iban_pattern() -> str:
    patterns = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return (
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"
    )


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "mobile",
    "call",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)

# Entity types identifiable by format alone: context never lowers them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        F.isnotnull,
        0.7,
        ("email", "e-mail", "mail", "contact", "courriel", "kontakt", "correo"),
    ),
    Recognizer(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.6,
        ("ip", "address", "host", "client", "login", "adresse", "dirección"),
    ),
    Recognizer(
        "card", "[0-9]", _digit_run_pattern(16, 19), passes_luhn, 0.7, _CARD_WORDS
    ),
    Recognizer(
        "phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, 0.6, _PHONE_WORDS
    ),
)

DEFAULT_RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[A-Z][0-9]",
        _iban_pattern(),
        passes_mod_97,
        0.7,
        ("iban", "account", "bank", "transfer", "compte", "konto", "cuenta"),
    ),
    Recognizer(
        "short_card",
        "[0-9]",
        _digit_run_pattern(13, 15),
        passes_luhn,
        0.35,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_valid_ssn,
        0.35,
        ("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        "[.-][0-9]",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        F.isnotnull,
        0.3,
        _PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``, an array of ``kind``, ``start``, ``end`` and ``score`` structs.

    Offsets are zero-based code point positions in ``text``, with an exclusive end. Spans are ordered
    by recognizer, then by start. Matches of each type are leftmost and non-overlapping; a match that
    fails validation is dropped without searching inside it. Null and empty texts have no spans, and
    long texts are not truncated. Ids are unused, so they may be null or duplicated. Other columns
    are preserved, but an existing ``personal_data`` column is overwritten.
    """
    return docs.withColumn("personal_data", _find_all_spans(recognizers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with ``[KIND]``."""
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", mask_spans(text, _find_all_spans(recognizers, min_score))
    )


def _find_all_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    def apply_recognizers(text: Column) -> Column:
        return F.concat(
            *(
                F.coalesce(_find_spans(text, recognizer), F.array())
                for recognizer in recognizers
            )
        )

    spans = let(F.col("text").cast("string"), apply_recognizers)
    return F.filter(spans, lambda span: span.score >= min_score)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans for one recognizer, with null for each match that fails validation.

    Spark does not return match offsets, so they are derived from the lengths of the matches and of
    the gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_with_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), span)

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(cumulative_sums(offset_deltas), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(text.rlike(recognizer.sign), let(candidates, locate_matches))


def _score_with_context(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_length = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        "\n", F.right(text_before, context_length), F.left(text_after, context_length)
    )

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
        return context.rlike(pattern).cast("int") if words else F.lit(0)

    adjustment = SUPPORT * contains_any(recognizer.context) - DOUBT * contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 4)
