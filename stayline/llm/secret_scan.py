"""Scan texts for credentials in a single pass, without a shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. A rule's regex runs only at its
keyword hits, anchored there, and a match must then pass the rule's validation, such as a checksum.
Additional rules therefore add almost no cost on ordinary text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayline.llm.columns import mask_spans
from stayline.llm.secret_rules import DEFAULT_RULES, SecretRule
from stayline.llm.tables import unique_column_name
from stayline.llm.tasks import ship_library

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretScanner:
    """Match secret rules using one keyword automaton per ``folding`` translation table."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern) for rule in rules]
        self.automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self.automata[rule.folding]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (len(keyword), rule_index))
                )
        for automaton in self.automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start and then rule order."""
        ascii_bytes = text.encode("ascii", "replace")
        hits = sorted(
            (last_index + 1 - length, rule_index)
            for folding, automaton in self.automata.items()
            for last_index, entries in automaton.iter(
                ascii_bytes.translate(folding).decode()
            )
            for length, rule_index in entries
        )
        ascii_text = ascii_bytes.decode()
        spans = []
        resume_offsets = [0] * len(self.rules)
        for start, rule_index in hits:
            if start < resume_offsets[rule_index]:
                continue
            if match := self.patterns[rule_index].match(ascii_text, start):
                resume_offsets[rule_index] = match.end()
                if self.rules[rule_index].confirm(match):
                    spans.append((self.rules[rule_index].kind, start, match.end()))
        return spans


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    rule order. Spans of one kind are the leftmost non-overlapping matches; different kinds may
    overlap. Null and empty texts have no spans, and long texts are scanned in full. Ids are unused,
    so they may be null or duplicated. An existing ``secrets`` column is replaced; all other columns
    are preserved.
    """
    return docs.withColumn("secrets", _scan_secret_spans(docs, rules))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``[KIND]``."""
    spans_column = unique_column_name(docs, "secrets")
    masked = mask_spans(F.col("text").cast("string"), F.col(spans_column))
    return (
        docs.withColumn(spans_column, _scan_secret_spans(docs, rules))
        .withColumn("text", masked)
        .drop(spans_column)
    )


def _scan_secret_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> Column:
    ship_library(docs.sparkSession)

    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        return pa.array([scanner.scan(text.as_py() or "") for text in texts], _SPANS)

    valid_text = F.make_valid_utf8(F.col("text").cast("string"))
    return F.arrow_udf(scan, from_arrow_type(_SPANS))(valid_text)
