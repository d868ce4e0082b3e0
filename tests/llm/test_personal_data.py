"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from stayline.llm import queries
from stayline.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    read_sample_column,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = (
        digit * (pos % 2 + 1)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_spans(rows):
    return [[span[:3] for span in row.personal_data] for row in rows]


def test_linear_time_patterns_match_reference(table):
    rng = random.Random(5)
    parts = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "_",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "é",
        "😀",
    ]
    parts += [
        "0",
        "7",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "4111",
        "4111 1111 1111 1111",
        "5550100",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4_000)]
    actual = find_personal_data(
        table("text string", *texts), CORE_RECOGNIZERS
    ).collect()
    assert extract_spans(actual) == list(map(plain_spans, texts))


def test_validates_checksums_and_adjusts_score_by_context(table):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.7)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "4111-1111-1111-1111": [("card", 0.7)],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "discard 4111-1111-1111-1111, a dummy": [("card", 0.6)],
        "Visa 4111-1111-1111-1112": [],
        "card" + " " * 40 + "4111111111111111": [("card", 0.7)],
        "378282246310005": [],
        "378282246310005 is my Amex": [("short_card", 0.65)],
        "part 123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "TÉLÉPHONE (202) 555-0100": [("local_phone", 0.6)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = find_personal_data(table("text string", *cases)).collect()
    assert {
        row.text: [(s.kind, s.score) for s in row.personal_data] for row in actual
    } == cases


def test_long_runs_avoid_stack_overflow_and_quadratic_time(table):
    runs = ["1" * 500_000, "1 " * 250_000, "a" * 500_000, "1." * 3 + "9" * 500_000]
    texts = [f"{run} x me@host.test" for run in runs] + [
        "a@" + "b." * 200_000,
        "a@b.c " * 20_000,
    ]
    actual = find_personal_data(table("text string", *texts)).collect()
    assert [len(row.personal_data) for row in actual] == [1, 1, 1, 1, 1, 20_000]
    assert all(row.personal_data[-1].end >= len(row.text) - 1 for row in actual)


def test_find_and_mask_handle_edge_cases(table):
    texts = [
        None,
        "",
        "😀 me@host.test, +1 202 555 0100",
        "😀 me@host.test, +1 202 555 0100",
        "plain",
    ]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *zip([1, 2, 3, 3, None], texts))
    )
    actual = find_personal_data(docs_df.selectExpr("*", "1 AS personal_data")).collect()
    assert extract_spans(actual) == list(map(plain_spans, texts))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.collect()] == [
        None,
        "",
        *["😀 [EMAIL], [PHONE]"] * 2,
        "plain",
    ]
    assert find_personal_data(table(DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference(spark, larger_folder):
    def build_expected_row(spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    texts = read_sample_column(larger_folder, "documents", "doc_id", "text")
    result_df = queries.personal_data_findings(spark, larger_folder).drop(
        "spans", "top_score"
    )
    assert collect_by_id(result_df) == {
        doc_id: build_expected_row(plain_spans(text)) for doc_id, text in texts.items()
    }
