from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stayline.llm import queries, repeats
from stayline.llm.repeats import remove_repeated_substrings
from stayline.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    make_random_text,
    read_sample_column,
    with_conflicting_columns,
)


def reference_repeat_removal(texts, min_length=200):
    def iter_windows(data):
        return (
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        )

    def remove_repeats(data):
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(iter_windows(data)):
            if window_counts[window] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        cleaned = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        return (
            len(data),
            [match.span() for match in re.finditer(b"x+", repeat_mask)],
            cleaned,
        )

    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    return {doc_id: remove_repeats(data) for doc_id, data in encoded.items()}


@pytest.mark.parametrize("depth", [1, 7, 8, 33, 200])
def test_sorts_suffixes_and_flags_ties(depth):
    rng = random.Random(depth)
    base = rng.choices(b"\x00a\xff", k=260)
    variants = [
        [rng.randrange(256) if rng.random() < 0.004 else b for b in base]
        for _ in range(12)
    ]
    text = b"".join(map(bytes, variants)) + bytes(400) + rng.randbytes(300) * 2
    starts = rng.sample(range(len(text) - depth + 1), len(text) - depth + 1)
    buckets = [starts[:1], starts[1:900], starts[900:]]
    order, ties = sort_suffixes(
        text, np.array(starts), np.array(list(map(len, buckets))), depth
    )
    expected = sorted(
        (n, text[start : start + depth])
        for n, bucket in enumerate(buckets)
        for start in bucket
    )
    assert sorted(order) == sorted(starts)
    assert [text[start : start + depth] for start in order] == [
        window for _, window in expected
    ]
    assert ties.tolist() == [
        prev == curr for prev, curr in zip([None, *expected], expected)
    ]


@pytest.mark.parametrize(("length", "per_bucket"), [(200, 4_000), (200, 4), (9, 3)])
def test_handles_repeats_near_min_length_and_skewed_buckets(
    table, monkeypatch, like_a_cluster, length, per_bucket
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_BUCKET", per_bucket)
    rng = random.Random(11)
    base = make_random_text(rng, 200)
    passage = make_random_text(rng, 35)
    texts = [apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(15)]
    texts += [
        f"{make_random_text(rng, 20)} {passage} {make_random_text(rng, 20)}"
        for _ in range(40)
    ]
    for size in [length - 1, length, length + 1] * 10:
        shared = "".join(rng.choices("ABCDEFGH", k=size))
        texts += [
            f"{make_random_text(rng, 30)}<{shared}>{make_random_text(rng, 30)}",
            f"{shared}){make_random_text(rng, 30)}",
        ]
    docs = dict(enumerate(texts))
    assert collect_by_id(
        remove_repeated_substrings(table(DOCS_SCHEMA, *docs.items()), length)
    ) == reference_repeat_removal(docs, length)


def test_handles_edge_cases_overlaps_and_document_boundaries(table):
    rng = random.Random(12)
    full_text = make_random_text(rng, 45)
    long_text = make_random_text(rng, 30_000)
    unique_text = make_random_text(rng, 80)
    docs = {
        1: None,
        2: "",
        3: "a" * 200,
        4: "b" * 201,
        5: "xyz" * 500,
        6: full_text[:140],
        7: full_text[140:],
        8: full_text,
        9: long_text + long_text[54_000:56_000],
        10: "è" + "1234567 " * 24 + "once or twice é",
        11: "Ĩ" + "1234567 " * 24 + "once or twice ê",
        12: unique_text,
    }
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *docs.items(), (12, unique_text), (None, unique_text))
    )
    expected = reference_repeat_removal(docs)
    assert [expected[doc_id][1] for doc_id in (3, 4, 8, 12)] == [[], [(0, 201)], [], []]
    assert collect_by_id(remove_repeated_substrings(docs_df)) == {
        **expected,
        None: expected[12],
    }


def test_exact_duplicates_are_not_joined_on_digest(table, stored_plans):
    docs = dict.fromkeys(range(300), make_random_text(random.Random(15), 60))
    assert collect_by_id(
        remove_repeated_substrings(table(DOCS_SCHEMA, *docs.items()))
    ) == reference_repeat_removal(docs)
    assert not re.search(r"Join \[digest", "".join(stored_plans))


def test_handles_empty_input(table):
    assert remove_repeated_substrings(table(DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_folder):
    expected = reference_repeat_removal(
        read_sample_column(sample_folder, "documents", "doc_id", "text")
    )
    assert collect_by_id(queries.repeated_strings(spark, sample_folder)) == {
        doc_id: (
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, (size, spans, cleaned) in expected.items()
    }
