from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stayline.llm import queries, queries_sql, tables
from stayline.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    ascii_lower,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_sql

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination_hits(text, items, ngram_size):
    def tokenize(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))

    doc_words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(doc_words) if item_words else 0):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(doc_words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_hits_match_brute_force(table, monkeypatch, like_a_cluster, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(13)

    def make_text(num_words):
        words = rng.choices(
            ["a", "A", "b7", "é", "É", "a a"], [5, 5, 5, 2, 1, 1], k=num_words
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (item_id, make_text(size))
        for item_id, size in enumerate([0, 3, 4, 5, 6, 6, 7, 9, 12, 20, 30])
    ]
    texts = [make_text(rng.randint(0, 60)) for _ in range(300)]
    actual = find_contamination(
        table(DOCS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, *items), 6
    ).collect()
    assert len(actual) == 300 and all(
        row[2:] == reference_contamination_hits(row.text, items, 6) for row in actual
    )


def test_find_drop_and_cut_handle_edge_cases(table):
    items_df = table(
        ITEMS_SCHEMA,
        (9, "Red fox"),
        (9, "Red fox"),
        (10, "red FOX!"),
        (None, "owl"),
        (2, None),
        (3, "…"),
    )
    filler = "grass " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "(A red-fox, É) ran"),
        (3, "(A red-fox, É) ran"),
        (3, "red"),
    ]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *rows, (None, f"{filler}owl"))
    )
    result_df = find_contamination(
        docs_df.selectExpr("*", "'old' AS n_words"), items_df
    )
    assert sorted(
        map(tuple, result_df.select("n_words", "hit_words", "item_ids").collect())
    ) == [
        *[(0, [], [])] * 2,
        (1, [], []),
        *[(5, [1, 2], ["10", "9"])] * 2,
        (300_001, [300_000], []),
    ]
    filtered_df = drop_contaminated(docs_df, items_df)
    cut_df = cut_contaminated_spans(docs_df, items_df)
    assert filtered_df.columns == cut_df.columns == docs_df.columns
    assert sorted(str(row.text) for row in filtered_df.collect()) == ["", "None", "red"]
    assert sorted(str(row.text) for row in cut_df.collect()) == [
        "",
        *["(A É) ran"] * 2,
        "None",
        filler,
        "red",
    ]


def test_handles_empty_inputs(table):
    assert (
        drop_contaminated(table(DOCS_SCHEMA, (1, "text")), table(ITEMS_SCHEMA)).count()
        == 1
    )
    assert find_contamination(
        table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, "text"))
    ).isEmpty()


def test_overlap_report_does_not_shuffle_text_column(
    spark, sample_folder, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    plan = get_physical_plan(queries.benchmark_overlap(spark, sample_folder))
    after_shuffle, shuffle, _ = plan.partition("Exchange hashpartitioning")
    assert shuffle and "text#" not in after_shuffle


def test_ngrams_are_joined_on_hash_and_verified_by_words(
    table, monkeypatch, stored_plans
):
    monkeypatch.setattr(
        F, "xxhash64", lambda first_col, *_: F.hash(first_col).cast("long") % 2
    )
    texts = ["red fox", "red owl", "fox red", "a red fox"]
    result_df = find_contamination(
        table(DOCS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, (1, "red fox"))
    )
    assert [row.hit_words for row in sorted(result_df.collect())] == [
        [0, 1],
        [],
        [],
        [1, 2],
    ]
    assert re.search(r"BroadcastHashJoin \[hash#\w+\], \[hash#\w+\]", stored_plans[-1])


def test_large_benchmark_prefilters_ngrams_before_shuffle(
    spark, sample_folder, monkeypatch, like_a_cluster, stored_plans
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    queries.benchmark_overlap(spark, sample_folder)
    _, ngram_subplan, _ = re.split(
        r"Exchange hashpartitioning\(.*hash#", stored_plans[-1]
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", ngram_subplan)


def test_sample_documents_match_sql(spark, larger_folder):
    result_df = queries.benchmark_overlap(spark, larger_folder)
    assert_same_table(result_df, run_sql(larger_folder, queries_sql.BENCHMARK_OVERLAP))
    assert not result_df.where("contaminated").isEmpty()
