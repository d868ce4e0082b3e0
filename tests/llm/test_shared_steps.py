from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stayline.llm import components, tables
from stayline.llm.columns import mask_spans, cumulative_sums
from stayline.llm.tasks import map_groups
from stayline.session import default_options
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 20])
def test_connected_components_on_chain_star_and_random_graphs(
    table, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 499)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)
    ] * 2
    actual = collect_by_id(
        components.connected_components(table("a long, b long", *edges))
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: (root,) for node, root in expected.items()}


def test_connected_components_is_empty_without_edges(table):
    assert components.connected_components(table("a long, b long")).isEmpty()


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def group_sizes(batch, bounds):
        yield batch["key"].take(bounds[:-1]), bounds[1:] - bounds[:-1]

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with default_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_by_id(
            map_groups(df, ["key"], group_sizes, "key long, size long")
        )
    assert actual == {key: (2 * key + 1,) for key in range(20)}


def test_deduplicate_by_id_removes_duplicates_and_keeps_null_ids(table):
    df = table(
        DOCS_SCHEMA, (1, "a"), (1, "b"), (1, "b"), (2, None), (None, "x"), (None, "x")
    )
    deduped_df = tables.deduplicate_by_id(with_conflicting_columns(df), "doc_id")
    assert deduped_df.columns == with_conflicting_columns(df).columns
    actual = sorted(map(tuple, deduped_df.select("doc_id", "text").collect()), key=str)
    assert actual == [(1, "b"), (2, None), (None, "x"), (None, "x")]


def test_broadcast_if_small_respects_size_threshold(spark):
    df = spark.range(10)
    assert tables.broadcast_if_small(df) is not df
    assert tables.broadcast_if_small(df, tables.BROADCAST_BYTES // 10) is df


def test_cumulative_sums_handles_varying_array_lengths(table):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 8, 9, 33)]
    df = table("numbers array<int>", *arrays).select(cumulative_sums(F.col("numbers")))
    assert [row[0] for row in df.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


@pytest.mark.parametrize(
    ("text", "spans", "masked"),
    [
        ("😀bcdefgh", [("x", 1, 3), ("y", 5, 8)], "😀[X]de[Y]"),
        ("abcdefgh", [("y", 2, 3), ("x", 0, 4), ("z", 3, 6)], "[X]gh"),
        ("abcd", [("x", 0, 2), ("y", 2, 4)], "[X][Y]"),
        ("abcd", [], "abcd"),
        (None, [], None),
    ],
)
def test_mask_spans_merges_overlapping_spans(table, text, spans, masked):
    df = table(
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        (text, spans),
    )
    assert df.select(mask_spans(F.col("text"), F.col("spans"))).first()[0] == masked
