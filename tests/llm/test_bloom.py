from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayline.llm import bloom


@pytest.mark.parametrize(
    "blocks, most_others", [(1, 95_000), (256, 1_500), (bloom.BLOCKS, 5)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, blocks, most_others
):
    monkeypatch.setattr(bloom, "BLOCKS", blocks)
    df = spark.range(100_000).withColumn("hash", F.xxhash64("id"))
    filtered_df = bloom.apply_bloom_filter(df, df.where("id < 5000"), "hash")
    assert filtered_df.where("id < 5000").count() == 5000
    assert filtered_df.where("id >= 5000").count() <= most_others


def test_handles_edge_case_keys_duplicates_and_conflicting_columns(table):
    keys = [-(2**63), -1, 0, 0, 2**63 - 1]
    df = table(
        "hash long, block string, masks int", *((key, "b", 1) for key in [*keys, None])
    )
    filtered_df = bloom.apply_bloom_filter(df, df, "hash")
    assert sorted(map(tuple, filtered_df.collect())) == [(key, "b", 1) for key in keys]
    assert bloom.apply_bloom_filter(df, table("hash long"), "hash").isEmpty()
