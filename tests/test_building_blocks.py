"""Test quantiles, running totals and salted joins against simple reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayline.operators import joins, statistics
from stayline.operators.ranking import with_report_rank, with_running_totals
from tests.support import assert_same_rows, assert_same_table

QUANTILES = (0.0, 0.0001, 0.33, 0.5, 0.66, 0.75, 1.0)
DISTRIBUTIONS = {
    "heavy tail": "exp(pmod(xxhash64(id), 1000003) / 3e4)",
    "a third tied": "if(id % 3 = 0, 0.5, sin(id))",
    "two values": "id % 2",
    "mostly null": "if(id % 50 = 0, -id, null)",
}


def assert_quantiles_exact(df):
    actual = statistics.exact_quantiles(
        df, **{f"q{index}": (F.col("x"), q) for index, q in enumerate(QUANTILES)}
    )
    expected = np.quantile(df.dropna().toPandas()["x"], QUANTILES)
    assert list(actual.values()) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("size", [1, 2, 7, 1_001, 60_000])
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, shape, size):
    assert_quantiles_exact(
        spark.range(size).selectExpr(f"double({DISTRIBUTIONS[shape]}) AS x")
    )


def test_quantile_search_collects_at_most_max_sorted_values(spark, monkeypatch):
    monkeypatch.setattr(statistics, "MAX_SORTED_VALUES", 50)
    original_advance = statistics._QuantileSearch.advance
    collected_sizes = []

    def advance_spy(search, result):
        if search.few_inside:
            collected_sizes.append(len(result["values"]))
        original_advance(search, result)

    monkeypatch.setattr(statistics._QuantileSearch, "advance", advance_spy)
    assert_quantiles_exact(spark.range(300_000).selectExpr("sin(id) AS x"))
    assert 0 < max(collected_sizes) <= 50


def test_quantile_of_all_null_column_is_none(table):
    assert statistics.exact_quantile(table("x double", None), F.col("x"), 0.5) is None


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("partitions", [1, 13])
@pytest.mark.usefixtures("like_a_cluster")
def test_running_totals_match_window_functions(spark, partitions, within):
    df = spark.range(5_000, numPartitions=partitions).selectExpr(
        "id",
        "if(id % 10 = 0, 'small', 'large') AS team",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN nullif(id % 11, 0) ELSE id END AS score",
        "nullif(id % 5, 0) / 4 AS cost",
    )
    order_by = [F.desc_nulls_last("score"), F.col("id")]
    window = Window.partitionBy(*within)
    cost = F.coalesce("cost", F.lit(0))
    expected = df.select(
        "*",
        F.count("*").over(window.orderBy(*order_by)),
        F.sum(cost).over(window.orderBy(*order_by)),
        F.count("*").over(window),
        F.sum(cost).over(window),
    )
    actual = with_running_totals(
        df, order_by, {"rows": F.lit(1), "cost": F.col("cost")}, within
    )
    assert_same_rows(actual, expected.collect())


def test_report_rank_breaks_ties_by_name(table):
    report = table(
        "name string, value double", ("b", 1.0), ("a", 1.0), ("c", -3.0), ("d", 2.0)
    )
    ranked_df = with_report_rank(report, "value", "name").select("name", "position")
    assert_same_rows(ranked_df, [("d", 1), ("a", 2), ("b", 3), ("c", 4)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 700, 5)) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("id AS key", "-id AS detail")
    hot_keys = joins.find_hot_keys(df, "key")
    joined = joins.salted_join(df, lookup_df, "key", hot_keys, "id", how)

    assert list(hot_keys) == [1]
    assert_same_table(joined, df.join(lookup_df, "key", how))
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 2_000
