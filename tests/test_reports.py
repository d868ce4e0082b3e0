from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.operators.dashboard import customer_view
from stayline.operators.distributions import (
    bootstrap_intervals,
    score_density,
    score_histogram,
)
from stayline.operators.grades import approx_thresholds
from stayline.operators.monitoring import approx_active_customers
from stayline.sources.inputs import Feeds, read_feeds
from tests.support import assert_same_rows, assert_same_table


def test_customer_view_applies_all_filters(planned):
    filtered_df = customer_view(
        planned, segments=["Critical", "At Risk"], confidence_levels=["Low"]
    )
    predicate = "health_segment != 'Healthy' AND score_confidence = 'Low'"
    expected_df = customer_view(planned).where(predicate)
    assert 0 < filtered_df.count() < planned.count()
    assert_same_table(filtered_df, expected_df)
    assert customer_view(planned, actions=[]).isEmpty()


def test_histogram_assigns_boundary_score_to_upper_bin(table):
    histogram_df = score_histogram(
        table("health_score double", 10.1, 10.39, 10.4, 10.7, 19.1)
    )
    nonempty_bins_df = histogram_df.where("customers > 0").select("bin", "customers")
    assert_same_rows(nonempty_bins_df, [(1, 2), (2, 1), (3, 1), (30, 1)])


def test_constant_scores_produce_histogram_but_no_density(table):
    health_df = table("health_score double", 50.0, 50.0)
    assert_same_rows(
        score_histogram(health_df).where("customers > 0"), [(16, 50, 50 + 1 / 30, 2)]
    )
    assert score_density(health_df).isEmpty()


def test_bootstrap_intervals_match_numpy_resampling(planned):
    values_by_confidence = planned.toPandas().groupby("score_confidence")[
        "expected_net_value"
    ]
    intervals = bootstrap_intervals(planned).collect()
    assert len(intervals) == 3
    for row in intervals:
        values = values_by_confidence.get_group(row.score_confidence).to_numpy()
        means = (
            np.random.default_rng(1).choice(values, (10_000, len(values))).mean(axis=1)
        )
        assert row.customers == len(values)
        assert row.mean_expected_net_value == pytest.approx(values.mean())
        assert 0.005 < (means < row.ci_low_95).mean() < 0.07
        assert 0.93 < (means < row.ci_high_95).mean() < 0.995


def test_bootstrap_intervals_are_independent_of_partitioning(planned):
    assert_same_table(
        bootstrap_intervals(planned.repartition(7)), bootstrap_intervals(planned)
    )


def test_bootstrap_interval_equals_value_for_single_customer(table):
    schema = "customer_id string, score_confidence string, expected_net_value double"
    value_df = table(schema, ("a", "Low", 0.1))
    assert tuple(bootstrap_intervals(value_df).first()) == ("Low", 1, 0.1, 0.1, 0.1)


def test_approx_thresholds_are_within_rank_error_tolerance(spark):
    customers_df = spark.range(200_000).selectExpr(
        "id % 7 AS ticket_volume",
        "id % 3 AS social_mentions_count",
        "id % 19 AS frequency",
        "id % 400 - 5 AS recency_days",
        "if(id % 3 = 0, 0, exp(9 * sin(id))) AS clv",
        "tan(id) AS expected_roi",
        "ticket_volume + social_mentions_count + frequency AS signal_volume",
    )
    customers_pdf = customers_df.toPandas()
    estimates = approx_thresholds(customers_df).collect()
    assert sorted(row.percentile for row in estimates) == [33, 50, 66, 75, 75]
    for row in estimates:
        assert row.customers == len(customers_pdf)
        assert (
            customers_pdf[row.measure] < row.estimate
        ).mean() <= row.percentile / 100 + 0.001
        assert (
            customers_pdf[row.measure] <= row.estimate
        ).mean() >= row.percentile / 100 - 0.001


def test_approx_active_customers_is_exact_at_low_cardinality(spark, odd_folder):
    feeds = read_feeds(spark, odd_folder)
    ids_by_group = {}
    for source, feed_df in feeds.by_name().items():
        for customer_id, date in (
            feed_df.select("customer_id", "date").dropna().collect()
        ):
            for group_key in [
                (s, m) for s in (source, "All") for m in (f"{date:%Y-%m}", "All")
            ]:
                ids_by_group.setdefault(group_key, []).append(customer_id)
    expected = [
        (*group_key, len(ids), len(set(ids))) for group_key, ids in ids_by_group.items()
    ]
    assert_same_rows(approx_active_customers(feeds), expected)


def test_approx_active_customers_ignores_duplicates_at_high_cardinality(spark):
    feed_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.expr("make_date(2025, id % 2 + 1, 9)").alias("date"),
    )
    baseline_df = approx_active_customers(Feeds(feed_df, feed_df, feed_df)).drop(
        "events"
    )
    with_duplicates_df = approx_active_customers(
        Feeds(feed_df.union(feed_df).repartition(5), feed_df.coalesce(1), feed_df)
    )
    assert_same_table(with_duplicates_df.drop("events"), baseline_df)
    for row in baseline_df.collect():
        exact_count = 300_000 if row.month == "All" else 150_000
        assert row.active_customers == pytest.approx(exact_count, rel=0.05)
