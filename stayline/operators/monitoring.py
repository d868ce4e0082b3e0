"""Data quality and customer coverage metrics for the raw feeds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.dates import to_utc_date
from stayline.functions.numeric import finite_or_null, total
from stayline.functions.text import is_blank
from stayline.operators.dashboard import ALL
from stayline.operators.totals import union_tables
from stayline.sources.inputs import Feeds
from stayline.sources.schemas import (
    ARRIVAL_COLUMN,
    MENTIONS,
    PURCHASES,
    TICKETS,
    require_columns,
)
from stayline.sources.small import measure

VALID_ID_PATTERN = r"\ACUST-[0-9]+\z"
LATE_AFTER_DAYS = 1
# A theta sketch of 2^14 hashes is exact up to that many customers, with 0.8% standard error beyond.
SKETCH_SIZE_LOG2 = 14
# A distinct customer count over this many events uses less than 100 MB per task.
EVENTS_PER_TASK = 200_000
# A top-k sketch that tracks this many visits detects any visit with at least 0.5% of the events.
HOT_VISITS = 1_000

# A visit is all events for one customer on one day.
_VISIT_KEY = ("date", "customer_id")


def feed_summary(feeds: Feeds) -> DataFrame:
    """Summarise each feed: row count, null ids, date range, finite amount total and text length."""

    def summarise_feed(
        source: str, feed: DataFrame, amount: Column, text_length: Column
    ) -> DataFrame:
        return feed.agg(
            F.lit(source).alias("source"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total(amount).alias("amount_total"),
            total(text_length).alias("text_chars"),
        )

    return union_tables(
        summarise_feed(
            PURCHASES.name, feeds.purchases, finite_or_null(F.col("amount")), F.lit(0)
        ),
        summarise_feed(TICKETS.name, feeds.tickets, F.lit(0.0), F.length("text")),
        summarise_feed(MENTIONS.name, feeds.mentions, F.lit(0.0), F.length("text")),
    )


def daily_totals(feeds: Feeds) -> DataFrame:
    """Compute reconciliation totals per feed and day: rows, customers, amounts and text length."""
    metrics = {
        "row_count": F.count("*"),
        "customers": F.count_distinct("customer_id"),
        "amount_total": total("amount"),
        "text_chars": total("characters"),
    }
    aggregates = [expr.alias(name) for name, expr in metrics.items()]

    def aggregate_by_day(
        source: str, feed: DataFrame, amount: Column, text_length: Column
    ) -> DataFrame:
        events = feed.select(
            *_VISIT_KEY, amount.alias("amount"), text_length.alias("characters")
        )
        subtotals = (
            subset.groupBy("date").agg(*aggregates)
            for subset in _split_hot_visits(events)
        )
        return union_tables(*subtotals).withColumn("source", F.lit(source))

    partial_totals = union_tables(
        aggregate_by_day(
            PURCHASES.name, feeds.purchases, finite_or_null(F.col("amount")), F.lit(0)
        ),
        aggregate_by_day(TICKETS.name, feeds.tickets, F.lit(0.0), F.length("text")),
        aggregate_by_day(MENTIONS.name, feeds.mentions, F.lit(0.0), F.length("text")),
    )
    return partial_totals.groupBy("source", "date").agg(
        *(total(name).alias(name) for name in metrics)
    )


def _split_hot_visits(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into regular and hot visits. No visit is in both, so their counts are additive.

    Most visits have a single event. Map-side aggregation would hold a whole input split in memory
    for almost no reduction, so these are repartitioned first, with a partition count based on the
    event count. The few hot visits that would overload a task are not repartitioned, so they are
    partially aggregated before their shuffle.
    """
    visit_hash = F.xxhash64(*_VISIT_KEY)
    top_visits = F.call_function(
        "approx_top_k", visit_hash, F.lit(HOT_VISITS), F.lit(HOT_VISITS)
    )
    stats = measure(events, events=F.count("*"), visits=top_visits)
    is_hot = visit_hash.isin(
        [key for key, count in stats.visits if count > EVENTS_PER_TASK]
    )
    num_partitions = max(1, math.ceil(stats.events / EVENTS_PER_TASK))
    return events.where(~is_hot).repartition(num_partitions, *_VISIT_KEY), events.where(
        is_hot
    )


def feed_quality(
    feeds: Feeds, reference_date: dt.date, id_pattern: str = VALID_ID_PATTERN
) -> DataFrame:
    """Count data quality issues per feed and month.

    Covers null and malformed ids, invalid values, and duplicate, late and future-dated rows.
    """

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("copies")))

    def build_report(source: str, feed: DataFrame, is_invalid: Column) -> DataFrame:
        require_columns(feed, [ARRIVAL_COLUMN], source)
        customer_id = F.col("customer_id")
        is_late = F.datediff(to_utc_date(ARRIVAL_COLUMN), "date") > LATE_AFTER_DAYS
        distinct_events = feed.groupBy(
            *(name for name in feed.columns if name != ARRIVAL_COLUMN)
        ).agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late_copies"))
        monthly_metrics = distinct_events.groupBy(
            F.trunc("date", "month").alias("month")
        ).agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(customer_id.isNull()).alias("null_ids"),
            count_rows_where(~customer_id.rlike(id_pattern)).alias("odd_ids"),
            count_rows_where(is_invalid).alias("unusable_values"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.sum("late_copies").alias("late_rows"),
            count_rows_where(F.col("date") > reference_date).alias("future_rows"),
        )
        return monthly_metrics.select(F.lit(source).alias("source"), "*")

    return union_tables(
        build_report(
            PURCHASES.name, feeds.purchases, finite_or_null(F.col("amount")).isNull()
        ),
        build_report(TICKETS.name, feeds.tickets, is_blank(F.col("text"))),
        build_report(MENTIONS.name, feeds.mentions, is_blank(F.col("text"))),
    )


def customer_coverage(feeds: Feeds, predictions: DataFrame) -> DataFrame:
    """Count customers and their events by the combination of sources they appear in."""
    flags = ("has_purchases", "has_tickets", "has_mentions", "has_risk")
    flagged_rows = union_tables(
        *(
            feed.select(
                "customer_id", F.lit(True).alias(flag), F.lit(1).alias("events")
            )
            for flag, feed in zip(flags, feeds)
        ),
        predictions.select(
            "customer_id", F.col("churn_probability").between(0, 1).alias("has_risk")
        ),
    )
    customers = (
        flagged_rows.where(F.col("customer_id").isNotNull())
        .fillna(False, list(flags))
        .groupBy("customer_id")
        .agg(
            *(F.bool_or(flag).alias(flag) for flag in flags),
            F.count("events").alias("events"),
        )
    )
    return customers.groupBy(*flags).agg(
        F.count("*").alias("customers"), F.sum("events").alias("event_rows")
    )


def approx_active_customers(feeds: Feeds) -> DataFrame:
    """Count events and estimate distinct customers over a cube of feed and month.

    Only sketches are shuffled, never ids. A merged theta sketch keeps the smallest hashes of its
    ids, so the estimate depends only on the set of ids, not on row order or duplicates.
    """
    events = union_tables(
        *(
            feed.select(F.lit(source).alias("source"), "date", "customer_id")
            for source, feed in feeds.by_name().items()
        )
    ).where(F.col("customer_id").isNotNull())
    monthly_sketches = events.groupBy(
        "source", F.trunc("date", "month").alias("month")
    ).agg(
        F.count("*").alias("events"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_SIZE_LOG2).alias("sketch"),
    )
    approx_customers = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    )
    return (
        monthly_sketches.withColumn("month", F.date_format("month", "yyyy-MM"))
        .cube("source", "month")
        .agg(
            F.sum("events").alias("events"), approx_customers.alias("active_customers")
        )
        .fillna(ALL, ["source", "month"])
    )
