"""Historical health snapshots, segment migration and segment backtesting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings
from stayline.functions.numeric import finite_or_null, zero_if_null, total
from stayline.functions.rules import first_match
from stayline.operators.health import profile_statistics, score_profiles
from stayline.operators.profiles import feed_entries
from stayline.operators.rfm import rfm_from_totals
from stayline.operators.sentiment import keyword_scorer, mean_score
from stayline.operators.totals import accumulate_totals, customer_totals
from stayline.sources.inputs import Feeds
from stayline.sources.scratch import materialize

NEW = "New"
FOLLOW_UP_DAYS = 90
HISTORY_COLUMNS = (
    "snapshot_date",
    "customer_id",
    "recency_days",
    "sentiment_mean",
    "clv",
    "churned",
    "health_score",
    "health_segment",
)


def month_starts(end_date: dt.date, months: int) -> list[dt.date]:
    """Return the first days of ``months`` consecutive months, through the month of ``end_date``."""
    end_index = end_date.year * 12 + end_date.month
    return [
        dt.date(index // 12, index % 12 + 1, 1)
        for index in range(end_index - months, end_index)
    ]


def health_history(
    feeds: Feeds, snapshots: Sequence[dt.date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each buyer's point-in-time health at each snapshot, without model predictions.

    Events are read and shuffled once regardless of the number of snapshots: they are aggregated
    per customer and period between snapshots, and running totals are computed from that result.
    """
    snapshot_dates = sorted(set(snapshots))
    entries = feed_entries(
        feeds.dated_through(snapshot_dates[-1]), keyword_scorer(settings.sentiment)
    )
    period = first_match(
        (F.col("date") <= day, index) for index, day in enumerate(snapshot_dates)
    )
    period_totals = customer_totals(entries, period.alias("period"))

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    # Forward-fill each period's totals to every snapshot until the customer's next active period.
    snapshot_count = F.lead("period", default=len(snapshot_dates)).over(
        customer_window
    ) - F.col("period")
    running_totals = (
        accumulate_totals(period_totals, customer_window)
        .withColumn("lasts_for", snapshot_count)
        .withColumn(
            "snapshot_date",
            F.explode(
                F.slice(F.lit(snapshot_dates), F.col("period") + 1, F.col("lasts_for"))
            ),
        )
    )
    snapshot = F.col("snapshot_date")
    profiles = rfm_from_totals(
        running_totals, snapshot, snapshot, mean_score().alias("sentiment_mean")
    )
    input_cols = (
        "recency_days",
        "frequency",
        "monetary_avg",
        "ticket_volume",
        "sentiment_mean",
    )
    profiles = materialize(profiles.select(snapshot, "customer_id", *input_cols))

    # Each snapshot is a separate population, so compute one row of statistics per snapshot.
    aggregates = profile_statistics(settings)
    snapshot_stats = profiles.groupBy(snapshot).agg(
        *(aggregates[n].alias(n) for n in aggregates)
    )
    profiles_with_stats = profiles.join(
        F.broadcast(snapshot_stats), "snapshot_date"
    ).withColumn("churn_probability", F.lit(None).cast("double"))
    stats = {name: F.col(name) for name in aggregates}
    return score_profiles(profiles_with_stats, settings, stats).select(*HISTORY_COLUMNS)


def segment_migration(history: DataFrame, first_snapshot: dt.date) -> DataFrame:
    """Summarize segment transitions between snapshots. First-time buyers start from "New"."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    origin_keys = ("snapshot_date", "from_segment")
    transitions = (
        history.withColumn(
            "from_segment", F.lag("health_segment", default=NEW).over(customer_window)
        )
        .where(F.col("snapshot_date") > first_snapshot)
        .groupBy(*origin_keys, F.col("health_segment").alias("to_segment"))
        .agg(F.count("*").alias("customers"), F.sum("clv").alias("total_clv"))
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy(*origin_keys)
    )
    return transitions.select(
        *origin_keys, "to_segment", "customers", share.alias("share"), "total_clv"
    )


def with_follow_up(
    customers: DataFrame,
    purchases: DataFrame,
    snapshots: Sequence[dt.date],
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Add each customer's purchase outcomes for the ``follow_up_days`` after ``snapshot_date``.

    ``lapsed`` is 1 if that window has no purchase rows; ``later_spend`` sums the finite amounts.
    """

    def in_follow_up_window(first_snapshot: Column, last_snapshot: Column) -> Column:
        return (F.col("date") > first_snapshot) & (
            F.col("date") <= F.date_add(last_snapshot, follow_up_days)
        )

    snapshot = F.col("snapshot_date")
    follow_up_spend = (
        purchases.where(
            in_follow_up_window(F.lit(min(snapshots)), F.lit(max(snapshots)))
        )
        .withColumn("snapshot_date", F.explode(F.lit(sorted(set(snapshots)))))
        .where(in_follow_up_window(snapshot, snapshot))
        .groupBy("customer_id", snapshot)
        .agg(total(finite_or_null(F.col("amount"))).alias("later_spend"))
    )
    return customers.join(
        follow_up_spend, ["customer_id", "snapshot_date"], "left"
    ).withColumns(
        {
            "lapsed": F.col("later_spend").isNull().cast("int"),
            "later_spend": zero_if_null("later_spend"),
        }
    )


def segment_backtest(
    history: DataFrame,
    purchases: DataFrame,
    snapshots: Sequence[dt.date],
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Summarize lapsed customers and spend in the follow-up window, per snapshot and segment."""
    selected_history = history.where(F.col("snapshot_date").isin(list(snapshots)))
    return (
        with_follow_up(selected_history, purchases, snapshots, follow_up_days)
        .groupBy("snapshot_date", "health_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("lapsed").alias("lapsed_customers"),
            F.avg("lapsed").alias("lapse_rate"),
            F.sum("later_spend").alias("later_spend"),
        )
    )
