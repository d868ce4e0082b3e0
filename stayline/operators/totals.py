"""Mergeable partial aggregates, used for all event aggregation.

Each event is mapped to an *entry*: a partial aggregate of counts, sums, minimums and maximums.
Merging entries yields a row of the same form, so totals can be re-aggregated: across feeds in a
single shuffle, with a stored table when a batch arrives, or cumulatively by month for a history.
Spark aggregates map-side before the shuffle, so even an account with a third of all events does
not cause skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stayline.functions.numeric import nan_to_null

MERGE_RULES = {
    "last_purchase": F.max,
    "frequency": F.sum,
    "monetary_total": F.sum,
    "ticket_volume": F.sum,
    "resolved_tickets": F.sum,
    "resolution_hours": F.sum,
    "social_mentions_count": F.sum,
    "texts": F.sum,
    "negative_texts": F.sum,
    "score_total": F.sum,
    "sentiment_min": F.min,
    "sentiment_max": F.max,
    "recent_texts": F.sum,
    "recent_score_total": F.sum,
    "churn_probability": F.max,
    "first_batch": F.min,
    "last_batch": F.max,
}
# These totals cover a sliding window anchored to the latest text.
RECENT_TOTALS = ("recent_texts", "recent_score_total")


def purchase_entries(purchases: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one entry per purchase. Rows with no amount only affect ``last_purchase``."""
    amount = nan_to_null(F.col("amount"))
    return purchases.select(
        "customer_id",
        "date",
        F.col("date").alias("last_purchase"),
        _non_null_indicator(amount).alias("frequency"),
        amount.alias("monetary_total"),
        *extra_cols,
    )


def ticket_entries(tickets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one entry per ticket, keeping the text for sentiment scoring."""
    hours = nan_to_null(F.col("resolution_time_hours"))
    return tickets.select(
        "customer_id",
        "date",
        "text",
        _non_null_indicator(F.col("text")).alias("ticket_volume"),
        _non_null_indicator(hours).alias("resolved_tickets"),
        hours.alias("resolution_hours"),
        *extra_cols,
    )


def mention_entries(mentions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one entry per mention, keeping the text for sentiment scoring."""
    mention_count = _non_null_indicator(F.col("text")).alias("social_mentions_count")
    return mentions.select("customer_id", "date", "text", mention_count, *extra_cols)


def sentiment_entries(scored_df: DataFrame) -> DataFrame:
    """Initialize the sentiment aggregate columns from each row's ``sentiment_score``."""
    score = F.col("sentiment_score")
    return scored_df.withColumns(
        {
            "texts": F.lit(1).cast("bigint"),
            "score_total": score,
            "sentiment_min": score,
            "sentiment_max": score,
        }
    )


def union_tables(*tables: DataFrame | None) -> DataFrame:
    """Union tables by column name, skipping ``None`` and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (table for table in tables if table is not None),
    )


def merge_totals(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate entries by key. Columns without a merge rule are dropped."""
    agg_exprs = [
        MERGE_RULES[name](name).alias(name) for name in _mergeable_columns(entries)
    ]
    return entries.groupBy(*keys).agg(*agg_exprs)


def customer_totals(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate entries by customer and any additional keys, dropping null customer IDs."""
    return merge_totals(
        entries.where(F.col("customer_id").isNotNull()), "customer_id", *keys
    )


def continue_totals(totals: DataFrame, entries: DataFrame, is_new: Column) -> DataFrame:
    """Replace already aggregated entries with their ``totals``, preserving the merged result.

    ``totals`` must hold the customer totals of all entries except the new ones. The recent window
    has advanced since they were computed, so its aggregates are recomputed from the entries.
    """
    cumulative_cols = [
        name for name in _mergeable_columns(entries) if name not in RECENT_TOTALS
    ]
    is_recent = F.col("is_recent") if "is_recent" in entries.columns else F.lit(False)
    masked_cols = {name: F.when(is_new, F.col(name)) for name in cumulative_cols}
    incremental_df = entries.where(is_new | is_recent).withColumns(masked_cols)
    return union_tables(incremental_df, totals.select("customer_id", *cumulative_cols))


def accumulate_totals(totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each mergeable column with its aggregate over ``window``."""
    agg_exprs = {
        name: MERGE_RULES[name](name).over(window)
        for name in _mergeable_columns(totals)
    }
    return totals.withColumns(agg_exprs)


def _mergeable_columns(entries: DataFrame) -> list[str]:
    return [name for name in entries.columns if name in MERGE_RULES]


def _non_null_indicator(value: Column) -> Column:
    return value.isNotNull().cast("bigint")
