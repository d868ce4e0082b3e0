"""Recency, frequency and monetary (RFM) metrics per customer, with ticket and mention counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.numeric import zero_if_null, safe_divide
from stayline.operators.totals import (
    customer_totals,
    mention_entries,
    purchase_entries,
    union_tables,
    ticket_entries,
)
from stayline.sources.inputs import Feeds

RFM_COLUMNS = (
    "customer_id",
    "last_purchase",
    "frequency",
    "monetary_total",
    "monetary_avg",
    "recency_days",
    "ticket_volume",
    "resolution_time_avg",
    "social_mentions_count",
)


def rfm_base(feeds: Feeds, reference_date: dt.date) -> DataFrame:
    """Return one RFM row per purchasing customer. Ids match exactly, and duplicates are counted."""
    return rfm_from_totals(customer_totals(rfm_entries(feeds)), reference_date)


def rfm_entries(feeds: Feeds) -> DataFrame:
    """Union the entries of all three feeds, without sentiment scores."""
    return union_tables(
        purchase_entries(feeds.purchases),
        ticket_entries(feeds.tickets),
        mention_entries(feeds.mentions),
    )


def rfm_from_totals(
    totals: DataFrame, reference_date: dt.date, *extra_columns: Column | str
) -> DataFrame:
    """Select the ``rfm_base`` columns and ``extra_columns`` for customers with a purchase."""
    return totals.where(F.col("frequency").isNotNull()).select(
        "customer_id",
        *purchase_columns(reference_date),
        zero_if_null("ticket_volume").alias("ticket_volume"),
        safe_divide("resolution_hours", "resolved_tickets").alias(
            "resolution_time_avg"
        ),
        zero_if_null("social_mentions_count").alias("social_mentions_count"),
        *extra_columns,
    )


def purchase_columns(reference_date: dt.date | Column) -> list[Column]:
    """Derive purchase metrics from totals. Recency is negative for a future-dated purchase."""
    return [
        F.col("last_purchase"),
        F.col("frequency"),
        zero_if_null("monetary_total").alias("monetary_total"),
        F.try_divide("monetary_total", "frequency").alias("monetary_avg"),
        F.datediff(F.lit(reference_date), "last_purchase")
        .cast("bigint")
        .alias("recency_days"),
    ]


def spend_columns() -> list[Column]:
    """Return spend and purchase count, aliased to the dashboard's column names."""
    return [
        zero_if_null("monetary_total").alias("total_spend"),
        F.col("frequency").alias("purchases"),
    ]


def transactions_summary(purchases: DataFrame) -> DataFrame:
    """Return spend and purchase count per customer. Includes refunds; excludes missing amounts."""
    return customer_totals(purchase_entries(purchases)).select(
        "customer_id", *spend_columns()
    )
