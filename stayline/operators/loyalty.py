"""Cohort retention and repurchase analysis, used to validate the lapse rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.numeric import finite_or_null, total
from stayline.operators.ranking import with_running_totals


def cohort_retention(purchases: DataFrame, reference_date: dt.date) -> DataFrame:
    """Compute customer counts and spend by first-purchase month and months since that month.

    ``retention`` is the share of the cohort with a purchase row in that month. Purchases are first
    aggregated by customer and month, which limits each customer's window to one row per month.
    """
    monthly_spend = (
        _filter_purchases_as_of(purchases, reference_date)
        .groupBy("customer_id", F.trunc("date", "month").alias("month"))
        .agg(total(finite_or_null(F.col("amount"))).alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohort_totals = monthly_spend.groupBy("cohort", months_since).agg(
        F.count("*").alias("customers"), F.sum("spend").alias("spend")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_totals.withColumn("retention", F.col("customers") / cohort_size)


def repurchase_curve(purchases: DataFrame, reference_date: dt.date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the time to a customer's next purchase.

    ``still_away`` is the probability of no repurchase within ``days``. An interval that is open at
    the reference date is right-censored: it is ``at_risk`` until then, and ``still_open`` on its
    last day. Once the curve flattens, no more customers return and they can be treated as lapsed.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    next_day = F.col("next_day")
    interval_counts = (
        _filter_purchases_as_of(purchases, reference_date)
        .select("customer_id", "date")
        .distinct()
        .withColumn("next_day", F.lead("date").over(customer_window))
        .groupBy(
            F.datediff(F.coalesce(next_day, F.lit(reference_date)), "date").alias(
                "days"
            )
        )
        .agg(
            F.count(next_day).alias("returned"),
            F.count_if(next_day.isNull()).alias("still_open"),
        )
    )
    returned = F.col("returned")
    at_risk = F.col("at_risk")
    risk_table = with_running_totals(
        interval_counts, [F.desc("days")], {"waits": returned + F.col("still_open")}
    ).select("days", F.col("running_waits").alias("at_risk"), returned, "still_open")
    curve = with_running_totals(
        risk_table, [F.col("days")], {"log": F.log1p(-returned / at_risk)}
    )
    survival_probability = F.when(returned < at_risk, F.exp("running_log")).otherwise(
        0.0
    )
    return curve.select(*risk_table.columns, survival_probability.alias("still_away"))


def _filter_purchases_as_of(purchases: DataFrame, as_of_date: dt.date) -> DataFrame:
    return purchases.where(
        F.col("customer_id").isNotNull() & (F.col("date") <= as_of_date)
    )
