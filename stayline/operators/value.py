"""Estimate the cost and value of a retention intervention per customer, with a confidence level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings, ValueRules
from stayline.functions.numeric import clamp, zero_if_null
from stayline.functions.rules import lookup
from stayline.operators.grades import CONFIDENCE, with_grades
from stayline.operators.joins import join_customer_tables

VALUE_COLUMNS = (
    "customer_id",
    "health_segment",
    "health_score",
    "churn_probability",
    "clv",
    "intervention_cost",
    "retention_uplift_prob",
    "expected_clv_saved",
    "expected_net_value",
    "expected_roi",
    "score_confidence",
)


def with_expected_value(
    health: DataFrame, rules: ValueRules = DEFAULTS.value
) -> DataFrame:
    """Add intervention cost, retention uplift, and expected CLV saved, net value and ROI.

    Uplift is adjusted for sentiment because dissatisfied customers are easier to win back than
    satisfied ones. Expected CLV saved is zero when the churn probability is null.
    """
    segment = F.col("health_segment")
    cost = F.col("intervention_cost")
    adjustment = clamp(
        rules.sentiment_slope * zero_if_null("sentiment_mean"), *rules.adjustment_range
    )
    uplift = clamp(
        lookup(segment, rules.uplift, rules.other_uplift) + adjustment,
        *rules.uplift_range,
    )
    clv_saved = zero_if_null(
        F.col("churn_probability") * F.col("retention_uplift_prob") * F.col("clv")
    )
    roi = F.when(cost > 0, F.col("expected_net_value") / cost).otherwise(0.0)
    return (
        health.withColumn(
            "intervention_cost", lookup(segment, rules.cost, rules.other_cost)
        )
        .withColumn("retention_uplift_prob", uplift)
        .withColumn("expected_clv_saved", clv_saved)
        .withColumn("expected_net_value", F.col("expected_clv_saved") - cost)
        .withColumn("expected_roi", roi)
    )


def customer_value(
    health: DataFrame, features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the customer value table by joining the health and feature tables."""
    customers = join_customer_tables(
        health, with_grades(features, CONFIDENCE, settings=settings)
    )
    return with_expected_value(customers, settings.value).select(*VALUE_COLUMNS)
