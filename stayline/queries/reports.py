"""Dashboard and analytics queries for a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import dashboard, distributions, grades, health, rfm, strategy
from stayline.operators.actions import with_next_action
from stayline.operators.grades import CONFIDENCE, HIGH_RETURN, HIGH_VALUE, with_grades
from stayline.operators.profiles import audience_profiles
from stayline.operators.sentiment import keyword_scorer
from stayline.queries.common import (
    REFERENCE_DATE,
    build_planned_actions,
    build_scored_customers,
)
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import PURCHASES
from stayline.sources.scratch import materialize


def transactions_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend and purchase count per customer."""
    return rfm.transactions_summary(read_table(spark, folder, PURCHASES))


def customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return health, value, action and spend per customer, with no slicers applied."""
    return dashboard.customer_view(build_planned_actions(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the twelve dashboard KPIs for every combination of slicers."""
    return dashboard.dashboard_kpis(customer_view(spark, folder))


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer count, value saved, net value and average ROI for the whole portfolio."""
    return dashboard.portfolio_kpis(build_scored_customers(spark, folder))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per health segment, in descending order of count."""
    return dashboard.segment_counts(build_scored_customers(spark, folder))


def segment_confidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean net value by health segment and confidence level."""
    graded_df = with_grades(build_scored_customers(spark, folder), CONFIDENCE)
    return dashboard.confidence_matrix(graded_df, "health_segment")


def action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer count and expected value per action."""
    return dashboard.action_mix(
        with_next_action(with_grades(build_scored_customers(spark, folder), HIGH_VALUE))
    )


def value_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Return net value by segment, confidence, action and risk reasons for ad hoc drill-down."""
    return dashboard.value_decomposition(build_planned_actions(spark, folder))


def analysis_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's action with the cost, uplift and sentiment that drive its value."""
    return strategy.analysis_view(build_planned_actions(spark, folder))


def strategic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer a strategic tier, from rescue to maintain."""
    return _build_tiered_customers(spark, folder).select(
        "customer_id",
        "health_segment",
        "clv",
        "sentiment_mean",
        "expected_roi",
        "strategic_segment",
    )


def strategic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customer count, risk, value and cost by tier and action."""
    return strategy.strategic_summary(
        with_next_action(_build_tiered_customers(spark, folder))
    )


def tier_confidence_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean net value by tier and confidence level."""
    return strategy.tier_confidence_pivot(
        _build_tiered_customers(spark, folder, CONFIDENCE)
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of health scores with 30 equal-width bins."""
    return distributions.score_histogram(build_scored_customers(spark, folder))


def score_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the health score density curve to overlay on the histogram."""
    return distributions.score_density(build_scored_customers(spark, folder))


def bootstrap_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap interval for mean net value at each score confidence level."""
    return distributions.bootstrap_intervals(
        with_grades(build_scored_customers(spark, folder), CONFIDENCE)
    )


def population_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact population statistics used by the business rules."""
    return grades.population_thresholds(build_scored_customers(spark, folder))


def approx_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the business rules' quantile thresholds in a single pass."""
    return grades.approx_thresholds(build_scored_customers(spark, folder))


def health_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled health score inputs for customers in any feed, including non-buyers."""
    profiles_df = audience_profiles(
        read_feeds(spark, folder), REFERENCE_DATE, keyword_scorer()
    )
    return health.health_components(materialize(profiles_df))


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how segments change under alternative health score weights."""
    return health.weight_sensitivity(build_scored_customers(spark, folder))


def _build_tiered_customers(
    spark: SparkSession, folder: str, *extra_grades: str
) -> DataFrame:
    return strategy.with_tier(
        with_grades(
            build_scored_customers(spark, folder),
            HIGH_VALUE,
            HIGH_RETURN,
            *extra_grades,
        )
    )
