"""Strategic tier assignment, from Rescue to Maintain, and management reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import AT_RISK, CRITICAL, DEFAULTS, HEALTHY, ActionRules
from stayline.functions.rules import first_match
from stayline.operators.actions import ACTION_COLUMNS
from stayline.operators.dashboard import confidence_matrix
from stayline.operators.grades import HIGH_RETURN, HIGH_VALUE
from stayline.operators.joins import join_customer_tables
from stayline.operators.ranking import with_report_rank
from stayline.operators.totals import union_tables

ANALYSIS_COLUMNS = (
    *ACTION_COLUMNS,
    "intervention_cost",
    "retention_uplift_prob",
    "sentiment_mean",
)


def analysis_view(actions: DataFrame, *related_tables: DataFrame) -> DataFrame:
    """Return actions enriched with intervention cost, retention uplift and customer sentiment.

    Pass one wide table, or the action table followed by the value and feature tables.
    """
    return join_customer_tables(actions, *related_tables).select(*ANALYSIS_COLUMNS)


def with_tier(customers: DataFrame, rules: ActionRules = DEFAULTS.actions) -> DataFrame:
    """Add ``strategic_segment``. The input must have the high-value and high-return flags."""
    is_critical, is_at_risk, is_healthy = (
        F.col("health_segment") == segment for segment in (CRITICAL, AT_RISK, HEALTHY)
    )
    has_low_sentiment = F.col("sentiment_mean") < rules.sentiment_below
    tier = first_match(
        [
            (is_critical & F.col(HIGH_VALUE), "Tier A Rescue (High CLV Critical)"),
            (is_critical, "Tier B Rescue (Critical)"),
            (is_at_risk & has_low_sentiment, "Tier C Sentiment Recovery"),
            (is_at_risk, "Tier D Retention Nurture"),
            (is_healthy & F.col(HIGH_RETURN), "Tier E Expansion"),
        ],
        "Tier F Maintain",
    )
    return customers.withColumn("strategic_segment", tier)


def strategic_summary(tiered: DataFrame) -> DataFrame:
    """Aggregate customers, risk, value and cost by tier and action, ranked by total net value."""
    group_keys = ("strategic_segment", "next_best_action")
    summary = tiered.groupBy(*group_keys).agg(
        F.count("*").alias("customers"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.avg("expected_net_value").alias("avg_expected_net_value"),
        F.sum("expected_net_value").alias("total_expected_net_value"),
        F.avg("final_action_cost").alias("avg_action_cost"),
    )
    return with_report_rank(summary, "total_expected_net_value", *group_keys)


def tier_confidence_pivot(tiered: DataFrame) -> DataFrame:
    """Pivot mean net value by tier and confidence for a heat map, filling empty cells with 0."""
    return confidence_matrix(tiered, "strategic_segment").fillna(0.0)


def executive_summary(
    summary: DataFrame, budgets: DataFrame, action_mix: DataFrame
) -> DataFrame:
    """Combine the top rows of ``strategic_summary``, ``budget_plan`` and ``action_mix`` into one."""
    is_top_ranked = F.col("position") == 1
    net_value = F.col("total_expected_net_value")
    # Every customer in a budget plan adds value, so the best budget is the smallest that targets
    # the most customers. Unlike floating-point sums, counts match exactly for identical selections.
    best_budget = budgets.orderBy(F.desc("customers_targeted"), "budget").limit(1)
    top_rows = union_tables(
        summary.where(is_top_ranked).select(
            F.col("strategic_segment").alias("top_strategic_segment"),
            net_value.alias("top_segment_net_value"),
        ),
        best_budget.select(
            F.col("budget").alias("best_budget"),
            F.col("expected_net_value").alias("best_budget_net_value"),
        ),
        action_mix.where(is_top_ranked).select(
            F.col("next_best_action").alias("most_valuable_action"),
            net_value.alias("action_net_value"),
        ),
    )
    return top_rows.agg(*(F.max(name).alias(name) for name in top_rows.columns))
