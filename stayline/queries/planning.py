"""Retention planning queries: next best actions, customer prioritization and budget allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.rules import with_pushdown_barrier
from stayline.operators import budgets, campaigns
from stayline.operators.actions import with_next_action, with_risk_reasons
from stayline.operators.grades import HIGH_VALUE, with_grades
from stayline.plans.analysis import plan_sliced_budgets, write_contact_list
from stayline.queries.common import (
    build_planned_actions,
    build_scored_customers,
    create_run_with_tables,
    scratch_store,
)


def action_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's next best action, with its reason and cost."""
    return with_next_action(
        with_grades(build_scored_customers(spark, folder), HIGH_VALUE)
    ).select(
        "customer_id",
        "health_segment",
        "next_best_action",
        "action_reason",
        "final_action_cost",
    )


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to three human-readable risk drivers for each customer."""
    return with_risk_reasons(build_scored_customers(spark, folder)).select(
        "customer_id", "top_driver"
    )


def priority_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by priority."""
    worklist = build_planned_actions(spark, folder).select(
        "customer_id",
        "health_segment",
        "score_confidence",
        "churn_probability",
        "next_best_action",
        "top_driver",
        "expected_net_value",
        "priority_score",
    )
    return campaigns.with_priority_rank(worklist)


def top_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 3,000 highest-priority customers."""
    worklist = build_planned_actions(spark, folder).select(
        "customer_id",
        "health_segment",
        "next_best_action",
        "top_driver",
        "clv",
        "final_action_cost",
        "expected_net_value",
        "priority_score",
    )
    return campaigns.top_priority(worklist)


def top_decile_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net value of the top priority decile, overall and per dashboard slicer."""
    return campaigns.top_decile_value(build_planned_actions(spark, folder))


def best_scenario(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign scenario with the highest expected net value."""
    return campaigns.best_scenario(
        campaigns.campaign_scenarios(_prepare_actions_for_filtering(spark, folder))
    )


def approx_campaign_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate priority cutoffs for the three campaign sizes and summarize customers above each."""
    return campaigns.approx_campaign_scenarios(
        _prepare_actions_for_filtering(spark, folder)
    )


def budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer reach and expected return for each of five budgets."""
    return budgets.budget_plan(_prepare_actions_for_filtering(spark, folder))


def budget_targeted_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net value at each of the twenty steps of the dashboard's budget slider."""
    return budgets.budget_targeted_value(build_planned_actions(spark, folder))


def budget_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact list with cumulative cost and value."""
    return write_contact_list(
        _prepare_actions_for_filtering(spark, folder), scratch_store(spark)
    )


def budget_best_value_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Select the customers that yield the most net value within the default budget."""
    return budgets.best_value_plan(_prepare_actions_for_filtering(spark, folder))


def sliced_budget_planner(spark: SparkSession, folder: str) -> DataFrame:
    """Compute budget steps, last rank and top decile for each combination of the three slicers."""
    return plan_sliced_budgets(
        create_run_with_tables(spark, folder, "customer_actions").store
    )


def _prepare_actions_for_filtering(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of ``build_planned_actions`` with a pushdown barrier on net value.

    The barrier keeps downstream filters from re-evaluating the long net value expression.
    """
    net_value = with_pushdown_barrier(F.col("expected_net_value"))
    return build_planned_actions(spark, folder).withColumn(
        "expected_net_value", net_value
    )
