"""Assign each customer a next best action, the reasons for it, and a contact priority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import (
    AT_RISK,
    CRITICAL,
    DEFAULTS,
    HEALTHY,
    ActionRules,
    PriorityRules,
    ReasonRules,
    Settings,
)
from stayline.functions.numeric import SCORE_DECIMALS, round_to
from stayline.functions.rules import first_match, lookup
from stayline.operators.grades import HIGH_VALUE, with_grades
from stayline.operators.joins import join_customer_tables
from stayline.operators.statistics import population_statistics

ACTION_COLUMNS = (
    "customer_id",
    "health_segment",
    "health_score",
    "churn_probability",
    "clv",
    "expected_clv_saved",
    "expected_net_value",
    "expected_roi",
    "score_confidence",
    "next_best_action",
    "action_reason",
    "top_driver",
    "final_action_cost",
    "priority_score",
)


def with_next_action(
    customers: DataFrame, rules: ActionRules = DEFAULTS.actions
) -> DataFrame:
    """Add the action, reason and cost of the first matching rule. Requires ``is_high_value``."""
    is_critical, is_at_risk, is_healthy = (
        F.col("health_segment") == segment for segment in (CRITICAL, AT_RISK, HEALTHY)
    )
    is_high_value = F.col(HIGH_VALUE)
    ordered_rules = [
        (is_critical & is_high_value, rules.outreach),
        (is_critical, rules.callback),
        (
            is_at_risk & (F.col("sentiment_mean") < rules.sentiment_below),
            rules.resolution,
        ),
        (is_at_risk & (F.col("recency_days") > rules.recency_above), rules.offer),
        (is_healthy & is_high_value, rules.upsell),
        (F.lit(True), rules.check_in),
    ]
    conditions, actions = zip(*ordered_rules)
    rule_index = F.col("_rule")
    return (
        customers.withColumn(
            "_rule", first_match(zip(conditions, range(len(ordered_rules))))
        )
        .withColumns(
            {
                "next_best_action": F.get(
                    F.lit([action.name for action in actions]), rule_index
                ),
                "action_reason": F.get(
                    F.lit([action.reason for action in actions]), rule_index
                ),
                "final_action_cost": F.get(
                    F.lit([action.cost for action in actions]), rule_index
                ),
            }
        )
        .drop("_rule")
    )


def with_risk_reasons(
    customers: DataFrame, rules: ReasonRules = DEFAULTS.reasons
) -> DataFrame:
    """Add ``top_driver``: a human-readable list of the first few matching risk reasons."""
    conditions = {
        "High churn probability": F.col("churn_probability") >= rules.probability_from,
        "Negative sentiment": F.col("sentiment_mean") <= rules.sentiment_up_to,
        "Low purchase recency": F.col("recency_days") >= rules.recency_from,
        "High ticket volume": F.col("ticket_volume") >= rules.tickets_from,
        "High social complaint activity": F.col("social_mentions_count")
        >= rules.mentions_from,
    }
    matched_reasons = F.array_compact(
        F.array(
            *(F.when(condition, reason) for reason, condition in conditions.items())
        )
    )
    reasons_text = F.array_join(F.slice(matched_reasons, 1, rules.reasons_shown), "; ")
    return customers.withColumn(
        "top_driver",
        F.coalesce(F.nullif(reasons_text, F.lit("")), F.lit("Stable behavior")),
    )


def with_priority(
    customers: DataFrame, rules: PriorityRules = DEFAULTS.priority
) -> DataFrame:
    """Add ``priority_score``, which rises with risk, value and confidence, and falls with cost.

    Value and cost are scaled by their maximum across all customers. The priority is null when the
    churn probability is null.
    """
    max_values = population_statistics(
        customers,
        {
            "value": F.greatest(F.max("expected_net_value"), F.lit(1.0)),
            "cost": F.greatest(F.max("final_action_cost"), F.lit(1.0)),
        },
    )
    confidence_factor = lookup(
        F.col("score_confidence"), rules.trust, rules.other_trust
    )
    priority = (
        rules.probability_weight * F.col("churn_probability")
        + rules.value_weight
        * F.greatest("expected_net_value", F.lit(0.0))
        / max_values["value"]
        + rules.confidence_weight * confidence_factor
        - rules.cost_weight * F.col("final_action_cost") / max_values["cost"]
    )
    return customers.withColumn("priority_score", round_to(priority, SCORE_DECIMALS))


def with_decisions(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add action, reasons and priority. Requires ``score_confidence`` and ``is_high_value``."""
    prioritized = with_priority(
        with_next_action(customers, settings.actions), settings.priority
    )
    return with_risk_reasons(prioritized, settings.reasons)


def customer_actions(
    customer_value: DataFrame, features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the action table from separate customer value and feature tables."""
    customers = join_customer_tables(
        with_grades(customer_value, HIGH_VALUE, settings=settings), features
    )
    return with_decisions(customers, settings).select(*ACTION_COLUMNS)


def priority_order() -> list[Column]:
    """Return the contact sort order. Ties are common and are broken by ``customer_id``."""
    return [F.desc_nulls_last("priority_score"), F.asc("customer_id")]


def filter_profitable_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a positive expected net value."""
    return actions.where(F.col("expected_net_value") > 0)
