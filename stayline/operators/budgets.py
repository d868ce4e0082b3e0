"""Allocate budgets to customer actions and estimate the expected return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS
from stayline.functions.numeric import zero_if_null, total
from stayline.functions.rules import with_pushdown_barrier, first_match
from stayline.operators.actions import priority_order, filter_profitable_actions
from stayline.operators.campaigns import priority_key, summarize_options
from stayline.operators.ranking import with_running_totals
from stayline.operators.statistics import SKETCH_ACCURACY
from stayline.sources.small import measure

BUDGETS = DEFAULTS.campaigns.budgets
CONTACT_COLUMNS = ("next_best_action", "final_action_cost", "expected_net_value")
HEAD_SHARES = (0.001, 0.01, 0.1)


def budget_plan(actions: DataFrame, budgets: Sequence[int] = BUDGETS) -> DataFrame:
    """Summarize what each budget funds in priority order, never skipping to a cheaper customer."""
    eligible = filter_profitable_actions(actions).select(
        "customer_id",
        "priority_score",
        "final_action_cost",
        "expected_clv_saved",
        "expected_net_value",
        "expected_roi",
    )
    candidates = within_reach(eligible, priority_key(), max(budgets))
    ranked = with_running_totals(
        candidates, priority_order(), {"cost": F.col("final_action_cost")}
    )
    return summarize_options(
        ranked.where(F.col("running_cost") <= max(budgets)),
        "budget",
        budgets,
        F.col("running_cost") <= F.col("budget"),
        customers_targeted=F.count("running_cost"),
        total_action_cost=total("final_action_cost"),
        expected_clv_saved=total("expected_clv_saved"),
        expected_net_value=total("expected_net_value"),
        avg_expected_roi=zero_if_null(F.avg("expected_roi")),
    )


def budget_targeted_value(
    actions: DataFrame, budgets: Sequence[int] = DEFAULTS.campaigns.slider_budgets
) -> DataFrame:
    """Compute the totals for the dashboard's budget slider.

    All customers are eligible, and those tied on priority are included or excluded as a group.
    """
    candidates = within_reach(actions, priority_key(), max(budgets))
    priority_levels = candidates.groupBy(priority_key()).agg(
        F.count("*").alias("tied"),
        F.sum("final_action_cost").alias("cost"),
        F.sum("expected_net_value").alias("value"),
    )
    ranked = with_running_totals(
        priority_levels, [F.desc("level")], {"cost": F.col("cost")}
    )
    return summarize_options(
        ranked.where(F.col("running_cost") <= max(budgets)),
        "budget",
        budgets,
        F.col("running_cost") <= F.col("budget"),
        customers_targeted=total("tied"),
        total_action_cost=total("cost"),
        targeted_net_value=total("value"),
    )


def budget_worklist(actions: DataFrame, budgets: Sequence[int] = BUDGETS) -> DataFrame:
    """Rank profitable actions by priority, with cumulative cost and value for choosing a cutoff."""
    ranked = with_running_totals(
        filter_profitable_actions(actions).select(
            "customer_id", "priority_score", *CONTACT_COLUMNS
        ),
        priority_order(),
        {
            "customers": F.lit(1),
            "cost": F.col("final_action_cost"),
            "value": F.col("expected_net_value"),
        },
    )
    smallest_budget = first_match(
        (F.col("running_cost") <= budget, budget) for budget in sorted(budgets)
    )
    return ranked.select(
        "customer_id",
        F.col("running_customers").alias("position"),
        *CONTACT_COLUMNS,
        F.col("running_cost").alias("cumulative_cost"),
        F.col("running_value").alias("cumulative_net_value"),
        smallest_budget.cast("bigint").alias("smallest_budget"),
    )


def best_value_plan(
    actions: DataFrame, budget: float = DEFAULTS.campaigns.standard_budget
) -> DataFrame:
    """Select customers greedily by net value per unit cost, up to the budget.

    No selection returns more for the same spend, and less than one action's cost is left unspent.
    The optimality gap is therefore at most ``largest cost / budget``: 0.22% with the defaults.
    """
    eligible = filter_profitable_actions(actions).select(
        "customer_id", *CONTACT_COLUMNS
    )
    cost_per_value = F.col("final_action_cost") / F.col("expected_net_value")
    candidates = within_reach(eligible, -cost_per_value, budget)
    ranked = with_running_totals(
        candidates,
        [cost_per_value, F.col("customer_id")],
        {"cost": F.col("final_action_cost")},
    )
    return ranked.where(F.col("running_cost") <= budget).select(*eligible.columns)


def within_reach(actions: DataFrame, score: Column, budget: float) -> DataFrame:
    """Prune customers that the budget cannot cover when spent in descending ``score`` order.

    A budget covers a bounded number of customers regardless of table size, so most need no ranking.
    If a top fraction exceeds the budget even at the minimum action cost, allowing for the quantile
    sketch's approximation error, every row below its cutoff can be dropped.
    """
    quantiles = [1 - fraction for fraction in HEAD_SHARES]
    row_count, min_cost, cutoffs = measure(
        actions,
        size=F.count(score),
        cheapest=F.min("final_action_cost"),
        cutoffs=F.percentile_approx(score, quantiles, SKETCH_ACCURACY),
    )
    for fraction, cutoff in zip(HEAD_SHARES, cutoffs or []):
        min_top_rows = (fraction - 1 / SKETCH_ACCURACY) * row_count - 1
        if min_top_rows * min_cost > budget:
            scored = actions.withColumn("_merit", with_pushdown_barrier(score))
            return scored.where(F.col("_merit") >= cutoff).drop("_merit")
    return actions
