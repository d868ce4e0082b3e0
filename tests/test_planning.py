from __future__ import annotations

import numpy as np
import pytest

from stayline.operators import budgets, campaigns
from stayline.plans.analysis import write_contact_list
from tests.support import assert_same_rows, assert_same_table, read_stored_column


@pytest.fixture
def actions(table):
    """Return a factory that builds an actions DataFrame from (id, priority, cost, net value) rows."""

    def build(*rows):
        return table(
            "customer_id string, priority_score double, final_action_cost double, "
            "expected_net_value double, expected_clv_saved double, expected_roi double, "
            "churn_probability double, next_best_action string",
            *((*row, 1.0, 1.0, 0.5, "Call") for row in rows),
        )

    return build


def test_budget_plan_breaks_ties_but_targeted_value_does_not(actions):
    tied_df = actions(("a", 0.5, 25, 10), ("b", 0.5, 25, 20))
    assert budgets.budget_plan(tied_df, [30]).first().expected_net_value == 10
    targeted_value_df = budgets.budget_targeted_value(tied_df, [30, 50])
    assert_same_rows(targeted_value_df, [(30, 0, 0, 0), (50, 2, 50, 30)])


def test_budget_plan_does_not_skip_ahead_to_cheaper_customer(actions):
    actions_df = actions(
        ("a", 0.9, 3, 1), ("loss", 0.8, 3, 0), ("b", 0.7, 55, 1), ("c", 0.6, 3, 1)
    )
    assert budgets.budget_plan(actions_df, [10]).first().customers_targeted == 1


def test_null_priorities_rank_last(actions):
    actions_df = actions(
        ("d", None, 3, 1), ("c", None, 3, 1), ("b", -0.1, 3, 1), ("a", -0.1, 3, 1)
    )
    ranks = campaigns.with_priority_rank(actions_df).select(
        "customer_id", "priority_rank"
    )
    assert_same_rows(ranks, [("a", 1), ("b", 1), ("c", 3), ("d", 3)])
    top_customers = campaigns.top_priority(actions_df, 3).select(
        "customer_id", "position"
    )
    assert_same_rows(top_customers, [("a", 1), ("b", 2), ("c", 3)])


def test_scenarios_are_reported_when_no_action_is_profitable(actions):
    unprofitable_df = actions(("a", 0.5, 3, -1))
    names = ["Top 5%", "Top 10%", "Top 20%"]
    exact_fn = campaigns.campaign_scenarios
    approx_fn = campaigns.approx_campaign_scenarios
    assert_same_rows(
        exact_fn(unprofitable_df), [(name, 0, 0, 0, 0, None, None) for name in names]
    )
    assert_same_rows(
        approx_fn(unprofitable_df), [(name, 0, None, 0, 0, 0) for name in names]
    )


def test_approx_scenarios_have_cutoffs_within_tolerance_and_exact_totals(planned):
    eligible = planned.where("expected_net_value > 0").toPandas()
    num_eligible = len(eligible)
    priority = eligible["priority_score"]
    scenario_rows = campaigns.approx_campaign_scenarios(planned).collect()
    scenarios = {row.scenario: row for row in scenario_rows}
    for percent in (5, 10, 20):
        row = scenarios[f"Top {percent}%"]
        targeted = eligible[priority >= row.priority_cutoff]
        assert row.priority_cutoff in set(priority)
        assert (priority > row.priority_cutoff).sum() <= (
            percent / 100 + 0.001
        ) * num_eligible + 1
        assert len(targeted) >= (percent / 100 - 0.001) * num_eligible - 1
        assert (row.eligible_customers, row.customers_targeted) == (
            num_eligible,
            len(targeted),
        )
        assert row.expected_net_value == pytest.approx(
            targeted["expected_net_value"].sum()
        )


@pytest.mark.parametrize("budget", [11_000, 25_000, 1_000_000])
def test_best_value_plan_is_within_half_percent_of_knapsack_optimum(planned, budget):
    eligible = planned.where("expected_net_value > 0").toPandas()
    costs = eligible["final_action_cost"].astype(int)
    best_values = np.zeros(min(budget, costs.sum()) + 1)
    for cost, value in zip(costs, eligible["expected_net_value"]):
        best_values[cost:] = np.maximum(best_values[cost:], best_values[:-cost] + value)

    plan = budgets.best_value_plan(planned, budget).toPandas()
    assert plan["customer_id"].is_unique and plan["final_action_cost"].sum() <= budget
    assert plan["expected_net_value"].sum() >= 0.995 * best_values[-1]
    assert (len(plan) == len(eligible)) == (costs.sum() <= budget)


@pytest.mark.parametrize("budget", [250, 2_900, 29_000])
def test_pruning_rows_beyond_budget_does_not_change_plans(spark, monkeypatch, budget):
    actions_df = spark.range(100_000).selectExpr(
        "string(id) AS customer_id",
        "if(id % 3 = 0, null, round(sin(id), 4)) AS priority_score",
        "if(id % 50 = 0, 55d, 3d) AS final_action_cost",
        "id % 977 + 1d AS expected_net_value",
        "1d AS expected_clv_saved",
        "1d AS expected_roi",
        "'Call' AS next_best_action",
    )

    def build_plans():
        return [
            budgets.budget_plan(actions_df, [budget]),
            budgets.budget_targeted_value(actions_df, [budget]),
            budgets.best_value_plan(actions_df, budget),
        ]

    assert (
        budgets.within_reach(actions_df, campaigns.priority_key(), budget).count()
        < budget * 2
    )
    pruned_plans = build_plans()
    monkeypatch.setattr(budgets, "within_reach", lambda df, sort_key, budget: df)
    for actual, expected in zip(pruned_plans, build_plans()):
        assert_same_table(actual, expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_contact_list_is_written_in_order_and_matches_budget_plan(planned, store):
    contacts = write_contact_list(planned, store).toPandas()
    assert read_stored_column(store, "budget_worklist", "position") == list(
        range(1, len(contacts) + 1)
    )
    for row in budgets.budget_plan(planned).collect():
        within_budget = contacts[contacts["smallest_budget"] <= row.budget]
        assert len(within_budget) == row.customers_targeted
        assert (
            within_budget["cumulative_cost"].max()
            == row.total_action_cost
            <= row.budget
        )
