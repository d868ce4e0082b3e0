"""Tests for physical plan properties that affect scalability but are not visible in results."""

from __future__ import annotations

import re

import pytest

from stayline.config import DEFAULTS
from stayline.models.splits import with_split
from stayline.operators import (
    budgets,
    campaigns,
    dashboard,
    distributions,
    health,
    uploads,
)
from stayline.operators.actions import filter_profitable_actions
from stayline.operators.profiles import customer_profiles
from stayline.operators.sentiment import keyword_scorer
from stayline.queries import intake, reports, sentiment
from stayline.queries.common import (
    REFERENCE_DATE,
    TRAINING_SNAPSHOT,
    load_feeds_and_risk_scores,
)
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import UPLOADS

pytestmark = pytest.mark.usefixtures("like_a_cluster")

PYTHON_OR_CROSS_JOIN = re.compile("Python|InPandas|InArrow|CartesianProduct|NestedLoop")
UNPARTITIONED_WINDOW = re.compile(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_customer_profiles_use_single_shuffle_after_partial_aggregation(
    spark, sample_folder, plan_of
):
    feeds, risk_scores = load_feeds_and_risk_scores(spark, sample_folder)
    profiles = customer_profiles(
        feeds, REFERENCE_DATE, keyword_scorer(), DEFAULTS.sentiment, risk_scores
    )
    plan = plan_of(profiles)
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan))
        == 1
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder, plan_of):
    summary_plan = plan_of(reports.transactions_summary(spark, sample_folder))
    assert "ReadSchema: struct<customer_id:string,amount:double>" in summary_plan
    snapshot = read_feeds(spark, sample_folder).dated_through(TRAINING_SNAPSHOT)
    assert "LessThanOrEqual(date,2025-12-01)" in plan_of(snapshot.purchases)


def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, sample_folder, plan_of
):
    for df in (
        sentiment.keyword_sentiment(spark, sample_folder),
        sentiment.model_sentiment(spark, sample_folder),
        intake.messages_to_tickets(spark, sample_folder),
        uploads.parse_uploads(read_table(spark, sample_folder, UPLOADS)),
        reports.customer_view(spark, sample_folder),
    ):
        plan = plan_of(df)
        assert "Exchange" not in plan and not PYTHON_OR_CROSS_JOIN.search(plan)


@pytest.mark.parametrize(
    "operator",
    [
        budgets.budget_plan,
        budgets.budget_targeted_value,
        budgets.budget_worklist,
        budgets.best_value_plan,
        campaigns.campaign_scenarios,
        campaigns.top_decile_value,
        campaigns.with_priority_rank,
        dashboard.dashboard_kpis,
        distributions.bootstrap_intervals,
        distributions.score_density,
        health.weight_sensitivity,
    ],
)
def test_reports_avoid_cross_joins_and_unpartitioned_windows(
    planned, plan_of, operator
):
    plan = plan_of(operator(planned))
    assert not PYTHON_OR_CROSS_JOIN.search(plan) and not UNPARTITIONED_WINDOW.search(
        plan
    )


def test_top_priority_avoids_global_sort(planned, plan_of):
    plan = plan_of(campaigns.top_priority(planned))
    assert (
        "TakeOrderedAndProject(limit=3000" in plan and "rangepartitioning" not in plan
    )


def test_net_value_filter_is_pushed_down_to_scan(planned, plan_of):
    pushdown_pattern = r"PushedFilters: \[.*GreaterThan\(expected_net_value,0.0\)"
    assert re.search(pushdown_pattern, plan_of(filter_profitable_actions(planned)))


def test_campaign_scenarios_prune_slices_beyond_largest_scenario(planned, plan_of):
    plan = plan_of(campaigns.campaign_scenarios(planned))
    assert re.search(r"PushedFilters: \[.*LessThan\(_slice,[23]\)", plan)


def test_with_split_does_not_sort_or_shuffle_features(features, plan_of):
    plan = plan_of(with_split(features))
    assert "Exchange" not in plan and "Sort" not in plan
