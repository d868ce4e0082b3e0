"""Tests for scoring rules using hand-calculated examples and boundary values."""

from __future__ import annotations

import pytest

from stayline.config import DEFAULTS, apply_overrides
from stayline.operators.actions import (
    with_next_action,
    with_priority,
    with_risk_reasons,
)
from stayline.operators.budgets import budget_plan
from stayline.operators.campaigns import best_scenario, campaign_scenarios
from stayline.operators.features import base_churn_rate, churn_label
from stayline.operators.grades import (
    CONFIDENCE,
    HIGH_RETURN,
    HIGH_VALUE,
    population_thresholds,
    with_grades,
)
from stayline.operators.health import COMPONENT_COLUMNS, assign_segment, with_components
from stayline.operators.sentiment import with_keyword_score
from stayline.operators.strategy import with_tier
from stayline.operators.value import with_expected_value
from stayline.plans.scoring import build_features, plan_actions, score_customers
from stayline.sources.inputs import Feeds
from stayline.sources.schemas import TICKETS
from stayline.sources.small import create_small_dataframe
from tests.support import assert_same_rows, day

TODAY = day("2026-03-01")


@pytest.fixture(scope="module")
def feeds(spark):
    def make_feed(column_ddl, *rows):
        parsed_rows = [
            (customer_id, day(date), value) for customer_id, date, value in rows
        ]
        return create_small_dataframe(
            spark, parsed_rows, f"customer_id string, date date, {column_ddl}"
        )

    # All customers and texts are synthetic.
    purchases_df = make_feed(
        "amount double",
        ("a", "2026-01-10", 100),
        ("a", "2026-02-01", 200),
        ("a", "2026-02-19", 300),
        ("b", "2025-09-01", 400),
        ("b", "2025-10-02", 400),
        ("c", "2025-11-21", 50),
        ("d", "2025-11-01", 80),
        ("d", "2025-12-01", 120),
    )
    tickets_df = make_feed(
        "text string",
        ("a", "2025-12-01", "Please resend the invoice"),
        ("b", "2026-01-20", "TERRIBLE packaging"),
        ("b", "2026-01-21", "Slow replies and my case is unresolved"),
        ("d", "2025-12-05", "Slow replies and my case is unresolved"),
    )
    mentions_df = make_feed(
        "text string",
        ("a", "2026-02-20", "Great onboarding, the parcel came fast"),
        ("z", "2026-02-01", "Disappointed: bugs, bugs and more bugs"),
    )
    return Feeds(purchases_df, TICKETS.conform(tickets_df), mentions_df)


@pytest.fixture(scope="module")
def risks(spark):
    rows = zip("abcd", (0.1, 0.9, 0.2, 0.4))
    return create_small_dataframe(
        spark, rows, "customer_id string, churn_probability double"
    )


@pytest.fixture(scope="module")
def customers(feeds, risks):
    return plan_actions(score_customers(feeds, risks, TODAY))


def column(df, name):
    return [row[0] for row in df.orderBy("customer_id").select(name).collect()]


def test_features_match_expected_values(feeds):
    features_df = build_features(feeds, TODAY)
    assert_same_rows(
        features_df.select(
            "customer_id", "recency_days", "sentiment_trend", "clv", "churned"
        ),
        [
            ("a", 10, 0.5, 2400, 0),
            ("b", 150, 1 / 3, 3200, 1),
            ("c", 100, 0, 200, 0),
            ("d", 90, 0, 800, 0),
        ],
    )


def test_scores_and_actions_match_expected_values(customers):
    assert column(customers, "health_score") == [90.86, 17.50, 53.43, 43.50]
    assert column(customers, "health_segment") == [
        "Healthy",
        "Critical",
        "At Risk",
        "At Risk",
    ]
    assert column(customers, "expected_net_value") == pytest.approx(
        [-3.2, 780.6, -13.6, 41.86667]
    )
    assert column(customers, "score_confidence") == ["High", "High", "Low", "Medium"]
    assert column(customers, "final_action_cost") == [3, 55, 18, 22]
    assert (
        column(customers, "top_driver")[3] == "Negative sentiment; Low purchase recency"
    )
    expected_priorities = pytest.approx([0.239545, 0.855, 0.197273, 0.328772], abs=1e-6)
    assert column(customers, "priority_score") == expected_priorities


def test_reports_match_expected_values(customers):
    thresholds_df = population_thresholds(customers)
    assert_same_rows(
        thresholds_df.select("base_churn_rate", "volume_q33", "volume_q66", "clv_p75"),
        [(0.25, 2.98, 3.98, 2600)],
    )
    assert_same_rows(best_scenario(campaign_scenarios(customers)), [(None, 780.6)])
    targeted_df = budget_plan(customers, [54, 55, 77]).select(
        "budget", "customers_targeted"
    )
    assert_same_rows(targeted_df, [(54, 0), (55, 1), (77, 2)])


def test_config_overrides_propagate_to_actions(feeds, risks):
    overrides = {"health": {"at_risk_from": 50}, "actions": {"callback": {"cost": 30}}}
    settings = apply_overrides(DEFAULTS, overrides)
    customers_df = plan_actions(
        score_customers(feeds, risks, TODAY, settings), settings
    )
    assert column(customers_df, "final_action_cost") == [3, 55, 18, 30]


def test_rejects_unknown_config_key():
    with pytest.raises(
        ValueError, match="HealthRules has no setting named healty_from"
    ):
        apply_overrides(DEFAULTS, {"health": {"healty_from": 75}})


def test_keywords_ignore_word_boundaries_and_negation(table):
    scores = {
        "unresolved": 0,
        "breakfast": 1,
        "not great": 1,
        "SLOW slow, solved": 0,
        None: 0,
    }
    scores["x " * 50_000 + "bugs"] = -1
    scored_df = with_keyword_score(table("text string", *scores))
    assert_same_rows(scored_df.select("text", "sentiment_score"), scores.items())


def test_churn_label_thresholds_are_exclusive(table):
    cases = [(91, -0.10, 0, 0), (91, -0.11, 0, 1)]
    cases += [(110, 0, 6, 0), (111, 0, 5, 0), (111, None, 6, 1)]
    df = table(
        "recency_days int, sentiment_mean double, ticket_volume int, label int", *cases
    )
    assert_same_rows(df.withColumn("label", churn_label()), cases)


def test_base_churn_rate_is_clamped_to_minimum(table):
    df = table("recency_days int, sentiment_mean double", (91, -0.15), (90, -1))
    assert df.agg(base_churn_rate()).first()[0] == 0.03


def test_constant_features_scale_to_midpoint(table):
    schema = (
        "recency_days int, frequency int, monetary_avg double, sentiment_mean double"
    )
    scaled_df = with_components(table(schema, (5, 2, 9.5, 0.1), (5, 2, 9.5, 0.1)))
    assert_same_rows(scaled_df.select(*COMPONENT_COLUMNS), [[0.5] * 5] * 2)


def test_segment_lower_bounds_are_inclusive(table):
    segments = {70.0: "Healthy", 69.99: "At Risk", 40.0: "At Risk", 39.99: "Critical"}
    scores_df = table("score double", *segments)
    assert_same_rows(
        scores_df.select("score", assign_segment(scores_df.score)), segments.items()
    )


def test_cost_and_uplift_have_defaults_and_limits(table):
    cases = [
        ("Other", None, 15, 0.10),
        ("Healthy", 1.0, 8, 0.02),
        ("Critical", -1.0, 45, 0.30),
    ]
    schema = "health_segment string, sentiment_mean double, churn_probability double, clv double"
    value_df = with_expected_value(
        table(schema, *((*case[:2], 0.5, 100) for case in cases))
    )
    columns = [
        "health_segment",
        "sentiment_mean",
        "intervention_cost",
        "retention_uplift_prob",
    ]
    assert_same_rows(value_df.select(*columns), cases)


def test_equal_volumes_all_have_high_confidence(table):
    schema = "ticket_volume int, social_mentions_count int, frequency int"
    df = table(schema, (1, 2, 0), (0, 0, 3))
    assert_same_rows(with_grades(df, CONFIDENCE).select(CONFIDENCE), [["High"]] * 2)


def test_boundary_values_trigger_risk_reasons_but_no_escalation(table):
    customer_df = table(
        "health_segment string, is_high_value boolean, sentiment_mean double, recency_days int, "
        "churn_probability double, ticket_volume int, social_mentions_count int",
        ("At Risk", True, -0.2, 90, None, 5, 5),
    )
    result = with_risk_reasons(with_next_action(customer_df)).first()
    assert result.next_best_action == "Automated check-in email"
    assert result.top_driver == "Negative sentiment; Low purchase recency"


def test_risk_reasons_are_limited_to_three(table):
    df = table(
        "churn_probability double, sentiment_mean double, recency_days int, ticket_volume int, "
        "social_mentions_count int",
        (0.6, -1, 200, 6, 6),
        (0.59, 0, 0, 6, 6),
        (0.59, 0, 0, 0, 0),
    )
    assert [row.top_driver for row in with_risk_reasons(df).collect()] == [
        "High churn probability; Negative sentiment; Low purchase recency",
        "High ticket volume; High social complaint activity",
        "Stable behavior",
    ]


def test_priority_handles_negative_values_and_null_probability(table):
    df = table(
        "churn_probability double, expected_net_value double, final_action_cost double, "
        "score_confidence string",
        (1.0, -5, 0.5, "Unheard of"),
        (None, -8, 0.5, "High"),
    )
    assert_same_rows(
        with_priority(df).select("priority_score"), [(0.45 + 0.16 - 0.05,), (None,)]
    )


def test_healthy_high_roi_customer_is_assigned_expansion_tier(table):
    df = table(
        "health_segment string, clv double, sentiment_mean double, expected_roi double",
        ("Healthy", 1, 0, 9),
        ("Healthy", 9, 0, 1),
    )
    tiered_df = with_tier(with_grades(df, HIGH_VALUE, HIGH_RETURN))
    tiers = [row.strategic_segment for row in tiered_df.collect()]
    assert tiers == ["Tier E Expansion", "Tier F Maintain"]
