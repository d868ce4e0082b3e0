"""Test reports against hand-computed results on small synthetic inputs with ties, nulls and boundaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stayline.models import evaluation
from stayline.models.token_weights import token_weight_scorer
from stayline.operators import (
    budgets,
    campaigns,
    conversations,
    dashboard,
    health,
    history,
    loyalty,
    monitoring,
    planner,
    sentiment,
    strategy,
)
from stayline.operators.actions import ACTION_COLUMNS
from stayline.operators.warning_words import warning_words
from stayline.sources.inputs import Feeds
from stayline.sources.schemas import MESSAGE_LOG
from tests.support import assert_same_rows, day

PURCHASES_SCHEMA = "customer_id string, date date, amount double"
TEXTS_SCHEMA = "customer_id string, date date, text string"
JAN = day("2026-01-01")
FEB = day("2026-02-01")
MAR = day("2026-03-01")
GRAND_TOTAL_FILTER = "score_confidence = 'All' AND next_best_action = 'All'"


def after(start_date, days):
    return start_date + dt.timedelta(days)


@pytest.fixture
def customers(table):
    base_df = table(
        "customer_id string, health_segment string, score_confidence string, "
        "next_best_action string, health_score double, intervention_cost double, "
        "expected_net_value double, final_action_cost double, priority_score double",
        ("a", "Critical", "High", "Call", 10.0, 45.0, 90.0, 25.0, 0.9),
        ("b", "Critical", "Low", "Call", 30.0, 45.0, -45.0, 25.0, None),
        ("c", "At Risk", "High", "Offer", 50.0, 20.0, 45.0, 18.0, 0.5),
        ("d", "At Risk", "High", "Offer", 60.0, 20.0, 0.0, 18.0, 0.5),
    )
    return base_df.selectExpr(
        "*",
        "expected_net_value + intervention_cost AS expected_clv_saved",
        "expected_net_value / intervention_cost AS expected_roi",
        "priority_score AS churn_probability",
        "if(customer_id = 'a', 'Away; Unhappy', 'Away') AS top_driver",
        "'Tier ' || health_segment AS strategic_segment",
    )


def test_dashboard_kpis_aggregate_per_slicer_selection(customers):
    kpis_df = dashboard.dashboard_kpis(customers)
    assert_same_rows(
        kpis_df.where("health_segment = 'All' AND next_best_action = 'All'"),
        [
            (
                "All",
                "All",
                "All",
                4,
                37.5,
                2,
                2,
                0.5,
                0.5,
                90,
                220,
                130,
                90 / 130,
                65,
                135,
            ),
            (
                "All",
                "High",
                "All",
                3,
                40,
                2,
                1,
                2 / 3,
                1 / 3,
                135,
                220,
                85,
                135 / 85,
                42.5,
                135,
            ),
            ("All", "Low", "All", 1, 30, 0, 1, 0, 1, -45, 0, 45, -1, 0, 0),
        ],
    )
    assert kpis_df.count() == 1 + 3 * 2 + (3 + 2 + 3) + 3


def test_portfolio_roi_is_mean_of_ratios(customers):
    assert_same_rows(
        dashboard.portfolio_kpis(customers), [(4, 220, 90, (2 - 1 + 2.25 + 0) / 4)]
    )
    assert_same_rows(dashboard.portfolio_kpis(customers.limit(0)), [(0, 0, 0, None)])


def test_segment_and_action_ranks_break_ties_by_name(customers):
    expected_counts = [("At Risk", 2, 0.5, 1), ("Critical", 2, 0.5, 2)]
    assert_same_rows(dashboard.segment_counts(customers), expected_counts)
    expected_mix = [("Call", 2, 45, 0.5, 1), ("Offer", 2, 45, 1.125, 2)]
    assert_same_rows(dashboard.action_mix(customers), expected_mix)


def test_empty_cells_are_null_in_matrix_and_zero_in_pivot(customers):
    matrix_df = dashboard.confidence_matrix(customers, "health_segment")
    assert_same_rows(
        matrix_df, [("Critical", 90, None, -45), ("At Risk", 22.5, None, None)]
    )
    pivot_df = strategy.tier_confidence_pivot(customers)
    assert_same_rows(
        pivot_df, [("Tier Critical", 90, 0, -45), ("Tier At Risk", 22.5, 0, 0)]
    )


def test_value_decomposition_groups_by_full_driver_string(customers):
    breakdown_df = dashboard.value_decomposition(customers).where(
        f"health_segment = 'All' AND {GRAND_TOTAL_FILTER}"
    )
    expected = [("All", 0, 4, 90), ("Away", 1, 3, 0), ("Away; Unhappy", 1, 1, 90)]
    assert_same_rows(breakdown_df.drop(*dashboard.SLICERS), expected)


def test_summaries_ignore_null_probabilities_and_break_ties_ascending(customers):
    summary_df = strategy.strategic_summary(customers)
    assert_same_rows(
        summary_df,
        [
            ("Tier At Risk", "Offer", 2, 0.5, 22.5, 45, 18, 1),
            ("Tier Critical", "Call", 2, 0.9, 22.5, 45, 25, 2),
        ],
    )
    plans_df = budgets.budget_plan(customers, [42, 43, 500])
    executive_summary_df = strategy.executive_summary(
        summary_df, plans_df, dashboard.action_mix(customers)
    )
    assert_same_rows(executive_summary_df, [("Tier At Risk", 45, 43, 135, "Call", 45)])


def test_analysis_view_keeps_unmatched_customers(table):
    placeholder_exprs = (
        f"0 AS {column}" for column in ACTION_COLUMNS if column != "customer_id"
    )
    actions_df = table("customer_id string", "a", "A").selectExpr(
        "*", *placeholder_exprs
    )
    value_df = table(
        "customer_id string, intervention_cost double, retention_uplift_prob double, clv double",
        ("a", 45.0, 0.2, 999.0),
    )
    sentiment_df = table(
        "customer_id string, sentiment_mean double", ("A", -1.0), ("z", 1.0)
    )
    view_df = strategy.analysis_view(actions_df, value_df, sentiment_df)
    actual_df = view_df.select("customer_id", "clv", *view_df.columns[-3:])
    assert_same_rows(actual_df, [("a", 0, 45, 0.2, None), ("A", 0, None, None, -1)])


def test_top_decile_includes_ties_and_is_empty_for_nine_customers(spark):
    actions_df = spark.range(20).selectExpr(
        "if(id < 9, 'Critical', 'Healthy') AS health_segment",
        "'Low' AS score_confidence",
        "'Call' AS next_best_action",
        "CASE WHEN id = 0 THEN 0.9D WHEN id < 4 THEN 0.8D WHEN id < 9 THEN 0.1D END priority_score",
        "id - 1D AS expected_net_value",
    )
    assert_same_rows(
        campaigns.top_decile_value(actions_df).drop("slicer"),
        [
            *(
                (slicer_value, 20, 4, -1 + 0 + 1 + 2)
                for slicer_value in ("All", "Low", "Call")
            ),
            ("Critical", 9, 0, 0),
            ("Healthy", 11, 11, sum(range(8, 19))),
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_each_selection_is_ranked_independently_with_full_budget(
    customers, monkeypatch
):
    monkeypatch.setattr("stayline.operators.joins.ROWS_PER_TASK", 1)
    priority_ranks_df = planner.rank_priorities_by_selection(customers)
    assert_same_rows(
        planner.sliced_budgets(priority_ranks_df, [35, 61])
        .where(GRAND_TOTAL_FILTER)
        .drop(*dashboard.SLICERS[1:]),
        [
            ("All", 35, 4, 1, 25, 90, 1, 0, 0),
            ("All", 61, 4, 3, 61, 135, 2, 0, 0),
            ("Critical", 35, 2, 1, 25, 90, 1, 0, 0),
            ("Critical", 61, 2, 2, 50, 45, 2, 0, 0),
            ("At Risk", 35, 2, 0, 0, 0, 0, 0, 0),
            ("At Risk", 61, 2, 2, 36, 45, 1, 0, 0),
        ],
    )
    worklists_df = planner.sliced_worklists(customers, priority_ranks_df)
    overall_worklist_df = worklists_df.where(
        f"health_segment = 'All' AND {GRAND_TOTAL_FILTER}"
    )
    assert worklists_df.count() == 4 * 8
    assert_same_rows(
        overall_worklist_df.select("customer_id", "priority_rank", "cumulative_cost"),
        [("a", 1, 25), ("c", 2, 61), ("d", 2, 61), ("b", 4, 86)],
    )


@pytest.fixture
def message_log(table):
    def make_message(message_id, author_id, time_of_day, text, parent_id=None):
        timestamp = f"Tue Mar 04 {time_of_day}:00 +0000 2025"
        return (
            message_id,
            author_id,
            str(author_id != "Help"),
            timestamp,
            text,
            parent_id,
        )

    return table(
        MESSAGE_LOG.ddl,
        *[make_message(1, "7", "10:00", "terrible")] * 2,
        make_message(2, "Help", "09:00", "too early", 1),
        make_message(3, "Help", "11:30", "sorry", 1),
        make_message(4, "Help", "13:00", "again", 1),
        make_message(5, "7", "13:30", " ", 4),
        make_message(6, "8", "14:00", "slow", 5),
        make_message(7, "7", "14:00", "great", 6),
        make_message(8, "Help", "14:00", "at once", 7),
        make_message(9, "9", "15:00", "fast but slow"),
        make_message(10, "Help", "16:00", "a notice"),
    )


def test_response_time_uses_first_direct_reply_at_or_after_message(message_log):
    assert_same_rows(
        conversations.first_response_times(message_log),
        [
            ("TW-7", 2, 2, 0.75, 1.5),
            ("TW-8", 1, 0, None, None),
            ("TW-9", 1, 0, None, None),
        ],
    )


def test_threads_link_through_blank_messages_and_break_last_message_ties_by_id(
    message_log,
):
    threads_df = conversations.thread_resolution(message_log)
    assert_same_rows(
        threads_df.withColumn(
            "opened_at", F.unix_seconds("opened_at") % 86_400 / 3_600
        ),
        [(1, 3, 4, 2, 10, 4, -1, 1), (9, 1, 0, 1, 15, None, 0, 0)],
    )


def test_feed_quality_counts_handle_duplicates_and_boundary_values(table):
    purchases_df = table(
        f"{PURCHASES_SCHEMA}, received_at string",
        ("CUST-1", MAR, math.nan, "2026-03-02 23:59:59Z"),
        ("CUST-1", MAR, math.nan, "2026-03-03 00:00:00Z"),
        ("CUST-1 ", after(MAR, 1), -5.0, "2026-03-02 00:00:00Z"),
        (None, after(MAR, -1), math.inf, "2026-03-01 00:00:00Z"),
    ).withColumn("received_at", F.to_timestamp("received_at"))
    tickets_df = purchases_df.where("amount = -5").withColumn(
        "text", F.lit("\N{EM SPACE}")
    )
    assert_same_rows(
        monitoring.feed_quality(
            Feeds(purchases_df, tickets_df, tickets_df.limit(0)), MAR
        ),
        [
            ("purchases", MAR, 3, 0, 1, 2, 1, 1, 1),
            ("purchases", FEB, 1, 1, 0, 1, 0, 0, 0),
            ("support_tickets", MAR, 1, 0, 1, 1, 0, 0, 1),
        ],
    )


def test_coverage_and_daily_totals_match_ids_exactly(table):
    feeds = Feeds(
        table(
            PURCHASES_SCHEMA, ("a", JAN, 2.0), ("a", JAN, math.inf), (None, JAN, 3.0)
        ),
        table(TEXTS_SCHEMA, ("A", JAN, "é😀"), ("a", FEB, None)),
        table(TEXTS_SCHEMA),
    )
    risk_scores_df = table(
        "customer_id string, churn_probability double", ("a", 0.0), ("z", 1.1)
    )
    assert_same_rows(
        [
            list(map(int, row))
            for row in monitoring.customer_coverage(feeds, risk_scores_df).collect()
        ],
        [(1, 1, 0, 1, 1, 3), (0, 1, 0, 0, 1, 1), (0, 0, 0, 0, 1, 0)],
    )
    assert_same_rows(
        monitoring.daily_totals(feeds),
        [
            ("purchases", JAN, 3, 1, 5, 0),
            ("support_tickets", JAN, 1, 1, 0, 2),
            ("support_tickets", FEB, 1, 1, 0, 0),
        ],
    )


def test_rolling_window_includes_thirty_day_boundary(table):
    messages = [(0, "great"), (0, "great"), (30, None), (31, "terrible")]
    texts_df = table(
        TEXTS_SCHEMA,
        *(("a", after(JAN, days), text) for days, text in messages),
        (None, JAN, "slow"),
    )
    assert_same_rows(
        sentiment.daily_trend(sentiment.with_keyword_score(texts_df)).drop(
            "customer_id"
        ),
        [
            (JAN, 2, 1, 1, 0),
            (after(JAN, 30), 1, 2 / 3, 2 / 3, 0),
            (after(JAN, 31), 1, 0.25, -0.5, -0.75),
        ],
    )


def test_engine_agreement_compares_labels_per_text(table):
    model = token_weight_scorer(
        table("token string, weight int", ("not", -2_000), ("great", 1_000))
    )
    texts_df = table("text string", "great", "great", "not great", "not fast nor slow")
    lower_confidence = 1 / (1 + math.exp(-1))
    higher_confidence = 1 / (1 + math.exp(-2))
    assert_same_rows(
        sentiment.engine_agreement(
            texts_df.withColumn("source", F.lit("x")), model
        ).drop("source"),
        [
            ("positive", "POSITIVE", 2, 0.5, 1, lower_confidence),
            ("positive", "NEGATIVE", 1, 0.25, 1, -lower_confidence),
            ("neutral", "NEGATIVE", 1, 0.25, 0, -higher_confidence),
        ],
    )


def test_warning_words_counts_each_customer_once_per_word(table):
    messages = [
        ("a", "Slow, slow!"),
        ("a", "slow app"),
        ("b", "app"),
        ("c", "42"),
        ("z", "slow"),
    ]
    outcomes_df = table("customer_id string, lapsed int", ("a", 1), ("b", 0), ("c", 0))
    assert_same_rows(
        warning_words(
            table("customer_id string, text string", *messages, ("b", None)),
            outcomes_df,
        ),
        [
            ("slow", 1, 0, 9, math.log(9) / math.sqrt(16 / 3), -1),
            ("app", 1, 1, 1, 0, 0),
        ],
    )


def test_boundary_scores_are_assigned_to_healthier_segment(spark):
    scored_df = spark.range(1).selectExpr(
        "double(NULL) AS churn_probability",
        "0 AS churned",
        "0D AS sentiment_component",
        "0D AS rfm_component",
        "'At Risk' AS health_segment",
    )
    # The score equals the churn weight: 10, 20, ... 80 in 8, 7, ... 1 weight combinations respectively.
    grouped_outcomes = health.weight_sensitivity(scored_df).groupBy(
        "healthy", "at_risk", "critical", "customers_moved"
    )
    assert_same_rows(
        grouped_outcomes.count(), [(1, 0, 0, 1, 3), (0, 1, 0, 0, 12), (0, 0, 1, 1, 21)]
    )


def test_imputes_median_recency_for_customers_without_purchases(table):
    features_df = table(
        "customer_id string, recency_days long, frequency long, monetary_avg double, "
        "sentiment_mean double",
        ("a", 10, 4, math.inf, -1.0),
        ("b", 21, 2, 0.0, None),
        ("c", None, None, None, 1.0),
    )
    assert_same_rows(
        health.health_components(features_df),
        [
            ("a", 10, False, 1, 1, 0.5, 0, 0.85),
            ("b", 21, False, 0, 0.5, 0.5, 0.5, 0.3),
            ("c", 15.5, True, 0.5, 0, 0.5, 1, 0.35),
        ],
    )


def test_tied_probabilities_share_threshold_and_bin_edges_fall_in_upper_bin(table):
    predictions = [(1, 1.0), (1, 0.3), (0, 0.3), (0, 0.0), (1, None), (1, 1.5)]
    scored_df = table("churned int, churn_probability double", *predictions)
    assert_same_rows(
        evaluation.sweep_thresholds(scored_df),
        [
            (1, 1.0, 1, 0, 1, 0.5, 0, 2 / 3),
            (2, 0.3, 2, 1, 2 / 3, 1, 0.5, 0.8),
            (3, 0.0, 2, 2, 0.5, 1, 1, 2 / 3),
        ],
    )
    populated_bins = [
        (1, 1, 0, 0, 0, 0),
        (4, 2, 1, 0.3, 0.5, (0.49 + 0.09) / 2),
        (10, 1, 1, 1, 1, 0),
    ]
    empty_bins = [
        (bin_number, 0, 0, None, None, None) for bin_number in (2, 3, 5, 6, 7, 8, 9)
    ]
    assert_same_rows(
        evaluation.compute_calibration(scored_df), populated_bins + empty_bins
    )


def test_segment_migration_and_ninety_day_backtest(table):
    snapshots_df = table(
        "snapshot_date date, customer_id string, health_segment string, clv double",
        *((JAN, customer_id, "Healthy", 1.0) for customer_id in "ab"),
        (FEB, "a", "Healthy", 10.0),
        (FEB, "b", "Critical", 20.0),
        (FEB, "c", "Critical", 40.0),
    )
    assert_same_rows(
        history.segment_migration(snapshots_df, JAN),
        [
            (FEB, "Healthy", "Healthy", 1, 0.5, 10),
            (FEB, "Healthy", "Critical", 1, 0.5, 20),
            (FEB, "New", "Critical", 1, 1, 40),
        ],
    )
    purchase_rows = [
        ("a", 0, 5.0),
        ("a", 91, 7.0),
        ("b", 90, None),
        *[("c", 1, -2.0)] * 2,
    ]
    purchases_df = table(
        PURCHASES_SCHEMA,
        *(
            (customer_id, after(FEB, days), amount)
            for customer_id, days, amount in purchase_rows
        ),
    )
    assert_same_rows(
        history.segment_backtest(snapshots_df, purchases_df, [FEB]),
        [(FEB, "Healthy", 1, 1, 1, 0), (FEB, "Critical", 2, 0, 0, -4)],
    )


def test_cohort_retention_and_repurchase_curve_end_at_reference_date(table):
    purchases_df = table(
        PURCHASES_SCHEMA,
        *[("a", JAN, 1.0)] * 2,
        ("a", FEB, None),
        ("b", after(JAN, 28), 4.0),
        ("b", after(MAR, 1), 8.0),
        (None, JAN, 16.0),
    )
    assert_same_rows(
        loyalty.cohort_retention(purchases_df, MAR),
        [(JAN, 0, 2, 6, 1), (JAN, 1, 1, 0, 0.5)],
    )
    # "a" repurchased after 31 days and is then censored at 28 days; "b" is censored at 31 days.
    assert_same_rows(
        loyalty.repurchase_curve(purchases_df, MAR),
        [(28, 3, 0, 1, 1), (31, 2, 1, 1, 0.5)],
    )
