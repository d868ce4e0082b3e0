"""End-to-end pipeline runs and downstream steps: publishing, validation, refreshes and upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline.operators.history import month_starts
from stayline.operators.joins import join_customer_tables
from stayline.plans import retention
from stayline.plans.analysis import analyse_decisions
from stayline.plans.incremental import ACTION_LIST, upsert_action_list
from stayline.plans.publish import publish_run, refresh_export
from stayline.plans.quality import check_outputs
from stayline.plans.schedule import ACTION_HISTORY, run_on_schedule
from stayline.plans.scoring import plan_actions, score_customers
from stayline.plans.shortcut import write_customer_tables
from stayline.plans.stages import Run, build_campaign_scenarios, evaluate_risk_scores
from stayline.queries.common import (
    PREVIOUS_RUN_DATE,
    REFERENCE_DATE,
    load_feeds_and_risk_scores,
    create_run,
    create_run_with_tables,
    scratch_store,
)
from stayline.session import run_concurrently
from stayline.sources.inputs import arrived_before, read_table
from stayline.sources.live import LiveTable
from stayline.sources.schemas import MESSAGE_LOG, UPLOADS
from stayline.sources.scratch import create_scratch_directory
from stayline.sources.store import TableStore


def retention_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score, assign actions and publish from raw feeds. Return actions and churn labels."""
    run = Run(folder, scratch_store(spark), REFERENCE_DATE)
    retention.run_retention(run)
    actions_df, features_df = run.store.read_all("customer_actions", "features")
    return join_customer_tables(
        actions_df, features_df.select("customer_id", "churned")
    )


def retention_run_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the accepted CSV uploads."""
    run = Run(create_scratch_directory(spark), scratch_store(spark), REFERENCE_DATE)
    retention.run_from_uploads(read_table(spark, folder, UPLOADS), run)
    return join_customer_tables(
        *run.store.read_all("customer_actions", "features")
    ).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_avg",
        "sentiment_mean",
        "clv",
        "churned",
        "score_confidence",
        "churn_probability",
        "health_score",
        "health_segment",
        "expected_net_value",
        "next_best_action",
        "priority_score",
    )


def retention_run_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the support message log, using synthetic purchases."""
    run = Run(create_scratch_directory(spark), scratch_store(spark), REFERENCE_DATE)
    retention.run_from_messages(read_table(spark, folder, MESSAGE_LOG), run)
    return join_customer_tables(
        *run.store.read_all("customer_actions", "features")
    ).select(
        "customer_id",
        "ticket_volume",
        "social_mentions_count",
        "sentiment_mean",
        "recency_days",
        "frequency",
        "monetary_avg",
        "clv",
        "churned",
        "churn_probability",
        "health_score",
        "health_segment",
        "expected_net_value",
        "score_confidence",
        "next_best_action",
        "priority_score",
    )


def scheduled_retention_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Execute five runs two months apart, retraining only on drift. Return the action history."""
    output_store = scratch_store(spark)
    for run_date in month_starts(REFERENCE_DATE, 9)[::2]:
        run_on_schedule(folder, output_store, run_date)
    return output_store.read(ACTION_HISTORY).select(
        "run_date",
        "customer_id",
        "trained_on",
        "max_psi",
        "clv",
        "churned",
        "churn_probability",
        "health_score",
        "health_segment",
        "expected_net_value",
        "next_best_action",
        "priority_score",
    )


def publish_bi_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven dashboard tables and return their sizes and control totals."""
    return publish_run(
        folder, _write_export_inputs(create_run(spark, folder)), scratch_store(spark)
    )


def output_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline stages, then the twelve pre-release data quality checks."""
    run = create_run(spark, folder)
    retention.run_stages(run)
    return check_outputs(folder, run.store)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-value tier, budget and action for a run."""
    run = create_run_with_tables(
        spark, folder, "customer_actions", "customer_value", "features"
    )
    return analyse_decisions(run.store)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace last month's export with the current one and report changes to published tables."""
    current_run = create_run(spark, folder)
    previous_run = replace(
        create_run(spark, folder),
        reference_date=PREVIOUS_RUN_DATE,
        received_before=PREVIOUS_RUN_DATE,
    )
    export_store = scratch_store(spark)
    _write_export_inputs(previous_run, keep_totals=True)
    jobs = (
        lambda: publish_run(folder, previous_run.store, export_store),
        lambda: _write_export_inputs(current_run, since=previous_run),
    )
    previous_summary_df, output_store = run_concurrently(spark, lambda job: job(), jobs)
    return refresh_export(folder, output_store, export_store, previous_summary_df)


def action_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current run into last month's action list, identifying new and changed actions."""
    feeds, risk_scores_df = load_feeds_and_risk_scores(spark, folder)
    feeds_by_date = {
        PREVIOUS_RUN_DATE: feeds.where(arrived_before(PREVIOUS_RUN_DATE)),
        REFERENCE_DATE: feeds,
    }
    previous_df, current_df = run_concurrently(
        spark,
        lambda day: plan_actions(
            score_customers(feeds_by_date[day], risk_scores_df, day)
        ),
        feeds_by_date,
    )
    action_list = LiveTable(spark, create_scratch_directory(spark), ACTION_LIST)
    upsert_action_list(action_list, previous_df, PREVIOUS_RUN_DATE)
    return upsert_action_list(action_list, current_df, REFERENCE_DATE)


def _write_export_inputs(
    run: Run, keep_totals: bool = False, since: Run | None = None
) -> TableStore:
    """Write all output tables required to build an export."""
    table_names = ("features", "health_scores", "customer_value", "customer_actions")
    write_customer_tables(run, *table_names, keep_totals=keep_totals, since=since)
    report_stages = (build_campaign_scenarios, evaluate_risk_scores)
    run_concurrently(run.store.spark, lambda stage: stage(run), report_stages)
    return run.store
