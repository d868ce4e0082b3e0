"""End-to-end tests for pipeline outputs, restarts, exports and data quality checks."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError, MissingTableError
from stayline.operators.dashboard import customer_view
from stayline.plans import retention, stages
from stayline.plans.publish import CONTROL_COLUMNS, publish_run
from stayline.plans.publish import manifest as manifest_of
from stayline.plans.quality import check_outputs
from stayline.plans.shortcut import CUSTOMER_TABLES, write_customer_tables
from stayline.plans.stages import Run
from stayline.queries import runs, sql
from stayline.queries.common import PREVIOUS_RUN_DATE, REFERENCE_DATE
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import MESSAGE_LOG, UPLOADS
from stayline.sources.store import TableStore
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_previous_run_sql,
    run_sql,
    read_stored_column,
)


@pytest.fixture(scope="module")
def finished_folder(spark, sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("finished")
    store = TableStore(spark, str(folder))
    retention.run_stages(Run(sample_folder, store, REFERENCE_DATE, train=False))
    return folder


@pytest.fixture
def finished(sample_folder, finished_folder, store):
    """Return a copy of a completed run on the supplied risk scores that the test may modify."""
    shutil.copytree(finished_folder, store.folder)
    return Run(sample_folder, store, REFERENCE_DATE, train=False)


@pytest.mark.parametrize("source", ["feeds", "uploads", "messages"])
def test_trained_run_actions_match_sql_given_same_probabilities(
    spark, larger_folder, small_models, store, tmp_path, source
):
    run = Run(str(tmp_path / "raw"), store, REFERENCE_DATE, small_models)
    if source == "feeds":
        run = replace(run, input_folder=larger_folder)
        manifest_df = retention.run_retention(run)
    elif source == "uploads":
        manifest_df = retention.run_from_uploads(
            read_table(spark, larger_folder, UPLOADS), run
        )
    else:
        manifest_df = retention.run_from_messages(
            read_table(spark, larger_folder, MESSAGE_LOG), run
        )

    inputs = read_feeds(spark, run.input_folder).by_name()
    inputs["risk_scores"] = store.read("model_predictions").selectExpr(
        "customer_id", "churn_probability AS risk"
    )
    inputs["message_log"] = read_table(spark, larger_folder, MESSAGE_LOG)
    tables = {name: df.toArrow() for name, df in inputs.items()}
    expected = run_sql(
        write_tables(tmp_path / "inputs", tables),
        sql.load_statement("customer_actions"),
    )
    export_store = TableStore(spark, f"{store.folder}/{retention.EXPORT_FOLDER}")
    assert_same_table(export_store.read("CustomerActions"), expected)
    assert (
        export_store.read("CustomerActions")
        .where("churn_probability IS NULL")
        .isEmpty()
    )
    assert manifest_df.where("table_name = 'ModelMetrics'").first()[1:3] == (3, 5)
    assert check_outputs(run.input_folder, store).where("NOT passed").collect() == []


def test_staged_and_direct_runs_write_same_tables(spark, odd_folder, store, tmp_path):
    staged_run = Run(odd_folder, store, REFERENCE_DATE, train=False)
    direct_run = replace(staged_run, store=TableStore(spark, str(tmp_path / "direct")))
    retention.run_stages(staged_run, through="customer_actions")
    write_customer_tables(direct_run, *CUSTOMER_TABLES)
    for name in CUSTOMER_TABLES:
        assert_same_table(staged_run.store.read(name), direct_run.store.read(name))
    assert_same_table(
        store.read("sentiment_customer"), stages.build_customer_sentiment(direct_run)
    )
    for name in ("health_scores", "customer_value", "customer_actions"):
        assert_same_table(stages.STAGES[name].job(direct_run), store.read(name))


def test_outputs_are_stored_in_descending_order(finished):
    for name, column in [
        ("health_scores", "health_score"),
        ("customer_value", "expected_net_value"),
        ("customer_actions", "priority_score"),
    ]:
        stored_values = read_stored_column(finished.store, name, column)
        sorted_non_null = sorted(
            (value for value in stored_values if value is not None), reverse=True
        )
        assert stored_values[: len(sorted_non_null)] == sorted_non_null


def test_stage_error_lists_missing_input_tables(sample_folder, store):
    with pytest.raises(MissingTableError, match="health_scores, features"):
        stages.build_customer_value(Run(sample_folder, store, REFERENCE_DATE))


def test_sentiment_stage_rejects_empty_input(store, tmp_path):
    folder = write_tables(
        tmp_path,
        {name: table.slice(0, 0) for name, table in make_edge_case_tables().items()},
    )
    with pytest.raises(InvalidInputError, match="any rows"):
        stages.build_customer_sentiment(Run(folder, store, REFERENCE_DATE))


def test_resume_skips_completed_stages_and_rebuilds_stale_outputs(
    finished, monkeypatch
):
    def list_data_files(name):
        return {path.name for path in Path(finished.store.path(name)).glob("*.parquet")}

    def raise_connection_error(*args):
        raise ConnectionError("stopped")

    baseline_report = retention.stage_report(finished).drop("attempt").toArrow()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, "with_health", raise_connection_error)
        retention.run_stages(finished)
    completed_files = list_data_files("features")
    stale_files = list_data_files("customer_value")
    retention.run_stages(finished, resume=True)

    assert list_data_files("features") == completed_files and list_data_files(
        "customer_value"
    ).isdisjoint(stale_files)
    report_df = retention.stage_report(finished)
    assert [row.attempt for row in report_df.orderBy("position").collect()] == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
    ]
    assert_same_table(report_df.drop("attempt"), baseline_report)


def test_resume_rejects_changed_parameters(finished):
    with pytest.raises(InvalidInputError, match="reference_date"):
        retention.run_stages(
            replace(finished, reference_date=PREVIOUS_RUN_DATE), resume=True
        )


def test_csv_export_matches_parquet_and_joins_into_customer_view(
    spark, finished, tmp_path
):
    parquet_store, csv_store = (
        TableStore(spark, str(tmp_path), file_format)
        for file_format in ("parquet", "csv")
    )
    manifest_df = publish_run(finished.input_folder, finished.store, parquet_store)
    assert_same_table(
        publish_run(finished.input_folder, finished.store, csv_store), manifest_df
    )

    for name in CONTROL_COLUMNS:
        assert_same_table(csv_store.read(name), parquet_store.read(name))
    view_inputs = csv_store.read_all(
        "HealthScores", "CustomerValue", "CustomerActions", "TransactionsSummary"
    )
    expected = run_sql(finished.input_folder, sql.load_statement("customer_view"))
    assert_same_table(customer_view(*view_inputs), expected)


def test_publish_writes_nothing_if_output_is_missing(spark, finished, tmp_path):
    shutil.rmtree(finished.store.path("campaign_scenarios"))
    export_store = TableStore(spark, str(tmp_path / "export"))
    with pytest.raises(MissingTableError, match="campaign_scenarios"):
        publish_run(finished.input_folder, finished.store, export_store)
    assert not (tmp_path / "export").exists()


def test_publish_writes_nothing_if_purchases_are_missing_or_mismatched(
    spark, finished, odd_folder, tmp_path
):
    export_store = TableStore(spark, str(tmp_path / "export"))
    with pytest.raises(MissingTableError, match="purchases"):
        publish_run(str(tmp_path / "nowhere"), finished.store, export_store)
    with pytest.raises(InvalidInputError, match="not those of the run's customers"):
        publish_run(odd_folder, finished.store, export_store)
    assert not (tmp_path / "export").exists()


def test_failed_publish_preserves_previous_export(spark, finished, tmp_path):
    export_store = TableStore(spark, str(tmp_path / "export"))
    previous_manifest_df = publish_run(
        finished.input_folder, finished.store, export_store
    )
    finished.store.write(
        "customer_value", finished.store.read("customer_value").limit(1)
    )
    for part_file in Path(finished.store.path("health_scores")).glob("*.parquet"):
        part_file.write_text("Corrupted on purpose.")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_run(finished.input_folder, finished.store, export_store)
    assert_same_table(manifest_of(export_store), previous_manifest_df)


def test_refresh_reports_row_counts_and_control_totals_for_both_exports(
    spark, odd_folder
):
    previous_manifest = run_previous_run_sql(
        odd_folder, sql.load_statement("publish_bi_tables")
    ).to_pylist()
    current_manifest = run_sql(
        odd_folder, sql.load_statement("publish_bi_tables")
    ).to_pylist()
    expected = [
        (
            old["table_name"],
            old["row_count"],
            new["row_count"],
            new["row_count"] - old["row_count"],
            old["control_total"],
            new["control_total"],
        )
        for old in previous_manifest
        for new in current_manifest
        if old["table_name"] == new["table_name"]
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(runs.dashboard_refresh(spark, odd_folder), expected)


def test_all_quality_checks_are_reported_for_invalid_outputs(finished, finished_folder):
    output_store = finished.store
    baseline_store = TableStore(output_store.spark, str(finished_folder))
    out_of_range_df = baseline_store.read("health_scores").withColumn(
        "health_score", F.lit(101.0)
    )
    output_store.write("health_scores", out_of_range_df)
    output_store.write(
        "customer_actions",
        baseline_store.read("customer_actions").drop("next_best_action"),
    )
    shutil.rmtree(output_store.path("model_metrics"))

    report_df = check_outputs(finished.input_folder, output_store)
    assert report_df.count() == 12
    assert_same_rows(
        report_df.where("NOT passed").drop("passed"),
        [
            ("scores_out_of_range", baseline_store.read("health_scores").count()),
            ("absent_columns", 1),
            ("null_actions", None),
            ("best_roc_auc", None),
        ],
    )
