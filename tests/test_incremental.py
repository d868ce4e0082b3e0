from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.operators.history import month_starts
from stayline.plans.analysis import backfill_history
from stayline.plans.incremental import (
    current_rfm,
    upsert_action_list,
    open_totals_table,
    upsert_batch,
)
from stayline.queries import runs, sql
from stayline.queries.common import PREVIOUS_RUN_DATE, REFERENCE_DATE
from stayline.sources.inputs import read_feeds
from stayline.sources.live import LiveTable
from tests.support import (
    assert_same_rows,
    assert_same_table,
    day,
    run_previous_run_sql,
    run_sql,
)

ACTIONS_SCHEMA = "customer_id string, health_segment string, next_best_action string, priority_score double"


@pytest.fixture
def live(spark, tmp_path):
    return LiveTable(spark, str(tmp_path), "live")


def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, odd_folder, tmp_path
):
    feeds = read_feeds(spark, odd_folder)
    totals_table = open_totals_table(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1, 0):
        upsert_batch(
            totals_table, feeds.where(F.dayofmonth("date") % 3 == batch_id), batch_id
        )

    rfm_df = current_rfm(totals_table, REFERENCE_DATE)
    expected = run_sql(odd_folder, sql.load_statement("rfm_base"))
    assert_same_table(rfm_df.drop("first_batch", "last_batch"), expected)
    batch_ids_by_customer = {}
    for row in (
        row for feed in feeds for row in feed.select("customer_id", "date").collect()
    ):
        batch_ids_by_customer.setdefault(row.customer_id, set()).add(row.date.day % 3)
    for row in rfm_df.collect():
        batch_ids = batch_ids_by_customer[row.customer_id]
        assert (row.first_batch, row.last_batch) == (min(batch_ids), max(batch_ids))


def make_purchase_totals(spark, start_id, end_id):
    return spark.range(start_id, end_id).selectExpr(
        "string(id) AS customer_id", "1L AS frequency"
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_small_batch_does_not_rewrite_or_shuffle_unchanged_customers(
    spark, tmp_path, capsys
):
    totals_table = open_totals_table(spark, str(tmp_path))
    totals_table.add(0, make_purchase_totals(spark, 0, 5_000))
    initial_files = set(tmp_path.glob("*/*/*.parquet"))
    totals_table.add(1, make_purchase_totals(spark, 7, 8))

    added_files = set(tmp_path.glob("*/*/*.parquet")) ^ initial_files
    assert spark.read.parquet(*map(str, added_files)).count() == 1
    assert_same_rows(
        totals_table.read().groupBy("frequency").count(), [(1, 4_999), (2, 1)]
    )
    totals_table.read().explain()
    unchanged_plan, changed_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in unchanged_plan
        and "LeftSemi" in changed_plan
        and "SortMergeJoin" not in changed_plan
    )


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_layers_are_compacted_as_batches_accumulate(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("stayline.sources.live.MAX_BROADCAST_IDS", broadcast_ids)
    totals_table = open_totals_table(spark, str(tmp_path))
    for batch_id, end_id in enumerate([200, 30, 0, 1, 1, 1, 8, 1]):
        totals_table.add(batch_id, make_purchase_totals(spark, 0, end_id))
    merged_df = totals_table.read()
    layer_dirs = {path.rpartition("/")[0] for path in merged_df.inputFiles()}
    assert sorted(
        spark.read.parquet(layer_dir).count() for layer_dir in layer_dirs
    ) == [1, 30, 200]
    assert_same_rows(
        merged_df.groupBy("frequency").count(), [(7, 1), (3, 7), (2, 22), (1, 170)]
    )


def test_action_list_upsert_tracks_action_start_date(table, live):
    def merge(run_date, **actions):
        rows = [
            (customer_id, "At Risk", action, None)
            for customer_id, action in actions.items()
        ]
        return upsert_action_list(live, table(ACTIONS_SCHEMA, *rows), day(run_date))

    merge("2026-01-01", steady="Mail", moved="Mail", gone="Mail")
    merge("2026-02-01", steady="Mail", moved="Call")
    merge("2026-03-01", steady="Mail", moved="Offer", fresh="Mail")
    merged_df = merge("2026-03-01", steady="Mail", moved="Offer", fresh="Mail")

    assert_same_rows(
        merged_df.select(
            "customer_id", "previous_action", "change_type", "action_since"
        ),
        [
            ("steady", "Mail", "unchanged", day("2026-01-01")),
            ("moved", "Call", "changed", day("2026-03-01")),
            ("fresh", None, "new", day("2026-03-01")),
            ("gone", None, "new", day("2026-01-01")),
        ],
    )
    with pytest.raises(InvalidInputError, match="older than the list"):
        merge("2026-02-15", steady="Call")


def test_consecutive_runs_merge_into_one_action_list(spark, odd_folder):
    statement = sql.load_statement("customer_actions")
    previous_rows = run_previous_run_sql(odd_folder, statement).to_pylist()
    previous_by_customer = {row["customer_id"]: row for row in previous_rows}
    expected = []
    for current_row in run_sql(odd_folder, statement).to_pylist():
        previous_row = previous_by_customer.get(current_row["customer_id"], {})
        is_unchanged = (
            previous_row.get("next_best_action") == current_row["next_best_action"]
        )
        expected.append(
            (
                *(
                    current_row[column_def.split()[0]]
                    for column_def in ACTIONS_SCHEMA.split(", ")
                ),
                previous_row.get("health_segment"),
                previous_row.get("next_best_action"),
                "unchanged" if is_unchanged else "changed" if previous_row else "new",
                PREVIOUS_RUN_DATE if is_unchanged else REFERENCE_DATE,
            )
        )
    assert {row[-2] for row in expected} == {"new", "changed", "unchanged"}
    assert_same_rows(runs.action_changes_merge(spark, odd_folder), expected)


def test_month_starts_crosses_year_boundary():
    assert month_starts(day("2026-01-17"), 2) == [day("2025-12-01"), day("2026-01-01")]


def test_backfilling_one_snapshot_preserves_other_partitions(spark, odd_folder, store):
    def list_data_files():
        return set(Path(store.path("health_history")).glob("*/*.parquet"))

    feeds = read_feeds(spark, odd_folder)
    snapshot_dates = month_starts(day("2025-09-01"), 3)
    full_history = backfill_history(feeds, store, snapshot_dates).toArrow()
    initial_files = list_data_files()
    backfilled_df = backfill_history(
        feeds.dated_through(snapshot_dates[1]), store, [snapshot_dates[1]]
    )

    assert {path.parent.name for path in initial_files - list_data_files()} == {
        "snapshot_date=2025-08-01"
    }
    assert_same_table(backfilled_df, full_history)
