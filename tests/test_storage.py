from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError, MissingTableError
from stayline.session import run_concurrently
from stayline.sources import files, scratch
from stayline.sources.inputs import read_table
from stayline.sources.live import LiveTable
from stayline.sources.schemas import PURCHASES, TICKETS
from stayline.sources.small import collect_at_most
from stayline.sources.store import REVISIONS_DIR
from tests.support import assert_same_rows


def failing(rows):
    return rows.where(F.assert_true(F.col("id") < 0, "lost").isNull())


def test_read_table_rejects_missing_table_or_required_columns(spark, table, store):
    with pytest.raises(MissingTableError, match="purchases"):
        read_table(spark, store.folder, PURCHASES)
    store.write("purchases", table("customer_id string", "a"))
    with pytest.raises(
        InvalidInputError, match="purchases lacks required columns: date, amount"
    ):
        read_table(spark, store.folder, PURCHASES)


def test_conform_casts_by_name_and_preserves_extra_columns(table):
    df = table(
        "extra int, text string, date string, customer_id int",
        (1, "x", "2025-01-02", 7),
    )
    assert dict(TICKETS.conform(df).dtypes) == {"extra": "int", **TICKETS.types}


def test_table_without_commit_marker_is_treated_as_missing(spark, store):
    spark.range(3).write.parquet(store.path("partial"))
    with pytest.raises(MissingTableError, match="partial, absent"):
        store.read_all("partial", "absent")


def test_write_does_not_overwrite_unmanaged_data(spark, store):
    spark.range(3).write.parquet(store.path("foreign"))
    with pytest.raises(InvalidInputError, match="Not replacing"):
        store.write("foreign", spark.range(1))
    assert spark.read.parquet(store.path("foreign")).count() == 3


def test_failed_initial_write_is_uncommitted_and_can_be_retried(spark, store):
    with pytest.raises(Exception, match="lost"):
        store.write("numbers", failing(spark.range(3)))
    assert store.notes("numbers") is None
    assert store.write("numbers", spark.range(3)).count() == 3


def test_failed_overwrite_preserves_all_existing_tables(spark, store):
    store.write_all({"one": spark.range(1), "two": spark.range(2)}, edition="old")
    with pytest.raises(Exception, match="lost"):
        store.write_all(
            {"one": spark.range(5), "two": failing(spark.range(5))}, edition="new"
        )
    assert store.notes("one") == store.notes("two") == {"edition": "old"}
    assert [
        spark.read.parquet(store.path(name)).count() for name in ("one", "two")
    ] == [1, 2]


@pytest.mark.parametrize("moves_made", range(4))
def test_interrupted_table_swap_completes_on_next_access(
    spark, store, monkeypatch, moves_made
):
    store.write_all({"one": spark.range(1), "two": spark.range(2)})
    remaining_moves = [files.move] * moves_made
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        store.write_all({"one": spark.range(5), "two": spark.range(6)})
    assert [df.count() for df in store.read_all("two", "one")] == [6, 5]
    (backup_path,) = Path(store.folder, REVISIONS_DIR).glob("*/old/two.parquet")
    assert spark.read.parquet(str(backup_path)).count() == 2


def test_failed_partition_overwrite_leaves_table_readable(spark, store):
    df = spark.range(6).withColumn("month", (F.col("id") % 3).cast("int"))
    store.write("history", df, only_partitions_of="month")
    with pytest.raises(Exception, match="lost"):
        store.write(
            "history", failing(df.where("month = 1")), only_partitions_of="month"
        )
    assert_same_rows(store.read("history"), df.collect())
    updated_df = store.write("history", df.where("id = 1"), only_partitions_of="month")
    assert_same_rows(updated_df, df.where("id != 4").collect())


def test_live_table_applies_batches_exactly_once_in_any_order(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path), "numbers")
    with pytest.raises(MissingTableError):
        live_table.read()
    for batch_id in (1, 3, 1, 2, 3, 2):
        batch_df = spark.range(batch_id, batch_id + 1)
        live_table.apply(
            batch_id,
            lambda state_df, batch_df=batch_df: (
                batch_df if state_df is None else state_df.union(batch_df)
            ),
        )
    assert_same_rows(live_table.read(), [(1,), (2,), (3,)])


def test_failed_live_table_update_preserves_previous_state(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path), "numbers")
    live_table.apply(1, lambda _: spark.range(1))
    live_table.apply(2, lambda _: spark.range(2))
    with pytest.raises(Exception, match="lost"):
        live_table.apply(3, failing)
    assert live_table.read().count() == 2 and not live_table.has_applied(3)
    assert live_table.apply(3, lambda state_df: state_df.union(state_df)).count() == 4


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_checkpoint_directory(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scratch_dirs = run_concurrently(
            spark, lambda _: scratch.create_scratch_directory(spark), range(2)
        )
        assert all(files.exists(spark, path) for path in scratch_dirs)
    assert not any(files.exists(spark, path) for path in scratch_dirs)
    assert existing_df.count() == 3 and files.exists(
        spark, scratch.create_scratch_directory(spark)
    )


def make_fake_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_checkpoint_directory_is_required_outside_local_mode():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_directory(configured_session) == "hdfs:///shared"
    assert Path(
        scratch.get_checkpoint_directory(make_fake_session("local[2]", {}))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_directory(make_fake_session("yarn", {}))


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_at_most(spark.range(6), 5)


def test_live_table_deletes_only_stale_layers_created_by_current_process(
    spark, tmp_path, monkeypatch
):
    def list_layer_dirs():
        return {path for path in (tmp_path / "numbers").iterdir() if path.is_dir()}

    live_table = LiveTable(spark, str(tmp_path), "numbers")
    live_table.apply(0, lambda _: spark.range(1))
    preexisting_dirs = list_layer_dirs()
    monkeypatch.setattr(files, "_own_folders", set())
    for batch_id in range(1, 5):
        live_table.apply(batch_id, lambda state_df: state_df)
    assert preexisting_dirs < list_layer_dirs() and len(list_layer_dirs()) == 3
