"""Test that each stream matches the batch result with shuffled input, a restart and a replayed batch."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.operators.messages import parse_messages, split_valid_invalid
from stayline.queries import common, sql
from stayline.queries.common import REFERENCE_DATE
from stayline.sources.inputs import read_risk_scores, read_table
from stayline.sources.schemas import MESSAGE_LOG, PURCHASES
from stayline.streaming import aggregates, events
from stayline.streaming.runner import Streams
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_table, run_sql

NUM_INPUT_SPLITS = 3


@pytest.fixture
def streams(spark, tmp_path):
    return Streams(
        spark, str(tmp_path / "feeds"), str(tmp_path / "output"), files_per_batch=1
    )


def write_input_split(streams, split_index):
    """Write one random split of each table to the input directory."""
    for table_name, arrow_table in make_edge_case_tables().items():
        shuffled_indices = random.Random(table_name).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        table_dir = Path(streams.input_folder, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[split_index::NUM_INPUT_SPLITS]),
            table_dir / "_arriving",
        )
        (table_dir / "_arriving").rename(table_dir / f"{split_index}.parquet")


def run_with_restart(streams, start_query):
    """Run two micro-batches, simulate a crash between the second's write and commit, then restart."""
    write_input_split(streams, 0)
    write_input_split(streams, 1)
    start_query().awaitTermination()
    (commits_dir,) = Path(streams.output_folder).glob("_checkpoints/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    write_input_split(streams, 2)
    for _ in range(2):
        start_query().awaitTermination()
    assert (commits_dir / "2").exists()


@pytest.fixture
def assert_matches(odd_folder):
    def assert_matches_sql(actual_df, query_name):
        expected = run_sql(odd_folder, sql.load_statement(query_name))
        assert len(expected) > 0
        assert_same_table(actual_df.select(*expected.column_names), expected)

    return assert_matches_sql


def test_rfm(streams, assert_matches):
    run_with_restart(streams, lambda: aggregates.start_rfm(streams))
    assert_matches(aggregates.get_current_rfm(streams, REFERENCE_DATE), "stream_rfm")


def test_customer_sentiment(streams, assert_matches):
    run_with_restart(streams, lambda: aggregates.start_customer_sentiment(streams))
    sentiment_df = aggregates.get_current_sentiment(streams)
    assert_matches(sentiment_df, "stream_customer_sentiment")
    retained_dates_df = (
        streams.live_table(aggregates.LIVE_SENTIMENT).read().select("date").dropna()
    )
    assert retained_dates_df.distinct().count() <= 31


def test_rolling_sentiment(streams, assert_matches):
    run_with_restart(streams, lambda: aggregates.start_rolling_sentiment(streams))
    windows_df = streams.live_table(aggregates.ROLLING_SENTIMENT).read()
    assert_matches(windows_df, "stream_rolling_sentiment")


def test_health(spark, odd_folder, streams, assert_matches):
    risk_scores_df = read_risk_scores(spark, odd_folder)
    run_with_restart(
        streams,
        lambda: aggregates.start_health(streams, risk_scores_df, REFERENCE_DATE),
    )
    assert_matches(
        streams.live_table(aggregates.LIVE_HEALTH).read(), "stream_health_refresh"
    )


def test_message_intake(spark, odd_folder, streams, assert_matches):
    run_with_restart(streams, lambda: events.start_message_intake(streams))
    assert_matches(streams.appended_table("support_tickets"), "stream_message_intake")
    assert_matches(streams.appended_table("social_mentions"), "stream_message_intake")
    _, invalid_df = split_valid_invalid(
        parse_messages(read_table(spark, odd_folder, MESSAGE_LOG).distinct())
    )
    assert_same_table(
        streams.appended_table(events.MESSAGE_QUARANTINE).drop("batch"), invalid_df
    )


@pytest.mark.usefixtures("every_key_hot", "like_a_cluster")
def test_ticket_alerts(spark, odd_folder, streams, assert_matches):
    features_df = common.features(spark, odd_folder)
    run_with_restart(streams, lambda: events.start_ticket_alerts(streams, features_df))
    assert_matches(streams.appended_table(events.ALERTS), "stream_ticket_alerts")


def test_ticket_escalations(streams, assert_matches):
    run_with_restart(streams, lambda: events.start_ticket_escalations(streams))
    assert_matches(
        streams.appended_table(events.ESCALATIONS), "stream_ticket_escalations"
    )


@pytest.mark.parametrize("output", [events.ALERTS, events.ESCALATIONS])
def test_hot_key_duplicates_are_dropped_before_stateful_deduplication(
    spark, streams, output
):
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'guest', string(id)) AS customer_id",
        "DATE '2026-01-01' AS date",
        "'terrible' AS text",
    )
    for table_name in ("support_tickets", "social_mentions"):
        skewed_df.write.parquet(f"{streams.input_folder}/{table_name}.parquet")
    streams = replace(streams, files_per_batch=4)
    if output == events.ALERTS:
        features_df = skewed_df.groupBy("customer_id").agg(
            F.count("*").alias("ticket_volume")
        )
        query = events.start_ticket_alerts(
            streams, features_df.withColumn("clv", F.lit(1.0))
        )
    else:
        query = events.start_ticket_escalations(streams)
    query.awaitTermination()

    dedup_operators = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedup_operators and all(
        op.customMetrics["numDroppedDuplicateRows"] < 4 for op in dedup_operators
    )
    assert streams.appended_table(output).count() == 10_001


def test_reads_date_partitioned_feed(spark, odd_folder, streams):
    purchases_df = read_table(spark, odd_folder, PURCHASES).where(
        "date >= '2026-02-20'"
    )
    purchases_df.write.partitionBy("date").parquet(
        f"{streams.input_folder}/purchases.parquet"
    )
    aggregates.start_rfm(streams).awaitTermination()

    actual_df = aggregates.get_current_rfm(streams, REFERENCE_DATE).select(
        "customer_id", "last_purchase"
    )
    expected_df = purchases_df.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase")
    )
    assert_same_table(actual_df, expected_df.dropna())


def test_start_fails_when_required_columns_are_missing(table, streams):
    table("customer_id string", "a").write.parquet(
        f"{streams.input_folder}/purchases.parquet"
    )
    with pytest.raises(InvalidInputError, match="date, amount"):
        aggregates.start_rfm(streams)


def test_processing_time_trigger_picks_up_new_files(streams, assert_matches):
    Path(streams.input_folder, "purchases.parquet").mkdir(parents=True)
    query = aggregates.start_rfm(replace(streams, interval="0.2 seconds"))
    try:
        for split_index in range(NUM_INPUT_SPLITS):
            query.processAllAvailable()
            write_input_split(streams, split_index)
        # The first call may return based on a directory listing taken before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches(aggregates.get_current_rfm(streams, REFERENCE_DATE), "stream_rfm")
