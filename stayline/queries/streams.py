"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.queries.common import REFERENCE_DATE, features
from stayline.sources.inputs import read_risk_scores
from stayline.sources.schemas import TICKETS
from stayline.sources.scratch import create_scratch_directory
from stayline.streaming import aggregates, events
from stayline.streaming.runner import Streams


def stream_message_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated customer messages from the log stream, with their keyword scores."""
    context = _create_streams(spark, folder)
    events.start_message_intake(context).awaitTermination()
    tickets_df = context.appended_table(TICKETS.name)
    return tickets_df.select(
        "tweet_id", "customer_id", "date", "text", "sentiment_score"
    )


def stream_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update recency, frequency and spend per customer from the purchase stream."""
    context = _create_streams(spark, folder)
    aggregates.start_rfm(context).awaitTermination()
    return aggregates.get_current_rfm(context, REFERENCE_DATE)


def stream_customer_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update lifetime and recent sentiment per customer from streaming texts."""
    context = _create_streams(spark, folder)
    aggregates.start_customer_sentiment(context).awaitTermination()
    return aggregates.get_current_sentiment(context)


def stream_rolling_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate text volume and sentiment per outlet over a 30-day sliding window."""
    context = _create_streams(spark, folder)
    aggregates.start_rolling_sentiment(context).awaitTermination()
    return context.live_table(aggregates.ROLLING_SENTIMENT).read().drop("score_total")


def stream_health_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the health table from the three streaming feeds."""
    context = _create_streams(spark, folder)
    risk_scores_df = read_risk_scores(spark, folder)
    aggregates.start_health(context, risk_scores_df, REFERENCE_DATE).awaitTermination()
    return context.live_table(aggregates.LIVE_HEALTH).read()


def stream_ticket_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each negative ticket from a high-value customer."""
    context = _create_streams(spark, folder)
    events.start_ticket_alerts(context, features(spark, folder)).awaitTermination()
    return context.appended_table(events.ALERTS)


def stream_ticket_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect public complaints posted within a week after a ticket from the same customer."""
    context = _create_streams(spark, folder)
    events.start_ticket_escalations(context).awaitTermination()
    return context.appended_table(events.ESCALATIONS)


def _create_streams(spark: SparkSession, folder: str) -> Streams:
    return Streams(spark, folder, create_scratch_directory(spark))
