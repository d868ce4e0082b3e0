"""Ingestion queries for uploaded files, the message log and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import conversations, messages, monitoring
from stayline.operators.uploads import RECORD_KEY
from stayline.plans import ingest
from stayline.queries.common import (
    REFERENCE_DATE,
    load_feeds_and_risk_scores,
    scratch_store,
)
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import MESSAGE_LOG, UPLOADS


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivery's required files and report whether the delivery is accepted."""
    return ingest.check_uploads(
        read_table(spark, folder, UPLOADS), scratch_store(spark)
    )


def load_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load accepted deliveries into the three raw tables and return their typed records."""
    records = ingest.load_uploads(
        read_table(spark, folder, UPLOADS), scratch_store(spark)
    )
    return records.select(
        *RECORD_KEY, "customer_id", "date", "amount", "text", "resolution_time_hours"
    )


def adapt_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the message log into the three raw tables and return row counts for each step."""
    return ingest.adapt_message_log(
        read_table(spark, folder, MESSAGE_LOG), scratch_store(spark)
    )


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid messages in the log with typed columns."""
    return messages.clean_messages(read_table(spark, folder, MESSAGE_LOG))


def messages_to_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Convert inbound customer messages to support tickets."""
    return messages.to_tickets(messages.inbound_messages(clean_messages(spark, folder)))


def messages_to_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Convert inbound customer messages to social mentions."""
    return messages.to_mentions(
        messages.inbound_messages(clean_messages(spark, folder))
    )


def activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's message count and activity period."""
    return messages.activity_span(
        messages.inbound_messages(clean_messages(spark, folder))
    )


def proxy_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic purchases per author so that a log without sales data can be scored."""
    return messages.proxy_purchases(activity_span(spark, folder))


def first_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute company first-response times for each customer."""
    return conversations.first_response_times(read_table(spark, folder, MESSAGE_LOG))


def conversation_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's thread root, reply depth and thread size."""
    return conversations.conversation_threads(read_table(spark, folder, MESSAGE_LOG))


def thread_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each thread's duration and its opening and closing customer sentiment."""
    return conversations.thread_resolution(read_table(spark, folder, MESSAGE_LOG))


def raw_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing IDs, invalid values, duplicates and late rows per feed and month."""
    return monitoring.feed_quality(read_feeds(spark, folder), REFERENCE_DATE)


def customer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers present in each combination of sources."""
    return monitoring.customer_coverage(*load_feeds_and_risk_scores(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct customer counts per feed and month, and overall."""
    return monitoring.approx_active_customers(read_feeds(spark, folder))
