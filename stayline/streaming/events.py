"""Streaming jobs that emit messages, alerts and escalations exactly once.

Duplicates can arrive arbitrarily late, so deduplication state is retained indefinitely.
To keep it small, the state holds only IDs, digests and dates, never the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.config import DEFAULTS, SentimentRules, Settings
from stayline.functions.rules import with_pushdown_barrier
from stayline.operators import messages
from stayline.operators.grades import HIGH_VALUE, with_grades
from stayline.operators.joins import compute_salt_counts, salted_join
from stayline.operators.sentiment import with_keyword_score
from stayline.session import run_concurrently
from stayline.sources import files
from stayline.sources.schemas import MENTIONS, MESSAGE_LOG, TICKETS
from stayline.streaming.runner import Streams, caching
from stayline.streaming.thinning import deduplicate_within_batches

MESSAGE_QUARANTINE = "message_quarantine"
ALERTS = "ticket_alerts"
ESCALATIONS = "ticket_escalations"


def start_message_intake(
    context: Streams, rules: SentimentRules = DEFAULTS.sentiment
) -> StreamingQuery:
    """Deduplicate and score customer messages, then append them to the ticket and mention tables.

    Invalid rows go to ``message_quarantine`` with the rejection reason. Each batch overwrites its
    own partition in all three tables, so replaying a batch is idempotent.
    """

    @caching
    def process_batch(scored: DataFrame, batch_id: int) -> None:
        valid, invalid = messages.split_valid_invalid(scored)
        inbound = messages.inbound_messages(valid)
        tables = {
            TICKETS.name: messages.to_tickets(inbound, "tweet_id", "sentiment_score"),
            MENTIONS.name: messages.to_mentions(inbound, "tweet_id", "sentiment_score"),
            MESSAGE_QUARANTINE: invalid,
        }

        def write_partition(name: str) -> None:
            path = files.join(context.appended_path(name), f"batch={batch_id}")
            tables[name].write.mode("overwrite").parquet(path)

        run_concurrently(context.spark, write_partition, tables)

    deduplicated = context.read(MESSAGE_LOG).dropDuplicates(["tweet_id"])
    scored = with_keyword_score(messages.parse_messages(deduplicated), rules)
    return context.for_each_batch("message_intake", scored, process_batch)


def start_ticket_alerts(
    context: Streams, features: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append negative tickets from the high-value customers in ``features`` to ``ticket_alerts``."""
    high_value_customers = with_grades(features, HIGH_VALUE, settings=settings).where(
        HIGH_VALUE
    )
    tickets = (
        context.read(TICKETS).select(*TICKETS.required).dropna(subset="customer_id")
    )
    is_negative = F.col("sentiment_score") <= settings.reasons.sentiment_up_to
    negative = deduplicate_within_batches(
        _add_keyword_score(tickets, settings.sentiment).where(is_negative)
    )
    negative = negative.withColumn("digest", F.unhex(F.sha2("text", 256)))
    salt_counts = compute_salt_counts(
        high_value_customers, "customer_id", "ticket_volume"
    )
    clv_lookup = high_value_customers.select("customer_id", "clv")
    salt_key = F.struct("date", "digest")
    matched = salted_join(negative, clv_lookup, "customer_id", salt_counts, salt_key)
    alerts = matched.dropDuplicates(["customer_id", "date", "digest"])
    return context.append(
        ALERTS, alerts.select(*tickets.columns, "sentiment_score", "clv")
    )


def start_ticket_escalations(
    context: Streams, within_days: int = 7, rules: SentimentRules = DEFAULTS.sentiment
) -> StreamingQuery:
    """Append to ``ticket_escalations`` ticket dates followed by a negative mention ``within_days``.

    Both streams are deduplicated by customer and date, then joined on customer and date bucket.
    This limits skew: even the most active customer has only a few rows per join key.
    """

    def get_distinct_dates(df: DataFrame, alias: str) -> DataFrame:
        dates = df.select("customer_id", F.col("date").alias(alias)).dropna()
        return deduplicate_within_batches(dates).dropDuplicates()

    def to_bucket(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / (within_days + 1))

    tickets = get_distinct_dates(context.read(TICKETS), "ticket_date")
    negative = _add_keyword_score(context.read(MENTIONS), rules).where(
        F.col("sentiment_score") < 0
    )
    buckets = F.sequence(
        to_bucket(F.date_sub("complaint_date", within_days)),
        to_bucket("complaint_date"),
    )
    complaints = get_distinct_dates(negative, "complaint_date").withColumn(
        "period", F.explode(buckets)
    )
    escalations = (
        tickets.withColumn("period", to_bucket("ticket_date"))
        .join(complaints, ["customer_id", "period"])
        .withColumn("days_between", F.datediff("complaint_date", "ticket_date"))
        .where(F.col("days_between").between(0, within_days))
    )
    return context.append(ESCALATIONS, escalations.drop("period"))


def _add_keyword_score(texts: DataFrame, rules: SentimentRules) -> DataFrame:
    """Add a keyword sentiment score behind a pushdown barrier, so filters do not recompute it."""
    scored = with_keyword_score(texts, rules)
    return scored.withColumn(
        "sentiment_score", with_pushdown_barrier(F.col("sentiment_score"))
    )
