"""Convert a public log of support messages into tickets, mentions and synthetic purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.dates import (
    SECONDS_PER_DAY,
    TIME_FORMATS,
    seconds_between,
    to_utc_date,
)
from stayline.functions.draws import (
    draw_to_choice,
    draw_to_float,
    uniform_draw,
    draw_to_int,
)
from stayline.functions.numeric import round_to
from stayline.functions.rules import with_pushdown_barrier, first_match, lookup
from stayline.functions.text import is_blank, strip

# Fixed values used when mapping messages to the ticket and mention schemas.
CUSTOMER_PREFIX = "TW-"
OUTLET = "twitter"
ASSUMED_RESOLUTION_HOURS = 24.0

# Parameters for synthetic purchases: counts, amounts and products.
MESSAGES_PER_PURCHASE = 3
EXTRA_PURCHASES = (1, 4)
MAX_PURCHASES = 18
BASE_AMOUNT = 30.0
AMOUNT_PER_MESSAGE = 1.8
MAX_EXTRA_AMOUNT = 240.0
AMOUNT_FACTOR = (0.55, 1.25)
PRODUCTS = ("Core", "Plus", "Premium", "AddOn")
FREQUENCY_HINT = (0.05, 1.0)


def parse_messages(raw_log: DataFrame, time_format: str = "log") -> DataFrame:
    """Parse all log rows. Invalid rows get a reason in ``fault`` and the raw row in ``received``."""
    is_inbound = lookup(F.lower("inbound"), {"true": True, "false": False})
    rejection_reason = first_match(
        [
            (F.col("author_id").isNull(), "missing_author"),
            (is_inbound.isNull(), "invalid_inbound"),
            (is_blank(F.col("text")), "blank_text"),
            (F.col("instant").isNull(), "invalid_created_at"),
        ]
    )
    timestamped = raw_log.withColumn(
        "instant", with_pushdown_barrier(TIME_FORMATS[time_format](F.col("created_at")))
    )
    return timestamped.withColumn("fault", rejection_reason).select(
        "tweet_id",
        "author_id",
        is_inbound.alias("inbound"),
        F.col("instant").alias("created_at"),
        strip(F.col("text")).alias("text"),
        "in_response_to_tweet_id",
        "fault",
        F.when(F.col("fault").isNotNull(), F.struct(*raw_log.columns)).alias(
            "received"
        ),
    )


def split_valid_invalid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed messages into valid rows and raw invalid rows with a rejection ``reason``."""
    reason = F.col("fault")
    valid = parsed.where(reason.isNull()).drop("fault", "received")
    return valid, parsed.where(reason.isNotNull()).select(
        "received.*", reason.alias("reason")
    )


def clean_messages(raw_log: DataFrame, time_format: str = "log") -> DataFrame:
    """Return valid messages with typed columns and stripped text. Duplicates are preserved."""
    valid, _ = split_valid_invalid(parse_messages(raw_log, time_format))
    return valid


def author_customer_id() -> Column:
    """Derive ``customer_id`` from a message's author id."""
    return F.concat(F.lit(CUSTOMER_PREFIX), "author_id").alias("customer_id")


def inbound_messages(messages: DataFrame) -> DataFrame:
    """Filter cleaned messages to inbound ones, adding ``customer_id`` and the UTC ``date``."""
    inbound = messages.where("inbound")
    return inbound.select(
        "*", author_customer_id(), to_utc_date("created_at").alias("date")
    )


def to_tickets(inbound: DataFrame, *extra_columns: str) -> DataFrame:
    """Map inbound messages to the ticket schema."""
    return inbound.select(
        "customer_id",
        "date",
        "text",
        F.lit(OUTLET).alias("channel"),
        F.lit(ASSUMED_RESOLUTION_HOURS).alias("resolution_time_hours"),
        F.col("author_id").alias("author"),
        *extra_columns,
    )


def to_mentions(inbound: DataFrame, *extra_columns: str) -> DataFrame:
    """Map inbound messages to the mention schema."""
    return inbound.select(
        "customer_id", "date", F.lit(OUTLET).alias("platform"), "text", *extra_columns
    )


def activity_span(inbound: DataFrame) -> DataFrame:
    """Return each customer's message count, first and last timestamps, and span in whole days."""
    first_at = F.min("created_at")
    last_at = F.max("created_at")
    return inbound.groupBy("customer_id").agg(
        F.count("*").alias("interactions"),
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        F.floor(seconds_between(first_at, last_at) / SECONDS_PER_DAY).alias(
            "span_days"
        ),
    )


def proxy_purchases(spans: DataFrame, seed: int = 42) -> DataFrame:
    """Generate synthetic purchases per ``activity_span`` row, so that a log alone can be scored.

    Purchase counts and amounts grow with the message count, and dates fall within the activity
    span. The amounts are not real revenue. Output is deterministic for the same spans and seed.
    """

    def draw_for_purchase(purpose: str) -> Column:
        return uniform_draw(seed, purpose, "customer_id", "purchase_no")

    message_count = F.col("interactions")
    extra_count = draw_to_int(
        uniform_draw(seed, "purchases", "customer_id"), *EXTRA_PURCHASES
    )
    purchase_count = F.least(
        F.floor(message_count / MESSAGES_PER_PURCHASE) + extra_count,
        F.lit(MAX_PURCHASES),
    )
    day_offset = draw_to_int(
        draw_for_purchase("date"), 0, F.greatest("span_days", F.lit(1))
    )
    typical_amount = BASE_AMOUNT + F.least(
        AMOUNT_PER_MESSAGE * message_count, F.lit(MAX_EXTRA_AMOUNT)
    )
    purchase_numbers = F.explode(F.sequence(F.lit(1), purchase_count.cast("int")))
    return spans.withColumn("purchase_no", purchase_numbers).select(
        "customer_id",
        "purchase_no",
        F.date_add(to_utc_date("first_at"), day_offset).alias("date"),
        round_to(
            typical_amount * draw_to_float(draw_for_purchase("amount"), *AMOUNT_FACTOR),
            2,
        ).alias("amount"),
        draw_to_choice(draw_for_purchase("product"), PRODUCTS).alias("product"),
        round_to(draw_to_float(draw_for_purchase("hint"), *FREQUENCY_HINT), 3).alias(
            "purchase_freq_hint"
        ),
    )
