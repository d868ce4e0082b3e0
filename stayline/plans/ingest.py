"""Ingest the raw tables from CSV files, uploaded deliveries or a support message log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.operators import messages, uploads
from stayline.operators.monitoring import feed_summary
from stayline.session import run_concurrently
from stayline.sources import files
from stayline.sources.csv_files import read_csv
from stayline.sources.inputs import Feeds
from stayline.sources.schemas import FEED_FILES, MESSAGE_LOG
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.small import measure, create_small_dataframe
from stayline.sources.store import TableStore

log = logging.getLogger(__name__)

VALIDATION_REPORT = "upload_validation"
QUARANTINE = "upload_quarantine"


def ingest_csv_files(source_folder: str, target: TableStore) -> DataFrame:
    """Overwrite the raw tables with a folder's three CSV sources and return a load summary.

    A missing or malformed file, a missing required column or a single invalid date fails the job
    before any table is overwritten.
    """
    spark = target.spark

    def read_feed(name: str) -> DataFrame:
        df = read_csv(spark, files.join(source_folder, name), FEED_FILES[name])
        if null_date_count := df.where(F.col("date").isNull()).count():
            raise InvalidInputError(
                f"{name} has {null_date_count} missing or unreadable dates"
            )
        return df

    with scratch_scope(spark):
        return feed_summary(
            _replace_feeds(
                target, Feeds(*run_concurrently(spark, read_feed, FEED_FILES))
            )
        )


def check_uploads(uploads_df: DataFrame, target: TableStore) -> DataFrame:
    """Validate every delivery without loading it, then write and return the report."""
    report = uploads.validate_uploads(uploads_df, uploads.parse_uploads(uploads_df))
    return target.write(VALIDATION_REPORT, report)


def load_uploads(uploads_df: DataFrame, target: TableStore) -> DataFrame:
    """Overwrite the raw tables with the records of all accepted deliveries and return the records.

    Also writes the validation report and quarantines rejected deliveries with their reasons.
    """
    parsed_df = materialize(uploads.parse_uploads(uploads_df), "file_name")
    report = target.write(
        VALIDATION_REPORT, uploads.validate_uploads(uploads_df, parsed_df)
    )
    target.write(QUARANTINE, uploads.rejected_files(uploads_df, report))
    if rejected_count := report.where(~F.col("accepted")).count() // len(FEED_FILES):
        log.info(
            "Refused %d deliveries; the reasons are in %s",
            rejected_count,
            target.path(QUARANTINE),
        )
    records = uploads.accepted_records(parsed_df, report)
    _replace_feeds(target, uploads.to_feeds(records))
    return records


def adapt_message_log(
    message_log: DataFrame, target: TableStore, seed: int = 42, time_format: str = "log"
) -> DataFrame:
    """Overwrite the raw tables with feeds derived from a message log; return one row of counts.

    Each customer message becomes both a ticket and a mention. Purchases are synthetic. Timestamps
    are parsed like ``Tue Mar 04 22:10:47 +0000 2025``, or as ISO 8601 if ``time_format`` is "iso".
    """
    parsed_df = messages.parse_messages(MESSAGE_LOG.conform(message_log), time_format)
    is_valid = F.col("fault").isNull()
    is_valid_inbound = is_valid & F.col("inbound")
    inbound_text = F.when(is_valid_inbound, F.col("text")).alias("text")
    staged_df = materialize(
        parsed_df.select("fault", "inbound", "author_id", "created_at", inbound_text)
    )
    message_stats = measure(
        staged_df,
        rows=F.count("*"),
        clean=F.count_if(is_valid),
        kept=F.count_if(is_valid_inbound),
    )
    if not message_stats.kept:
        raise InvalidInputError("The message log has no usable message from a customer")

    inbound_df = messages.inbound_messages(staged_df.where(is_valid))
    purchases = messages.proxy_purchases(messages.activity_span(inbound_df), seed)
    stored_feeds = _replace_feeds(
        target,
        Feeds(
            purchases, messages.to_tickets(inbound_df), messages.to_mentions(inbound_df)
        ),
    )
    purchase_stats = measure(
        stored_feeds.purchases,
        rows=F.count("*"),
        customers=F.count_if(F.col("purchase_no") == 1),
    )
    counts = {
        "source_rows": message_stats.rows,
        "clean_rows": message_stats.clean,
        "inbound_rows": message_stats.kept,
        "customers": purchase_stats.customers,
        "ticket_rows": stored_feeds.tickets.count(),
        "mention_rows": stored_feeds.mentions.count(),
        "purchase_rows": purchase_stats.rows,
    }
    return create_small_dataframe(
        target.spark, [counts.values()], ", ".join(f"{n} bigint" for n in counts)
    )


def _replace_feeds(target: TableStore, feeds: Feeds) -> Feeds:
    return Feeds(*target.write_all(feeds.by_name()).values())
