"""Parse and validate uploaded CSV files, stored one per row with three files per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.csv_text import (
    has_unclosed_quote,
    null_if_missing,
    parse_number,
    split_fields,
    split_records,
)
from stayline.functions.dates import parse_day
from stayline.functions.rules import first_match, lookup
from stayline.operators.joins import find_hot_keys, compute_salt_counts, salted_join
from stayline.operators.totals import union_tables
from stayline.sources.inputs import Feeds
from stayline.sources.schemas import FEED_FILES, FEEDS

OK = "ok"
RECORD_KEY = ("delivery_id", "file_name", "record_no")
COLUMN_TYPES = {column: dtype for spec in FEEDS for column, dtype in spec.types.items()}
PARSERS = {"date": parse_day, "double": parse_number, "string": null_if_missing}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each expected file into one typed row per record, mapping fields by its header.

    Every file, even an empty one, also yields a header row with ``record_no`` 0. Invalid input
    never raises: it is reported in ``is_malformed``, in ``absent_columns`` or as a null ``date``.
    """
    fields = F.col("fields")
    records = (
        _parse_file_headers(uploads)
        .select("*", F.posexplode_outer("records").alias("index", "record"))
        .drop("records")
        .withColumn("fields", split_fields(F.col("record")))
        .withColumns(
            {name: F.get(fields, F.col("place")[name]) for name in COLUMN_TYPES}
        )
    )
    return records.select(
        "delivery_id",
        "file_name",
        F.coalesce("index", F.lit(0)).cast("bigint").alias("record_no"),
        (F.col("is_unreadable") | (F.size(fields) > F.col("width"))).alias(
            "is_malformed"
        ),
        F.when(F.col("index") == 0, F.array_join("absent", ",")).alias(
            "absent_columns"
        ),
        *(
            PARSERS[dtype](F.col(name)).alias(name)
            for name, dtype in COLUMN_TYPES.items()
        ),
    )


def validate_uploads(uploads: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Report the status of each delivery's three required files and whether it is accepted."""
    is_record = F.col("record_no") > 0
    file_key = ("delivery_id", "file_name")
    file_stats = parsed_df.groupBy(*file_key, "absent_columns").agg(
        F.bool_or("is_malformed").alias("is_malformed"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & F.col("date").isNull()).alias("undated"),
    )
    deliveries = uploads.select("delivery_id").distinct()
    expected_files = deliveries.withColumn(
        "file_name", F.explode(F.lit(list(FEED_FILES)))
    )
    files = (
        union_tables(file_stats, expected_files)
        .repartition("delivery_id")
        .groupBy(*file_key)
        .agg(
            F.max("absent_columns").alias("absent"),
            F.bool_or("is_malformed").alias("is_malformed"),
            F.sum("records").alias("records"),
            F.sum("undated").alias("undated"),
        )
    )
    status_expr = first_match(
        [
            (F.col("records").isNull(), "missing_file"),
            (F.col("is_malformed"), "malformed"),
            (F.col("absent") != "", "missing_columns"),
            (F.col("undated") > 0, "invalid_dates"),
        ],
        OK,
    )
    status = F.col("status")
    is_parsed = status.isin("invalid_dates", OK)
    return files.withColumn("status", status_expr).select(
        *file_key,
        status,
        F.when(status == "missing_columns", F.col("absent")).alias("absent_columns"),
        F.when(is_parsed, F.col("records")).alias("record_count"),
        F.when(is_parsed, F.col("undated")).alias("bad_dates"),
        F.bool_and(status == OK)
        .over(Window.partitionBy("delivery_id"))
        .alias("accepted"),
    )


def accepted_records(parsed_df: DataFrame, report: DataFrame) -> DataFrame:
    """Return records from accepted deliveries. Even valid files in a rejected one are excluded."""
    sizes = (
        report.where("accepted")
        .groupBy("delivery_id")
        .agg(F.sum("record_count").alias("size"))
    )
    records = parsed_df.where(F.col("record_no") > 0).select(*RECORD_KEY, *COLUMN_TYPES)
    salt_counts = compute_salt_counts(sizes, "delivery_id", "size")
    return salted_join(
        records, sizes.select("delivery_id"), "delivery_id", salt_counts, "record_no"
    )


def to_feeds(records: DataFrame) -> Feeds:
    """Split records into the three event tables, keeping ``RECORD_KEY`` for lineage."""
    return Feeds(
        *(
            records.where(F.col("file_name") == name).select(*spec.types, *RECORD_KEY)
            for name, spec in FEED_FILES.items()
        )
    )


def rejected_files(uploads: DataFrame, report: DataFrame) -> DataFrame:
    """Return every raw file from rejected deliveries, with the delivery's rejection ``reasons``."""
    detail = F.coalesce("absent_columns", F.col("bad_dates").cast("string"))
    reason = F.concat_ws(": ", "file_name", "status", detail)
    reasons = (
        report.where(F.col("status") != OK)
        .groupBy("delivery_id")
        .agg(F.sort_array(F.collect_list(reason)).alias("reasons"))
    )
    hot_keys = find_hot_keys(uploads, "delivery_id")
    return salted_join(uploads, reasons, "delivery_id", hot_keys, "file_name")


def _parse_file_headers(uploads: DataFrame) -> DataFrame:
    """Split each expected file into records and resolve column positions from its header."""
    header = F.col("header")
    required_cols = lookup(
        F.col("file_name"),
        {name: list(spec.required) for name, spec in FEED_FILES.items()},
    )
    positions = [
        (F.array_position(header, name) - 1).cast("int").alias(name)
        for name in COLUMN_TYPES
    ]
    # An unclosed quote extends to the end of the file, so it can only be in the last record.
    is_truncated = has_unclosed_quote(F.try_element_at("records", F.lit(-1)))
    return (
        uploads.where(F.col("file_name").isin(*FEED_FILES))
        .withColumn("records", split_records(F.col("content")))
        .withColumn("header", split_fields(F.get("records", 0)))
        .select(
            "delivery_id",
            "file_name",
            "records",
            (header.isNull() | is_truncated).alias("is_unreadable"),
            F.size(header).alias("width"),
            F.struct(*positions).alias("place"),
            F.filter(required_cols, lambda name: ~F.array_contains(header, name)).alias(
                "absent"
            ),
        )
    )
