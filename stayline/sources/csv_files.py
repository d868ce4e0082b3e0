"""Read CSV files with headers. Quoted fields may contain commas, newlines and doubled quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError, MissingTableError
from stayline.functions.csv_text import (
    MISSING_MARKERS,
    has_text_after_quote,
    null_if_missing,
    split_fields,
)
from stayline.functions.dates import parse_any_day
from stayline.sources import files
from stayline.sources.csv_records import read_records
from stayline.sources.schemas import TableSpec, require_columns
from stayline.sources.scratch import materialize
from stayline.sources.small import measure

# For the library's own exports, which have a known format. Use ``read_csv`` for external files.
READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and cast columns by name.

    Strings are preserved verbatim. Missing-value markers, omitted trailing fields and unparseable
    numbers or dates become null. Timestamps in date columns are truncated to the day. Columns not
    in ``spec`` pass through as strings. Files with ambiguous record or field boundaries (extra
    fields or an unclosed quote) raise an ``InvalidInputError`` that names the file.
    """
    if not files.exists(spark, path):
        raise MissingTableError(f"Input file is absent: {path}")
    raw_df = _read_text(spark, path)
    require_columns(raw_df, spec.required, path)

    def cast_column(name: str) -> Column:
        value = null_if_missing(F.col("`" + name.replace("`", "``") + "`"), missing)
        data_type = spec.types_with(raw_df.columns).get(name, "string")
        if data_type == "date":
            return parse_any_day(value).alias(name)
        if data_type == "bigint":
            # Tools without nullable integers write IDs as floats, e.g. 17.0.
            value = F.regexp_replace(value, r"\.0*\z", "")
        return value.try_cast(data_type).alias(name)

    return spec.conform(raw_df.select(*map(cast_column, raw_df.columns)))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate CSV records, returning string columns named from the header."""
    record = F.col("record")
    fields = F.col("fields")
    file = F.col("file")
    # An unclosed quote pairs with the opening quote of a later record's field, merging the records.
    has_merged_records = record.contains("\n") & has_text_after_quote(record)
    records_df = materialize(
        read_records(spark, path).select(
            file,
            "is_header",
            has_merged_records.alias("swallows"),
            split_fields(record).alias("fields"),
        )
    )
    header = F.when(F.col("is_header"), F.struct(fields, file))
    stats = measure(
        records_df,
        header=F.min(header),
        other_header=F.max(header),
        widest=F.max(F.struct(F.size(fields).alias("width"), file)),
        swallowing=F.min(F.when(F.col("swallows"), file)),
    )
    if stats.header is None:
        return records_df.select()
    column_names = [
        name or f"_c{index}" for index, name in enumerate(stats.header.fields)
    ]
    if stats.swallowing:
        raise InvalidInputError(f"{stats.swallowing} has an unclosed quote")
    if stats.header.fields != stats.other_header.fields:
        raise InvalidInputError(
            f"The files in {path} differ in header: see {stats.header.file}"
        )
    if any("\r" in name for name in column_names):
        raise InvalidInputError(
            f"{stats.header.file} ends its lines with neither LF nor CRLF"
        )
    if len({name.lower() for name in column_names}) < len(column_names):
        raise InvalidInputError(f"{stats.header.file} names a column twice")
    if stats.widest.width > len(column_names):
        raise InvalidInputError(f"{stats.widest.file} has a record with surplus fields")
    columns = (
        F.get(fields, index).alias(name) for index, name in enumerate(column_names)
    )
    return records_df.where(~F.col("is_header")).select(*columns)
