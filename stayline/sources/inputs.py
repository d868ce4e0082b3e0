"""Read input tables, each stored as a ``<name>.parquet`` file or directory in the input folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.errors import MissingTableError
from stayline.functions.dates import utc_midnight
from stayline.session import run_concurrently
from stayline.sources import files
from stayline.sources.csv_files import read_csv
from stayline.sources.schemas import (
    ARRIVAL_COLUMN,
    FEEDS,
    MESSAGE_LOG,
    RISK_SCORES,
    TableSpec,
)


class Feeds(NamedTuple):
    """The three event tables from which all customer data is derived."""

    purchases: DataFrame
    tickets: DataFrame
    mentions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the feeds keyed by table name."""
        return {spec.name: feed_df for spec, feed_df in zip(FEEDS, self)}

    def where(self, condition: Column) -> Feeds:
        """Filter each feed by ``condition``."""
        return Feeds(*(feed_df.where(condition) for feed_df in self))

    def dated_through(self, day: dt.date) -> Feeds:
        """Keep rows with an event date on or before ``day``, regardless of arrival time."""
        return self.where(F.col("date") <= day)


def arrived_before(day: dt.date) -> Column:
    """Build a filter for rows arriving before 00:00 UTC on ``day``, regardless of event date."""
    return F.col(ARRIVAL_COLUMN) < utc_midnight(day)


def filter_by_cutoffs(feed_df: DataFrame, cutoffs: Mapping[str, Any]) -> DataFrame:
    """Filter a feed by the optional ``received_before`` and ``dated_through`` ISO date cutoffs."""
    if cutoff := cutoffs.get("received_before"):
        feed_df = feed_df.where(arrived_before(dt.date.fromisoformat(cutoff)))
    if cutoff := cutoffs.get("dated_through"):
        feed_df = feed_df.where(F.col("date") <= dt.date.fromisoformat(cutoff))
    return feed_df


def resolve_table_path(spark: SparkSession, folder: str, spec: TableSpec) -> str:
    """Return an input table's path, raising ``MissingTableError`` if it does not exist."""
    path = files.join(folder, f"{spec.name}.parquet")
    if not files.exists(spark, path):
        raise MissingTableError(f"Input table {spec.name} is absent: {path}")
    return path


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read an input table, validating required columns and casting to the declared types."""
    return spec.conform(spark.read.parquet(resolve_table_path(spark, folder, spec)))


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read several input tables, listing files and validating schemas concurrently."""
    return run_concurrently(spark, lambda spec: read_table(spark, folder, spec), specs)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the purchase, support ticket and social mention feeds."""
    return Feeds(*read_tables(spark, folder, *FEEDS))


def read_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read an external service's risk scores as ``customer_id`` and ``churn_probability``."""
    risk_scores_df = read_table(spark, folder, RISK_SCORES)
    return risk_scores_df.select(
        "customer_id", F.col("risk").alias("churn_probability")
    )


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a support message log's six columns: CSV for ``.csv[.gz]`` paths, otherwise Parquet."""
    if not files.exists(spark, path):
        raise MissingTableError(f"The message log is absent: {path}")
    is_csv = files.join(path).endswith((".csv", ".csv.gz"))
    messages_df = (
        read_csv(spark, path, MESSAGE_LOG) if is_csv else spark.read.parquet(path)
    )
    return MESSAGE_LOG.conform(messages_df).select(*MESSAGE_LOG.types)
