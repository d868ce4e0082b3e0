"""Customer history queries: monthly health snapshots, cohort retention and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import history, loyalty
from stayline.plans.analysis import backfill_history
from stayline.queries.common import (
    REFERENCE_DATE,
    SNAPSHOTS,
    TRAINING_SNAPSHOT,
    scratch_store,
)
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import PURCHASES


def health_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's health as of the first day of each of the last twelve months."""
    return backfill_history(read_feeds(spark, folder), scratch_store(spark), SNAPSHOTS)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize month-over-month customer transitions between health segments."""
    snapshots = history.health_history(read_feeds(spark, folder), SNAPSHOTS)
    return history.segment_migration(snapshots, SNAPSHOTS[0])


def segment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest how well past segments predicted who made no purchase in the next 90 days."""
    feeds = read_feeds(spark, folder)
    snapshot_dates = [day for day in SNAPSHOTS if day <= TRAINING_SNAPSHOT]
    return history.segment_backtest(
        history.health_history(feeds, snapshot_dates), feeds.purchases, snapshot_dates
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that purchased in each later month."""
    return loyalty.cohort_retention(
        read_table(spark, folder, PURCHASES), REFERENCE_DATE
    )


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a customer has not yet repurchased, by days since purchase."""
    return loyalty.repurchase_curve(
        read_table(spark, folder, PURCHASES), REFERENCE_DATE
    )
