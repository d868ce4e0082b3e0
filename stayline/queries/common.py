"""Reference dates and input helpers shared by the built-in queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayline.operators.history import month_starts
from stayline.operators.sentiment import union_texts
from stayline.plans.scoring import build_features, plan_actions, score_customers
from stayline.plans.shortcut import write_customer_tables
from stayline.plans.stages import Run
from stayline.session import run_concurrently
from stayline.sources.inputs import Feeds, read_feeds, read_risk_scores, read_tables
from stayline.sources.schemas import MENTIONS, TICKETS
from stayline.sources.scratch import create_scratch_directory
from stayline.sources.store import TableStore

REFERENCE_DATE = dt.date(2026, 3, 1)
PREVIOUS_RUN_DATE = dt.date(2026, 2, 1)
# The latest snapshot whose 90-day label window is complete by the reference date.
TRAINING_SNAPSHOT = dt.date(2025, 12, 1)
SNAPSHOTS = month_starts(REFERENCE_DATE, 12)


def scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty temporary store for a query's output tables."""
    return TableStore(spark, create_scratch_directory(spark))


def create_run(spark: SparkSession, folder: str) -> Run:
    """Create a run at the reference date that uses the supplied risk scores instead of training."""
    return Run(folder, scratch_store(spark), REFERENCE_DATE, train=False)


def create_run_with_tables(spark: SparkSession, folder: str, *tables: str) -> Run:
    """Create a run with ``create_run`` and write the named customer tables for a downstream job."""
    run = create_run(spark, folder)
    write_customer_tables(run, *tables)
    return run


def load_feeds_and_risk_scores(
    spark: SparkSession, folder: str
) -> tuple[Feeds, DataFrame]:
    """Load the three feeds and the supplied risk scores concurrently."""
    readers = (read_feeds, read_risk_scores)
    return tuple(run_concurrently(spark, lambda read: read(spark, folder), readers))


def texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of all tickets and mentions."""
    return union_texts(*read_tables(spark, folder, TICKETS, MENTIONS))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table at the reference date."""
    return build_features(read_feeds(spark, folder), REFERENCE_DATE)


def build_scored_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide customer table of health and expected value from the supplied risk scores."""
    return score_customers(*load_feeds_and_risk_scores(spark, folder), REFERENCE_DATE)


def build_planned_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Add confidence, action, reasons and priority to the result of ``build_scored_customers``."""
    return plan_actions(build_scored_customers(spark, folder))
