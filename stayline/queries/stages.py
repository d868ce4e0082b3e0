"""One query per pipeline stage. Each stage runs independently from raw or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.plans import stages
from stayline.queries.common import create_run, create_run_with_tables


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and spend per customer, with ticket and mention counts."""
    return stages.build_rfm_base(create_run(spark, folder))


def customer_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime and recent keyword sentiment per customer, and the trend between them."""
    return stages.build_customer_sentiment(create_run(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build behavioural and sentiment features per buyer, with lifetime value and churn label."""
    run = create_run(spark, folder)
    stages.build_rfm_and_sentiment(run)
    return stages.build_customer_features(run)


def health_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each buyer's health score (0 to 100) and segment."""
    return stages.build_health_scores(create_run_with_tables(spark, folder, "features"))


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate intervention cost, value saved and score confidence per customer."""
    return stages.build_customer_value(
        create_run_with_tables(spark, folder, "health_scores", "features")
    )


def customer_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's next best action with its reasons, cost and priority."""
    return stages.build_customer_actions(
        create_run_with_tables(spark, folder, "customer_value", "features")
    )


def campaign_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cost and gain for the top 5%, 10% and 20% of customers worth contacting."""
    return stages.build_campaign_scenarios(
        create_run_with_tables(spark, folder, "customer_actions")
    )
