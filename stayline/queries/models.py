"""Queries for churn model training, model evaluation and customer clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models import churn, clusters, drift, evaluation
from stayline.models.explanations import explain_forest
from stayline.models.splits import TRAIN, select_model_columns, with_split
from stayline.operators.features import churn_label
from stayline.operators.profiles import customer_profiles
from stayline.operators.sentiment import keyword_scorer
from stayline.plans import learning, stages
from stayline.plans.scoring import snapshot_features
from stayline.queries.common import (
    REFERENCE_DATE,
    TRAINING_SNAPSHOT,
    features,
    load_feeds_and_risk_scores,
    create_run,
    scratch_store,
)
from stayline.sources.inputs import read_feeds
from stayline.sources.schemas import RISK_SCORES
from stayline.sources.store import TableStore


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn model input table with a stratified 80/20 train/test split."""
    return with_split(select_model_columns(features(spark, folder)))


def churn_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn probability with logistic regression."""
    return churn.fit_and_score(churn.LOGISTIC_REGRESSION, features(spark, folder))


def churn_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn probability with a random forest."""
    return churn.fit_and_score(churn.RANDOM_FOREST, features(spark, folder))


def churn_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each customer's random forest prediction into nine feature contributions."""
    customers = churn.assign_train_test_split(features(spark, folder))
    forest = churn.fit(churn.RANDOM_FOREST, customers.where(F.col("split") == TRAIN))
    return explain_forest(forest, customers)


def churn_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn probability with gradient-boosted trees."""
    return churn.fit_and_score(churn.BOOSTED_TREES, features(spark, folder))


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for the three candidate models and identify the best."""
    return _training_outputs(spark, folder).read("model_metrics")


def churn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn probability with the best candidate model."""
    return _training_outputs(spark, folder).read("model_predictions")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the nine features by their importance in the best candidate model."""
    return _training_outputs(spark, folder).read("feature_importance")


def churn_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold churn probabilities from logistic regression and the random forest."""
    return learning.cross_validate(features(spark, folder), scratch_store(spark))


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest on a snapshot, save and reload it, and score current customers."""
    store = scratch_store(spark)
    learning.train_on_snapshot(read_feeds(spark, folder), TRAINING_SNAPSHOT, store)
    return learning.score_with_stored_model(features(spark, folder), store, store)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model feature's drift since the training snapshot."""
    baseline = snapshot_features(read_feeds(spark, folder), TRAINING_SNAPSHOT)
    return drift.compute_feature_drift(baseline, features(spark, folder))


def churn_forward_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each snapshot customer's probability of making no purchase in the next 90 days."""
    feeds = read_feeds(spark, folder)
    return learning.predict_lapses(feeds, TRAINING_SNAPSHOT, scratch_store(spark))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROC AUC, precision, recall and F1 for the supplied risk scores."""
    metrics = evaluation.classification_metrics(
        _load_labeled_risk_scores(spark, folder)
    )
    return metrics.select(F.lit(RISK_SCORES.name).alias("model"), "*")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC and precision-recall curves for the supplied risk scores."""
    return evaluation.sweep_thresholds(_load_labeled_risk_scores(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the supplied risk scores with observed churn rates in ten bins."""
    return evaluation.compute_calibration(_load_labeled_risk_scores(spark, folder))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of six behavioural clusters."""
    return clusters.cluster_customers(features(spark, folder))


def _training_outputs(spark: SparkSession, folder: str) -> TableStore:
    run = create_run(spark, folder)
    run.save("features", features(spark, folder))
    stages.train_and_score(run)
    return run.store


def _load_labeled_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    feeds, risk_scores = load_feeds_and_risk_scores(spark, folder)
    profiles = customer_profiles(
        feeds, REFERENCE_DATE, keyword_scorer(), predictions=risk_scores
    )
    return profiles.withColumn("churned", churn_label())
