"""Standalone ML jobs: persisted models, lapse prediction, cross-validation, text classification."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings
from stayline.models import churn
from stayline.models.evaluation import PROBABILITY, classification_metrics
from stayline.models.splits import TEST, TRAIN, require_both_classes
from stayline.models.text_classifier import (
    train_scorer,
    filter_valid_ratings,
    with_text_split,
)
from stayline.operators.history import FOLLOW_UP_DAYS, with_follow_up
from stayline.operators.joins import join_customer_tables
from stayline.plans.scoring import snapshot_features
from stayline.sources import files
from stayline.sources.inputs import Feeds
from stayline.sources.scratch import materialize
from stayline.sources.store import TableStore

TRAINING_CUSTOMERS = "training_customers"


def train_on_snapshot(
    feeds: Feeds,
    snapshot: dt.date,
    model_store: TableStore,
    settings: Settings = DEFAULTS,
    model_type: str = churn.RANDOM_FOREST,
) -> None:
    """Train a churn model on all customers' features as of ``snapshot`` and save it.

    Each model is saved to its own folder. The training customers table references that folder and
    is written last, so scoring never loads a partially written model.
    """
    features = snapshot_features(feeds, snapshot, settings)
    require_both_classes(features, settings.models.label, at_least=2)
    model_name = f"{model_type}-{snapshot}-{uuid.uuid4().hex[:8]}"
    churn.fit(model_type, features, settings.models).save(
        files.join(model_store.folder, model_name)
    )
    model_store.write(
        TRAINING_CUSTOMERS, features.select("customer_id"), model=model_name
    )


def score_with_stored_model(
    features: DataFrame, model_store: TableStore, target: TableStore
) -> DataFrame:
    """Write churn probabilities from the saved model, flagging customers in its training set."""
    training_customers = model_store.read(TRAINING_CUSTOMERS).withColumn(
        "in_training", F.lit(True)
    )
    model_name = model_store.notes(TRAINING_CUSTOMERS)["model"]
    model = churn.ChurnModel.load(files.join(model_store.folder, model_name))
    predictions = join_customer_tables(
        model.score(features), training_customers
    ).select(
        "customer_id",
        F.col("in_training").isNotNull().alias("in_training"),
        "churned",
        PROBABILITY,
    )
    return target.write("model_predictions", predictions)


def predict_lapses(
    feeds: Feeds,
    snapshot: dt.date,
    target: TableStore,
    settings: Settings = DEFAULTS,
    days: int = FOLLOW_UP_DAYS,
    model_type: str = churn.LOGISTIC_REGRESSION,
) -> DataFrame:
    """Train on features as of ``snapshot`` to predict who makes no purchase in the next ``days``.

    Unlike the churn label, this label is not derived from the features, so the ``lapse_metrics``
    written for the test set measure predictive performance without target leakage.
    """
    features = snapshot_features(feeds, snapshot, settings)
    snapshot_df = features.withColumn("snapshot_date", F.lit(snapshot))
    outcomes = materialize(
        with_follow_up(snapshot_df, feeds.purchases, [snapshot], days)
    )
    rules = replace(settings.models, label="lapsed")
    predictions = target.write(
        "lapse_predictions",
        churn.fit_and_score(model_type, outcomes, rules, "lapse_probability"),
    )
    test_df = predictions.where(F.col("split") == TEST)
    target.write(
        "lapse_metrics", classification_metrics(test_df, "lapsed", "lapse_probability")
    )
    return predictions


def cross_validate(
    features: DataFrame, target: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write out-of-fold probabilities, and ``fold_metrics`` for each model and fold."""
    predictions = target.write(
        "fold_predictions", churn.cross_validate(features, rules=settings.models)
    )
    metrics = classification_metrics(
        predictions, settings.models.label, by=["model", "fold"]
    )
    target.write("fold_metrics", metrics)
    return predictions


def train_text_classifier(
    labeled_texts: DataFrame,
    texts: DataFrame,
    target: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier on labeled texts, then score ``texts`` and write ``scored_texts``.

    Returns every valid rating with its split and the classifier's prediction.
    """
    rules = settings.models
    ratings = with_text_split(
        filter_valid_ratings(labeled_texts), rules.test_percent, rules.seed
    )
    scorer = train_scorer(ratings.where(F.col("split") == TRAIN))
    predictions = scorer.score(ratings).select(
        "rating_id", "label", "split", "predicted_label", "sentiment_score"
    )
    tables = target.write_all(
        {"scored_texts": scorer.score(texts), "rating_verdicts": predictions}
    )
    return tables["rating_verdicts"]
