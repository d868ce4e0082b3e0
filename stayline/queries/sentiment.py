"""Text-level and customer-level sentiment queries using keyword and model-based scorers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models.token_weights import token_weight_scorer
from stayline.operators.sentiment import (
    daily_trend,
    engine_agreement,
    with_keyword_score,
)
from stayline.plans.analysis import find_warning_words
from stayline.plans.learning import train_text_classifier
from stayline.plans.scoring import load_token_scorer_with_fallback
from stayline.plans.stages import build_customer_sentiment
from stayline.plans.texts import compare_scorers
from stayline.queries.common import (
    REFERENCE_DATE,
    TRAINING_SNAPSHOT,
    load_feeds_and_risk_scores,
    create_run,
    scratch_store,
    texts,
)
from stayline.sources.inputs import read_feeds, read_table
from stayline.sources.schemas import RATED_TEXTS, SENTIMENT_WEIGHTS


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ticket and mention with its keyword hits and sentiment score."""
    return with_keyword_score(texts(spark, folder))


def model_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ticket and mention with the token-weight model's label, confidence and score."""
    scorer = token_weight_scorer(read_table(spark, folder, SENTIMENT_WEIGHTS))
    return scorer.score(texts(spark, folder))


def customer_sentiment_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score customer sentiment with the token-weight model, falling back to keywords if missing."""
    scorer = load_token_scorer_with_fallback(spark, folder)
    sentiment_df = build_customer_sentiment(
        replace(create_run(spark, folder), scorer=scorer)
    )
    return sentiment_df.withColumn("engine", F.lit(scorer.engine))


def sentiment_engine_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the keyword scorer and the token-weight model."""
    scorer = token_weight_scorer(read_table(spark, folder, SENTIMENT_WEIGHTS))
    return engine_agreement(texts(spark, folder), scorer)


def sentiment_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's recent and lifetime sentiment for every day they wrote a text."""
    return daily_trend(keyword_sentiment(spark, folder))


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the rated texts, score all texts and return predictions by rating."""
    rated_df = read_table(spark, folder, RATED_TEXTS)
    return train_text_classifier(rated_df, texts(spark, folder), scratch_store(spark))


def sentiment_scorer_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare customer segments, actions and values under keyword and token-weight scoring."""
    feeds, risk_scores_df = load_feeds_and_risk_scores(spark, folder)
    scorer = load_token_scorer_with_fallback(spark, folder)
    return compare_scorers(
        feeds, risk_scores_df, scorer, REFERENCE_DATE, scratch_store(spark)
    )


def lapse_warning_words(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly each pre-snapshot word predicts 90 days without a purchase."""
    return find_warning_words(read_feeds(spark, folder), TRAINING_SNAPSHOT)
