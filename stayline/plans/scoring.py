"""Build one wide customer table from the raw feeds, for analysis that persists no stage outputs.

The events are read once and shuffled once, and the per-customer result is materialized. Every later
step is a projection of that table, using statistics that scan only a few of its columns.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stayline.config import DEFAULTS, Settings
from stayline.errors import InvalidInputError, MissingTableError
from stayline.models.token_weights import token_weight_scorer
from stayline.models.transformer import onnx_scorer
from stayline.operators.actions import with_decisions
from stayline.operators.features import with_features
from stayline.operators.grades import CONFIDENCE, HIGH_VALUE, with_grades
from stayline.operators.health import score_profiles
from stayline.operators.profiles import customer_profiles
from stayline.operators.rfm import spend_columns
from stayline.operators.sentiment import Scorer, keyword_scorer
from stayline.operators.value import with_expected_value
from stayline.sources.inputs import Feeds, read_table
from stayline.sources.schemas import SENTIMENT_WEIGHTS
from stayline.sources.scratch import materialize
from stayline.sources.small import create_small_dataframe

log = logging.getLogger(__name__)


def build_features(
    feeds: Feeds,
    reference_date: dt.date,
    settings: Settings = DEFAULTS,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Build the full feature table from the raw feeds."""
    scorer = scorer or keyword_scorer(settings.sentiment)
    profiles = customer_profiles(feeds, reference_date, scorer, settings.sentiment)
    return with_features(materialize(profiles), settings.churn)


def snapshot_features(
    feeds: Feeds, snapshot_date: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build point-in-time features, excluding all events dated after ``snapshot_date``."""
    return build_features(feeds.dated_through(snapshot_date), snapshot_date, settings)


def score_customers(
    feeds: Feeds,
    predictions: DataFrame,
    reference_date: dt.date,
    settings: Settings = DEFAULTS,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute spend, health and expected intervention value for each customer with a purchase.

    Features used only by the churn models are omitted.
    """
    scorer = scorer or keyword_scorer(settings.sentiment)
    profiles = customer_profiles(feeds, reference_date, scorer, predictions=predictions)
    customers = materialize(
        profiles.drop("resolution_time_avg", "sentiment_min", "sentiment_max")
    )
    health = score_profiles(customers.select("*", *spend_columns()), settings)
    return with_expected_value(health, settings.value)


def plan_actions(
    scored_customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add confidence, action, reasons and priority to the result of ``score_customers``."""
    return with_decisions(
        with_grades(scored_customers, CONFIDENCE, HIGH_VALUE, settings=settings),
        settings,
    )


def load_token_scorer_with_fallback(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> Scorer:
    """Load the token-weight scorer, falling back to keywords if weights are empty or unreadable."""

    def load_scorer() -> Scorer:
        weights = read_table(spark, folder, SENTIMENT_WEIGHTS)
        if weights.isEmpty():
            raise InvalidInputError(f"{SENTIMENT_WEIGHTS.name} has no rows")
        return token_weight_scorer(weights)

    return _load_with_keyword_fallback(load_scorer, settings)


def load_transformer_with_fallback(
    spark: SparkSession,
    model_folder: str,
    settings: Settings = DEFAULTS,
    positive_label: str | None = None,
) -> Scorer:
    """Load an ONNX scorer and smoke-test it on an executor, falling back to keywords on failure."""

    def load_scorer() -> Scorer:
        scorer = onnx_scorer(spark, model_folder, positive_label)
        scorer.score(create_small_dataframe(spark, [("trial",)], "text string")).first()
        return scorer

    return _load_with_keyword_fallback(load_scorer, settings)


def _load_with_keyword_fallback(
    load_scorer: Callable[[], Scorer], settings: Settings
) -> Scorer:
    """Resolve the scorer or its keyword fallback up front, so a run never mixes score scales."""
    try:
        return load_scorer()
    except (
        MissingTableError,
        InvalidInputError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.warning(
            "No sentiment model, so all texts are scored by keywords: %s", error
        )
        return keyword_scorer(settings.sentiment, engine="keyword_fallback")
