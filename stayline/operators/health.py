"""Health scoring: combine churn risk, sentiment and purchase behaviour into a 0-100 score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import AT_RISK, CRITICAL, DEFAULTS, HEALTHY, HealthRules, Settings
from stayline.functions.numeric import finite_or_zero, min_max_scale, round_to
from stayline.functions.rules import first_match
from stayline.operators.features import base_churn_rate, with_features
from stayline.operators.joins import join_customer_tables
from stayline.operators.statistics import (
    Statistics,
    exact_quantile,
    population_statistics,
)
from stayline.operators.totals import union_tables

HEALTH_COLUMNS = (
    "customer_id",
    "health_score",
    "health_segment",
    "churn_probability",
    "sentiment_mean",
    "recency_days",
    "frequency",
    "monetary_avg",
    "clv",
)
COMPONENT_COLUMNS = (
    "recency_component",
    "frequency_component",
    "monetary_component",
    "sentiment_component",
    "rfm_component",
)
SCALED_INPUTS = ("recency_days", "frequency", "monetary_avg", "sentiment_mean")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions whose ``churn_probability`` is between 0 and 1, inclusive."""
    valid_predictions = predictions.where(F.col("churn_probability").between(0, 1))
    return valid_predictions.select("customer_id", "churn_probability")


def with_probabilities(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``churn_probability`` from predictions with unique IDs; null if missing or invalid."""
    return join_customer_tables(
        customers.drop("churn_probability"), filter_valid_predictions(predictions)
    )


def input_ranges() -> dict[str, Column]:
    """Return aggregate expressions for the minimum and maximum of each input to be scaled."""
    inputs = {name: finite_or_zero(F.col(name)) for name in SCALED_INPUTS}
    agg_funcs = {"low": F.min, "high": F.max}
    return {
        f"{bound}_{name}": agg_funcs[bound](inputs[name])
        for name in inputs
        for bound in agg_funcs
    }


def profile_statistics(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return aggregate expressions for the population statistics that ``score_profiles`` needs."""
    return {"churn_rate": base_churn_rate(settings.churn), **input_ranges()}


def score_profiles(
    profiles: DataFrame, settings: Settings = DEFAULTS, stats: Statistics | None = None
) -> DataFrame:
    """Add features and health to profiles with churn probabilities, using one statistics pass."""
    stats = stats or population_statistics(profiles, profile_statistics(settings))
    return with_health(
        with_features(profiles, settings.churn, stats), settings.health, stats
    )


def with_components(
    customers: DataFrame,
    rules: HealthRules = DEFAULTS.health,
    stats: Statistics | None = None,
) -> DataFrame:
    """Add the score components, min-max scaled from 0 (worst customer) to 1 (best customer)."""
    ranges = stats or population_statistics(customers, input_ranges())
    scaled = {
        name: min_max_scale(F.col(name), ranges[f"low_{name}"], ranges[f"high_{name}"])
        for name in SCALED_INPUTS
    }
    return customers.withColumns(
        {
            "recency_component": 1 - scaled["recency_days"],
            "frequency_component": scaled["frequency"],
            "monetary_component": scaled["monetary_avg"],
            "sentiment_component": scaled["sentiment_mean"],
        }
    ).withColumn(
        "rfm_component",
        rules.recency_weight * F.col("recency_component")
        + rules.frequency_weight * F.col("frequency_component")
        + rules.monetary_weight * F.col("monetary_component"),
    )


def weighted_score(
    churn_weight: Column | float,
    sentiment_weight: Column | float,
    rfm_weight: Column | float,
) -> Column:
    """Compute the score from weights that sum to 1. A null probability falls back to the label."""
    retention = 1 - F.coalesce("churn_probability", "churned")
    sentiment = F.col("sentiment_component")
    rfm = F.col("rfm_component")
    weighted_sum = (
        churn_weight * retention + sentiment_weight * sentiment + rfm_weight * rfm
    )
    return round_to(100 * weighted_sum, 2)


def assign_segment(score: Column, rules: HealthRules = DEFAULTS.health) -> Column:
    """Classify a health score as Healthy, At Risk or Critical."""
    return first_match(
        [
            (score >= rules.healthy_from, HEALTHY),
            (score >= rules.at_risk_from, AT_RISK),
        ],
        CRITICAL,
    )


def with_health(
    features: DataFrame,
    rules: HealthRules = DEFAULTS.health,
    stats: Statistics | None = None,
) -> DataFrame:
    """Add components, ``health_score`` and ``health_segment`` to features with probabilities."""
    score = weighted_score(rules.churn_weight, rules.sentiment_weight, rules.rfm_weight)
    return (
        with_components(features, rules, stats)
        .withColumn("health_score", score)
        .withColumn("health_segment", assign_segment(F.col("health_score"), rules))
    )


def health_scores(
    features: DataFrame, predictions: DataFrame, rules: HealthRules = DEFAULTS.health
) -> DataFrame:
    """Build the health table from separate feature and prediction tables."""
    ranges = population_statistics(features, input_ranges())
    customers = with_probabilities(features, predictions)
    return with_health(customers, rules, ranges).select(*HEALTH_COLUMNS)


def health_components(
    customers: DataFrame, rules: HealthRules = DEFAULTS.health
) -> DataFrame:
    """Compute the score components for customers who may have no purchases or no messages.

    Missing recency is imputed with the median. Other missing inputs are filled with 0.
    """
    recency = F.col("recency_days")
    median = exact_quantile(customers, recency, 0.5) or 0.0
    imputed = customers.select(
        "customer_id",
        F.coalesce(recency, F.lit(median)).alias("recency_days"),
        recency.isNull().alias("recency_imputed"),
        *(finite_or_zero(F.col(name)).alias(name) for name in SCALED_INPUTS[1:]),
    )
    return with_components(imputed, rules).select(
        "customer_id", "recency_days", "recency_imputed", *COMPONENT_COLUMNS
    )


def weight_sensitivity(
    scored: DataFrame, rules: HealthRules = DEFAULTS.health, step: int = 10
) -> DataFrame:
    """Compute segment sizes over a grid of three weights summing to 100, in multiples of ``step``.

    ``scored`` is the output of ``with_health``. Customers are rescored map-side for every weight
    combination, so only the counts are shuffled.
    """
    weight_cols = ("churn_weight", "sentiment_weight", "rfm_weight")
    churn_weight, sentiment_weight, rfm_weight = map(F.col, weight_cols)

    def with_weight_grid(df: DataFrame) -> DataFrame:
        def explode_weights(max_weight: Column) -> Column:
            return F.explode(F.sequence(F.lit(step), max_weight, F.lit(step)))

        return (
            df.withColumn("churn_weight", explode_weights(F.lit(100 - 2 * step)))
            .withColumn("sentiment_weight", explode_weights(100 - step - churn_weight))
            .withColumn("rfm_weight", 100 - churn_weight - sentiment_weight)
        )

    segment = F.col("segment")
    rescored = (
        with_weight_grid(scored)
        .withColumn(
            "score",
            weighted_score(
                churn_weight / 100, sentiment_weight / 100, rfm_weight / 100
            ),
        )
        .select(
            *weight_cols,
            "health_segment",
            assign_segment(F.col("score"), rules).alias("segment"),
        )
    )
    weight_grid = with_weight_grid(scored.sparkSession.range(1, numPartitions=1))
    return (
        union_tables(rescored, weight_grid)
        .groupBy(*weight_cols)
        .agg(
            F.count_if(segment == HEALTHY).alias("healthy"),
            F.count_if(segment == AT_RISK).alias("at_risk"),
            F.count_if(segment == CRITICAL).alias("critical"),
            F.count_if(segment != F.col("health_segment")).alias("customers_moved"),
        )
    )
