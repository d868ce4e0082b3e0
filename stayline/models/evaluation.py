"""Exact binary classification and calibration metrics, computed without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numeric import safe_divide, total
from stayline.functions.rules import first_match
from stayline.operators.ranking import with_running_totals
from stayline.operators.totals import union_tables

LABEL = "churned"
PROBABILITY = "churn_probability"


def classification_metrics(
    scored: DataFrame,
    label: str = LABEL,
    probability: str = PROBABILITY,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ROC AUC and class 1 precision, recall and F1 for each ``by`` group.

    Probabilities at or above ``threshold`` are predicted positive. AUC is the fraction of
    positive-negative pairs where the positive scores higher, with ties counting half, and is null
    if a class is absent. It is computed from cumulative counts to avoid a cross join.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_predicted_positive = F.col("threshold") >= threshold
    true_positives = total(F.when(is_predicted_positive, positives))
    predicted_positives = total(F.when(is_predicted_positive, positives + negatives))
    concordant_pairs = F.sum(negatives * (F.col("running_positives") - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        _cumulative_class_counts(scored, label, probability, by)
        .groupBy(*by)
        .agg(
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            safe_divide(true_positives, predicted_positives).alias("precision"),
            safe_divide(true_positives, total(positives)).alias("recall"),
            safe_divide(
                2 * true_positives, predicted_positives + total(positives)
            ).alias("f1"),
        )
    )


def sweep_thresholds(
    scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY
) -> DataFrame:
    """Return ROC and precision-recall points for each distinct probability, highest first."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return _cumulative_class_counts(scored, label, probability).select(
        F.col("running_thresholds").alias("position"),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, "all_positives").alias("recall"),
        safe_divide(false_positives, "all_negatives").alias("false_positive_rate"),
        safe_divide(
            2 * true_positives,
            true_positives + false_positives + F.col("all_positives"),
        ).alias("f1"),
    )


def compute_calibration(
    scored: DataFrame,
    label: str = LABEL,
    probability: str = PROBABILITY,
    num_bins: int = 10,
) -> DataFrame:
    """Compare predicted and observed churn in equal-width probability bins, including empty ones."""
    risk, outcome = F.col(probability), F.col(label)
    bin_number = first_match(
        ((risk < edge / num_bins, edge) for edge in range(1, num_bins)), num_bins
    )
    binned = scored.where(risk.between(0, 1)).select(
        bin_number.alias("bin"), risk, outcome
    )
    all_bins = scored.sparkSession.range(1, num_bins + 1, numPartitions=1).toDF("bin")
    return (
        union_tables(binned, all_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(
            F.count(risk).alias("customers"),
            F.count_if(outcome == 1).alias("churned_customers"),
            F.avg(risk).alias("avg_risk"),
            F.avg(outcome).alias("churn_rate"),
            F.avg((risk - outcome) * (risk - outcome)).alias("brier_score"),
        )
    )


def _cumulative_class_counts(
    scored: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each class per distinct probability, with running totals by descending probability."""
    threshold_counts = (
        scored.where(F.col(probability).between(0, 1))
        .groupBy(*by, F.col(probability).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    count_exprs = {
        "thresholds": F.lit(1),
        "positives": F.col("positives"),
        "negatives": F.col("negatives"),
    }
    return with_running_totals(
        threshold_counts, [F.desc("threshold")], count_exprs, within=by
    )
