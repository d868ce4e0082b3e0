"""Detect feature drift between a saved model's training data and current customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import DEFAULTS
from stayline.functions.numeric import THRESHOLD_DECIMALS, round_to
from stayline.functions.rules import first_match
from stayline.operators.ranking import with_running_totals
from stayline.operators.totals import union_tables

# Conventional thresholds for the population stability index (PSI).
SHIFTING_FROM, SHIFTED_FROM = 0.10, 0.25
# Lower bound on bin fractions, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 1e-4


def compute_feature_drift(
    train_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str] = DEFAULTS.models.inputs,
    num_bins: int = 10,
) -> DataFrame:
    """Return each feature's training and current means, PSI and drift verdict.

    Bins are exact quantiles of the training values (deciles by default); equal values share a bin.
    Rows are aggregated by distinct value, then all features are ranked in a single sort.
    """

    def unpivot_features(features: DataFrame, indicator_col: str) -> DataFrame:
        long_df = features.unpivot([], list(feature_cols), "feature", "value").dropna()
        value = round_to(F.col("value"), THRESHOLD_DECIMALS).alias("value")
        return long_df.select("feature", value, F.lit(1).alias(indicator_col))

    train_count = F.col("then")
    current_count = F.col("now")
    value_counts = (
        union_tables(
            unpivot_features(train_df, "then"), unpivot_features(current_df, "now")
        )
        .groupBy("feature", "value")
        .agg(F.count(train_count).alias("then"), F.count(current_count).alias("now"))
    )
    ranked = with_running_totals(
        value_counts, [F.col("value")], {"then": train_count}, within=["feature"]
    )
    bin_index = F.floor(
        F.try_divide((F.col("running_then") - train_count) * num_bins, "all_then")
    )
    binned = ranked.groupBy("feature", F.least(bin_index, F.lit(num_bins - 1))).agg(
        F.sum(train_count).alias("then"),
        F.sum(current_count).alias("now"),
        F.sum(train_count * F.col("value")).alias("sum_then"),
        F.sum(current_count * F.col("value")).alias("sum_now"),
    )
    feature_window = Window.partitionBy("feature")
    train_fraction, current_fraction = (
        F.greatest(
            F.try_divide(count, F.sum(count).over(feature_window)),
            F.lit(MIN_BIN_FRACTION),
        )
        for count in (train_count, current_count)
    )
    psi = F.sum("change")
    verdict_rules = [
        (psi >= SHIFTED_FROM, "shifted"),
        (psi >= SHIFTING_FROM, "shifting"),
    ]
    return (
        binned.withColumn(
            "change",
            (current_fraction - train_fraction)
            * F.log(current_fraction / train_fraction),
        )
        .groupBy("feature")
        .agg(
            F.try_divide(F.sum("sum_then"), F.sum(train_count)).alias("training_mean"),
            F.try_divide(F.sum("sum_now"), F.sum(current_count)).alias("present_mean"),
            psi.alias("stability_index"),
            first_match(verdict_rules, "stable").alias("verdict"),
        )
    )
