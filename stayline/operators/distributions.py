"""Distribution summaries for a run: histogram, kernel density and bootstrap intervals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.draws import draw_to_poisson, uniform_draw
from stayline.functions.numeric import clamp
from stayline.operators.totals import union_tables
from stayline.sources.small import measure, create_small_dataframe

HISTOGRAM_BINS = 30
MIN_DENSITY = 1e-12


def score_histogram(health: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers in equal-width bins over the score range, including empty bins.

    Scores are binned as integer hundredths, so a score on an edge always falls in the upper bin.
    """
    spark = health.sparkSession
    hundredths = F.rint(F.col("health_score") * 100).cast("bigint")
    low, high = measure(health, low=F.min(hundredths), high=F.max(hundredths))
    if low is None:
        return create_small_dataframe(
            spark, [], "bin int, bin_start double, bin_end double, customers bigint"
        )
    if low == high:
        low, high = low - 50, high + 50

    def bin_edge(edge_index: Column) -> Column:
        return (low + edge_index * (high - low) / bins) / 100

    bin_number = F.least(
        F.floor((hundredths - low) * bins / (high - low)) + 1, F.lit(bins)
    )
    binned = health.select(bin_number.alias("bin"), "health_score")
    all_bins = spark.range(1, bins + 1, numPartitions=1).toDF("bin")
    counts = (
        union_tables(binned, all_bins)
        .groupBy("bin")
        .agg(F.count("health_score").alias("customers"))
    )
    return counts.select(
        F.col("bin").cast("int"),
        bin_edge(F.col("bin") - 1).alias("bin_start"),
        bin_edge(F.col("bin")).alias("bin_end"),
        "customers",
    )


def score_density(
    health: DataFrame, num_points: int = 200, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian KDE of the scores (Scott's bandwidth), also scaled to histogram counts.

    Scores have two decimals, so the kernel is evaluated for at most 10,001 distinct values.
    """
    score = F.col("health_score")
    sample_size, low, high, stddev = measure(
        health,
        size=F.count(score),
        low=F.min(score),
        high=F.max(score),
        deviation=F.stddev(score),
    )
    if low == high:
        schema = "point int, score double, density double, scaled_count double"
        return create_small_dataframe(health.sparkSession, [], schema)
    bandwidth = stddev * sample_size**-0.2
    grid_score = low + (F.col("point") - 1) * (high - low) / (num_points - 1)
    distance = (grid_score - score) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-distance * distance / 2))
    estimates = (
        health.groupBy(score)
        .count()
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(num_points))))
        .groupBy("point")
        .agg(
            (kernel_sum / (sample_size * bandwidth * math.sqrt(math.tau))).alias(
                "estimate"
            )
        )
    )
    density = F.when(F.col("estimate") >= MIN_DENSITY, F.col("estimate")).otherwise(0.0)
    return estimates.select(
        "point",
        grid_score.alias("score"),
        density.alias("density"),
        (density * sample_size * (high - low) / bins).alias("scaled_count"),
    )


def bootstrap_intervals(
    value: DataFrame, num_resamples: int = 400, seed: int = 42
) -> DataFrame:
    """Compute a 95% Poisson bootstrap interval for the mean net value of each confidence level.

    Instead of sampling n customers from a level, each customer gets a Poisson(1) weight in each
    resample. The weights are independent, so a task shuffles only one partial sum per level and
    resample. Resample 0 sets every weight to 1, which gives the exact figures in the same pass.
    """
    net_value = F.col("expected_net_value")
    resample = F.col("resample")
    is_exact = resample == 0
    weight = F.when(is_exact, 1).otherwise(draw_to_poisson(F.col("draw")))
    means = (
        value.select(
            "score_confidence", net_value, F.xxhash64("customer_id").alias("key")
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("draw", uniform_draw(seed, "bootstrap", "key", resample))
        .withColumn("times", weight)
        .groupBy("score_confidence", resample)
        .agg(
            F.sum("times").alias("size"),
            F.try_divide(F.sum(F.col("times") * net_value), F.sum("times")).alias(
                "mean"
            ),
            F.min(net_value).alias("low"),
            F.max(net_value).alias("high"),
        )
    )

    def interval_bound(quantile: float) -> Column:
        percentile = F.percentile(F.when(~is_exact, F.col("mean")), quantile)
        return clamp(percentile, F.min("low"), F.max("high"))

    return means.groupBy("score_confidence").agg(
        F.max(F.when(is_exact, F.col("size"))).alias("customers"),
        F.max(F.when(is_exact, F.col("mean"))).alias("mean_expected_net_value"),
        interval_bound(0.025).alias("ci_low_95"),
        interval_bound(0.975).alias("ci_high_95"),
    )
