"""K-means clustering of customer behaviour, for comparison with the rule-based tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.numeric import safe_divide, round_to
from stayline.functions.rules import lookup
from stayline.models.training import prepare_training_data
from stayline.operators.statistics import population_statistics
from stayline.sources.small import collect_at_most, measure

CLUSTER_FEATURES = ("recency", "frequency", "value", "sentiment")
WORTHWHILE_ROWS = 5_000
MAX_ITERATIONS = 200
# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
# Points equal to this many decimals are treated as identical, ignoring floating-point error.
POINT_DECIMALS = 11


def cluster_customers(
    features: DataFrame, num_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Return each customer's 1-based k-means ``cluster`` and ``distance`` to its centroid.

    Clusters on standardised recency, log frequency, log lifetime value and sentiment.
    No cluster is left empty unless there are too few distinct points.
    """
    points = _standardise_features(features)
    train_df, row_count = prepare_training_data(
        points.select("customer_id", "point"), "customer_id", WORTHWHILE_ROWS
    )
    if row_count:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
            featuresCol="point",
            predictionCol="cluster",
        )
        assignments = kmeans.fit(train_df).transform(points)
    else:
        assignments = points.withColumn("cluster", F.lit(0))

    # K-means can leave a cluster empty. Fill it with the point farthest from its own centroid.
    distances, nonempty_clusters = _with_centroid_distance(assignments, num_clusters)
    for empty_cluster in sorted(set(range(num_clusters)) - nonempty_clusters):
        farthest = measure(
            distances, point=F.max(F.struct("distance", *CLUSTER_FEATURES))
        ).point
        if farthest is None or round(farthest.distance, POINT_DECIMALS) == 0:
            break
        is_farthest = F.array(*CLUSTER_FEATURES) == F.lit(
            [farthest[name] for name in CLUSTER_FEATURES]
        )
        assignments = assignments.withColumn(
            "cluster", F.when(is_farthest, empty_cluster).otherwise(F.col("cluster"))
        )
        distances, _ = _with_centroid_distance(assignments, num_clusters)
    return distances.select(
        "customer_id", (F.col("cluster") + 1).alias("cluster"), "distance"
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    exprs = (
        F.col("recency_days"),
        F.log1p("frequency"),
        F.log1p("clv"),
        F.col("sentiment_mean"),
    )
    unscaled = {
        name: round_to(expr, POINT_DECIMALS)
        for name, expr in zip(CLUSTER_FEATURES, exprs)
    }
    stats = population_statistics(
        features,
        {
            **{f"mean_{name}": F.avg(expr) for name, expr in unscaled.items()},
            **{
                f"deviation_{name}": F.stddev_pop(expr)
                for name, expr in unscaled.items()
            },
        },
    )

    def standardise(name: str) -> Column:
        return safe_divide(
            unscaled[name] - stats[f"mean_{name}"], stats[f"deviation_{name}"]
        ).alias(name)

    points = features.select("customer_id", *map(standardise, CLUSTER_FEATURES))
    return VectorAssembler(
        inputCols=list(CLUSTER_FEATURES), outputCol="point"
    ).transform(points)


def _with_centroid_distance(
    assignments: DataFrame, num_clusters: int
) -> tuple[DataFrame, set[int]]:
    """Add each point's distance to its centroid, and also return the non-empty cluster IDs."""
    centroids_df = assignments.groupBy("cluster").agg(
        *(F.avg(name).alias(name) for name in CLUSTER_FEATURES)
    )
    centroids = {
        row.cluster: row for row in collect_at_most(centroids_df, num_clusters)
    }
    offsets = [
        F.col(name)
        - lookup(
            F.col("cluster"), {cluster: row[name] for cluster, row in centroids.items()}
        )
        for name in CLUSTER_FEATURES
    ]
    distance = F.sqrt(sum(offset * offset for offset in offsets))
    return assignments.withColumn("distance", distance), set(centroids)
