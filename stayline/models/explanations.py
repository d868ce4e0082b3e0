"""Per-customer feature contributions for random forest predictions.

Along a tree's decision path, each change in churn rate is attributed to the split feature
(Saabas, 2014). A leaf's contributions sum to its churn rate minus the root's. Averaging them over
the leaves a customer reaches fully accounts for the difference between the predicted probability
and the baseline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.models.churn import ChurnModel
from stayline.models.evaluation import PROBABILITY
from stayline.sources import files
from stayline.sources.scratch import materialize, create_scratch_directory
from stayline.sources.small import measure

# Contributions use fixed-point integers so that their sum is independent of tree order.
_FIXED_POINT_UNIT = 2.0**-40


def explain_forest(model: ChurnModel, customers: DataFrame) -> DataFrame:
    """Return the value and signed ``contribution`` of each ``feature`` for each customer.

    A customer's contributions plus the ``baseline`` (the training churn rate) sum to their
    ``churn_probability``. Features not used in any split contribute 0.
    """
    forest = model.fitted.stages[-1]
    if not isinstance(forest, RandomForestClassificationModel):
        raise ValueError("Only a random forest can be explained by its paths")
    nodes = _extract_nodes(customers.sparkSession, forest)
    baseline = measure(nodes.where(F.col("id") == 0), rate=F.avg("rate")).rate
    scored = model.fitted.transform(customers, {forest.leafCol: "leaves"}).select(
        "customer_id",
        *(F.col(name).cast("double") for name in model.inputs),
        vector_to_array("probability")[1].alias(PROBABILITY),
        vector_to_array("leaves").cast("array<bigint>").alias("leaves"),
    )
    customer_leaves = scored.select(
        "*", F.posexplode("leaves").alias("tree", "leaf")
    ).drop("leaves")
    contribution_exprs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.first(name).alias("feature_value"),
            (F.sum(F.col("credits")[index]) * _FIXED_POINT_UNIT / F.count("*")).alias(
                "contribution"
            ),
        )
        for index, name in enumerate(model.inputs)
    )
    # Broadcast to avoid shuffling one row per customer and tree. The table is about the size of the
    # forest, which every task already holds in memory.
    leaf_contributions = F.broadcast(
        materialize(_compute_leaf_contributions(nodes, len(model.inputs)))
    )
    return (
        customer_leaves.join(leaf_contributions, ["tree", "leaf"])
        .groupBy("customer_id")
        .agg(
            F.array(*contribution_exprs).alias("shares"),
            F.first(PROBABILITY).alias(PROBABILITY),
        )
        .select(
            "customer_id",
            F.inline("shares"),
            F.lit(baseline).alias("baseline"),
            PROBABILITY,
        )
    )


def _extract_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Read the forest's nodes, which MLlib exposes only in a saved model. IDs are in preorder."""
    path = files.join(create_scratch_directory(spark), "forest")
    forest.save(path)
    nodes = spark.read.parquet(files.join(path, "data")).select("treeID", "nodeData.*")
    retained, churned = (F.col("impurityStats")[label] for label in (0, 1))
    return nodes.select(
        F.col("treeID").alias("tree"),
        "id",
        (churned / (retained + churned)).alias("rate"),
        F.col("split.featureIndex").alias("tested"),
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
    )


def _compute_leaf_contributions(nodes: DataFrame, num_features: int) -> DataFrame:
    def explain_tree(tree: pa.Table) -> pa.Table:
        columns = tree.sort_by("id").select(["rate", "tested", "left", "right"]).columns
        rate, split_feature, left, right = (column.to_numpy() for column in columns)
        scaled_rate = np.rint(rate / _FIXED_POINT_UNIT).astype(np.int64)
        contributions = np.zeros((len(rate), num_features), np.int64)
        parents = np.array([0])
        while len(parents := parents[left[parents] >= 0]):
            children = np.r_[left[parents], right[parents]]
            parents = np.tile(parents, 2)
            contributions[children] = contributions[parents]
            contributions[children, split_feature[parents]] += (
                scaled_rate[children] - scaled_rate[parents]
            )
            parents = children
        leaf_contributions = contributions[left < 0].tolist()
        leaf_ids = np.arange(len(leaf_contributions))
        return pa.table(
            {
                "tree": tree["tree"].take(leaf_ids),
                "leaf": leaf_ids,
                "credits": leaf_contributions,
            }
        )

    return nodes.groupBy("tree").applyInArrow(
        explain_tree, "tree int, leaf long, credits array<long>"
    )
