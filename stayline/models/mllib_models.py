"""Convert models trained outside MLlib into MLlib models via its persistence format."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayline.models.tree_nodes import Node
from stayline.models.votes import Votes, read_forest_arrays
from stayline.sources import files
from stayline.sources.scratch import create_scratch_directory
from stayline.sources.small import create_small_dataframe

# Spark version of the persistence format written here. Later versions can also read it.
_MODEL_FORMAT_VERSION = "4.1.0"


def build_forest_model(
    spark: SparkSession,
    estimator: Estimator,
    nodes: RDD,
    bin_edges: Sequence[np.ndarray],
) -> tuple[Model, Votes]:
    """Build a random forest and its scoring arrays from ``nodes`` and the estimator's params."""
    rate = F.coalesce(F.try_divide("total", "weight"), F.lit(0.0))
    node_stats = (
        (rate > 0.5).cast("double"),
        2 * rate * (1 - rate),
        F.array(F.col("weight") - F.col("total"), "total"),
        2 * F.col("gain"),
    )
    data = _build_node_data(spark, nodes, bin_edges, *node_stats)
    tree_weights = [1.0] * estimator.getNumTrees()
    tree_class = "classification.DecisionTreeClassificationModel"
    path = _write_ensemble(
        RandomForestClassificationModel,
        tree_class,
        estimator,
        data,
        tree_weights,
        bin_edges,
    )
    return RandomForestClassificationModel.load(path), read_forest_arrays(spark, path)


def build_boosted_model(
    spark: SparkSession,
    estimator: Estimator,
    nodes: RDD,
    tree_weights: Sequence[float],
    bin_edges: Sequence[np.ndarray],
) -> Model:
    """Build a GBT model from ``nodes`` and ``tree_weights``. Variances are unused and set to NaN."""
    mean = F.coalesce(F.try_divide("total", "weight"), F.lit(0.0))
    nan = F.lit(math.nan)
    node_stats = (mean, nan, F.array("weight", "total", nan), F.col("gain"))
    data = _build_node_data(spark, nodes, bin_edges, *node_stats)
    tree_class = "regression.DecisionTreeRegressionModel"
    path = _write_ensemble(
        GBTClassificationModel, tree_class, estimator, data, tree_weights, bin_edges
    )
    return GBTClassificationModel.load(path)


def build_logistic_model(
    spark: SparkSession,
    estimator: Estimator,
    coefficients: np.ndarray,
    intercept: float,
) -> Model:
    """Build a binary logistic regression model from its coefficients and intercept."""
    rows = [
        (
            Vectors.dense([intercept]),
            DenseMatrix(1, len(coefficients), coefficients, True),
        )
    ]
    data = spark.createDataFrame(rows, ["interceptVector", "coefficientMatrix"]).select(
        F.lit(2).alias("numClasses"),
        F.lit(len(coefficients)).alias("numFeatures"),
        "*",
        F.lit(False).alias("isMultinomial"),
    )
    path = _write_model(LogisticRegressionModel, estimator, data.repartition(1))
    return LogisticRegressionModel.load(path)


def _build_node_data(
    spark: SparkSession,
    nodes: RDD,
    bin_edges: Sequence[np.ndarray],
    prediction: Column,
    impurity: Column,
    impurity_stats: Column,
    gain: Column,
) -> DataFrame:
    """Build node records with level-order IDs: the k-th internal node has children 2k - 1 and 2k."""

    def to_row(node: Node) -> tuple:
        threshold = (
            [float(bin_edges[node.tested][node.cut])] if node.tested >= 0 else []
        )
        return (
            node.tree,
            node.number,
            node.weight,
            node.total,
            node.tested,
            threshold,
            node.gain,
        )

    schema = (
        "treeID int, number long, weight double, total double, tested int, "
        "edge array<double>, gain double"
    )
    tree_window = Window.partitionBy("treeID").orderBy("number")
    is_internal = F.col("tested") >= 0
    right_child_id = (2 * F.count_if(is_internal).over(tree_window)).cast("int")
    split_struct = F.struct(
        F.col("tested").alias("featureIndex"),
        F.col("edge").alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node_struct = F.struct(
        (F.row_number().over(tree_window) - 1).alias("id"),
        prediction.alias("prediction"),
        impurity.alias("impurity"),
        impurity_stats.alias("impurityStats"),
        F.col("weight").cast("long").alias("rawCount"),
        F.when(is_internal, gain).otherwise(-1.0).alias("gain"),
        F.when(is_internal, right_child_id - 1).otherwise(-1).alias("leftChild"),
        F.when(is_internal, right_child_id).otherwise(-1).alias("rightChild"),
        split_struct.alias("split"),
    )
    nodes_df = spark.createDataFrame(nodes.map(to_row), schema, verifySchema=False)
    return nodes_df.select("treeID", node_struct.alias("nodeData"))


def _write_ensemble(
    model_class: type,
    tree_class: str,
    estimator: Estimator,
    data: DataFrame,
    tree_weights: Sequence[float],
    bin_edges: Sequence[np.ndarray],
) -> str:
    path = _write_model(
        model_class,
        estimator,
        data,
        numFeatures=len(bin_edges),
        numClasses=2,
        numTrees=len(tree_weights),
    )
    tree_metadata = [
        (
            tree,
            json.dumps(_build_metadata(tree_class, f"{estimator.uid}_{tree}", {})),
            weight,
        )
        for tree, weight in enumerate(tree_weights)
    ]
    metadata_df = create_small_dataframe(
        data.sparkSession, tree_metadata, "_1 int, _2 string, _3 double"
    )
    metadata_df.coalesce(1).write.parquet(files.join(path, "treesMetadata"))
    return path


def _write_model(
    model_class: type, estimator: Estimator, data: DataFrame, **extra_metadata: int
) -> str:
    path = create_scratch_directory(data.sparkSession)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = (
        _build_metadata(f"classification.{model_class.__name__}", estimator.uid, params)
        | extra_metadata
    )
    files.write_json(
        data.sparkSession, files.join(path, "metadata", "part-00000"), metadata
    )
    data.write.parquet(files.join(path, "data"))
    return path


def _build_metadata(
    class_name: str, uid: str, params: dict[str, Any]
) -> dict[str, Any]:
    return {
        "class": f"org.apache.spark.ml.{class_name}",
        "timestamp": 0,
        "sparkVersion": _MODEL_FORMAT_VERSION,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
    }
