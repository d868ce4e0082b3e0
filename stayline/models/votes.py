"""Batch inference for scoring customers with a large random forest.

MLlib evaluates all trees for one row at a time, which slows down once the forest exceeds the CPU
caches. This module evaluates one tree at a time over a whole batch. Votes are summed in the same
order as in MLlib, so the probabilities are bitwise identical.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.models.blocks import group_batches
from stayline.sources import files
from stayline.sources.shipping import ship_library

BATCH_ROWS = 60_000
# Nodes with fewer rows than this are traversed together, level by level, to cut per-node overhead.
SMALL_BATCH_ROWS = 400


class Votes(NamedTuple):
    """A forest's nodes as flat arrays, ordered by tree.

    For a leaf, the feature index in ``tested`` is -1 and ``shares`` holds the class probabilities.
    """

    roots: np.ndarray
    tested: np.ndarray
    edges: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shares: np.ndarray

    def probability(self, spark: SparkSession, feature_cols: Sequence[str]) -> Column:
        """Predict the probability of class 1. Feature values must not be null or NaN."""
        ship_library(spark)
        broadcast_forest = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def forest_probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for batch_group in group_batches(batches, BATCH_ROWS):
                features = np.ascontiguousarray(
                    pd.concat(batch_group).to_numpy(float).T
                )
                if nan_cols := [
                    name
                    for name, row in zip(feature_cols, features)
                    if np.isnan(row).any()
                ]:
                    raise InvalidInputError(
                        f"Cannot score missing values of {', '.join(nan_cols)}"
                    )
                yield pd.Series(broadcast_forest.value.tally(features))

        return forest_probability(
            F.struct(*(F.col(name).cast("double") for name in feature_cols))
        )

    def tally(self, features: np.ndarray) -> np.ndarray:
        """Return each customer's class 1 vote fraction from a (features, customers) array."""
        votes = np.zeros((features.shape[1], 2))
        for root in self.roots:
            votes += self.shares.take(self.leaves(root, features), axis=0)
        return votes[:, 1] / votes.sum(axis=1)

    def leaves(self, root: int, features: np.ndarray) -> np.ndarray:
        """Return each customer's leaf index in the tree at ``root``."""
        node_indices = np.empty(features.shape[1], np.intp)
        stack = [(root, np.arange(len(node_indices)))]
        while stack:
            node, rows = stack.pop()
            if self.tested[node] < 0 or len(rows) < SMALL_BATCH_ROWS:
                node_indices[rows] = node
            else:
                is_left = features[self.tested[node]].take(rows) <= self.edges[node]
                stack.append((self.left[node], rows.compress(is_left)))
                stack.append((self.right[node], rows.compress(~is_left)))
        rows = np.flatnonzero(self.tested.take(node_indices) >= 0)
        while len(rows):
            nodes = node_indices[rows]
            is_left = features[self.tested[nodes], rows] <= self.edges[nodes]
            node_indices[rows] = nodes = np.where(
                is_left, self.left[nodes], self.right[nodes]
            )
            rows = rows.compress(self.tested[nodes] >= 0)
        return node_indices


def read_forest_arrays(spark: SparkSession, path: str) -> Votes:
    """Load the binary classification forest saved in MLlib format at ``path`` as node arrays."""
    class_counts = [F.col("impurityStats")[label] for label in (0, 1)]
    prob_cols = [
        F.coalesce(F.try_divide(n, class_counts[0] + class_counts[1]), F.lit(0.0))
        for n in class_counts
    ]
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    model_data = spark.read.parquet(files.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = model_data.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        *prob_cols,
    )
    sorted_nodes = nodes.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, ids, feature_indices, thresholds, left, right, *class_probs = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(ids == 0)
    tree_offsets = np.arange(len(ids)) - ids
    return Votes(
        roots,
        feature_indices,
        thresholds,
        tree_offsets + left,
        tree_offsets + right,
        np.column_stack(class_probs),
    )
