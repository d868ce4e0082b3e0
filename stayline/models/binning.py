"""Discretize customer features into blocks of bin indices for tree training."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import ModelRules
from stayline.errors import InvalidInputError
from stayline.functions.draws import random_sort_key
from stayline.functions.numeric import finite_or_null
from stayline.models.blocks import cached_blocks
from stayline.models.tree_nodes import BinnedBlock
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.small import measure

BLOCK_ROWS = 2**18
# As in MLlib, bin edges come from a sample of bins**2 rows or this many, whichever is larger.
MIN_EDGE_SAMPLE_ROWS = 10_000

# Maps a bin count and a task count to the result of ``build_binned_blocks``.
Binner = Callable[[int, int], tuple[RDD, list[np.ndarray]]]


@contextmanager
def shared_binning(customers: DataFrame, rules: ModelRules) -> Iterator[Binner]:
    """Yield a binner that shares cached blocks across fits with the same bin and task counts."""
    cache, locks = {}, {}

    def get_binned_blocks(bins: int, num_tasks: int) -> tuple[RDD, list[np.ndarray]]:
        with locks.setdefault((bins, num_tasks), threading.Lock()):
            if (bins, num_tasks) not in cache:
                cache[bins, num_tasks] = build_binned_blocks(
                    customers, rules, bins, num_tasks
                )
            return cache[bins, num_tasks]

    with scratch_scope(customers.sparkSession):
        try:
            yield get_binned_blocks
        finally:
            for blocks_rdd, _ in cache.values():
                blocks_rdd.unpersist()


def build_binned_blocks(
    customers: DataFrame, rules: ModelRules, bins: int, num_tasks: int
) -> tuple[RDD, list[np.ndarray]]:
    """Return cached customer blocks and each feature's upper bin edges, excluding the last bin."""
    features = [finite_or_null(F.col(name).cast("double")) for name in rules.inputs]
    label = F.when(F.col(rules.label).isin(0, 1), F.col(rules.label).cast("byte"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*features, label)
    )
    feature_names = [f"input_{i}" for i in range(len(features))]
    keyed_df = customers.select(
        *features,
        label,
        random_sort_key(rules.seed, "trees", "customer_id", duplicate_rank),
    )
    training_df = materialize(keyed_df.toDF(*feature_names, "label", "key"))
    *valid_counts, num_rows = measure(
        training_df, **{name: F.count(name) for name in training_df.columns}
    )
    if invalid_columns := [
        name
        for name, n in zip([*rules.inputs, rules.label], valid_counts)
        if n < num_rows
    ]:
        raise InvalidInputError(
            f"Cannot train on missing or invalid values of {', '.join(invalid_columns)}"
        )

    sample_fraction = max(bins**2, MIN_EDGE_SAMPLE_ROWS) / num_rows
    sample = (
        training_df.where(F.col("key") * 2.0**-64 + 0.5 <= sample_fraction)
        .select(*feature_names)
        .toArrow()
    )
    bin_edges = [
        _compute_bin_edges(sample[name].to_numpy(), bins) for name in feature_names
    ]

    def build_block(table: pa.Table) -> BinnedBlock:
        bin_indices = [
            edges.searchsorted(table[name].to_numpy())
            for name, edges in zip(feature_names, bin_edges)
        ]
        labels = table["label"].to_numpy()
        keys = table["key"].to_numpy()
        downcast_indices = np.array(bin_indices, np.min_scalar_type(bins - 1))
        return BinnedBlock(
            downcast_indices, labels.view(np.uint8), keys.view(np.uint64)
        )

    return (
        cached_blocks(
            training_df.repartition(num_tasks, "key"), build_block, BLOCK_ROWS
        ),
        bin_edges,
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if they fit, else equal-frequency edges."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    edge_ranks = np.arange(1, bins)
    nearest = (counts.cumsum()[:-1] + counts[1:] / 2).searchsorted(
        edge_ranks * len(values) / bins
    )
    # When several edges land on one very frequent value, shift the duplicates to later values.
    edge_indices = np.maximum.accumulate(nearest - edge_ranks) + edge_ranks
    return midpoints[edge_indices[edge_indices < len(midpoints)]]
