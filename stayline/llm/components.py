"""Connected components of an edge list, computed by iterative graph contraction.

Each iteration labels every node with the lowest-hash id among itself and its neighbours. This
merges a constant fraction of the nodes regardless of graph shape, so the number of iterations is
logarithmic in the graph size. Once the contracted graph fits in one task, it is solved in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import store
from stayline.llm.tasks import Batches, Columns, map_batches, concat_columns

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node in the two columns of ``edges`` to the smallest id in its component.

    Returns ``id`` and ``component_id``. Edges are undirected and may contain duplicates.
    """
    edges = store(edges.toDF("id", "other"))
    label_history = []
    while edges.count() > LINKS_PER_TASK:
        label_history.append(store(_propagate_labels(edges, seed=len(label_history))))
        edges = store(_contract_edges(edges, label_history[-1]))
    components = store(
        map_batches(
            edges.coalesce(1),
            _find_components_in_partition,
            "id long, component_id long",
        )
    )
    if not label_history:
        return components
    for labels in reversed(label_history):
        joined = labels.join(components.withColumnRenamed("id", "name"), "name", "left")
        component_id = F.coalesce("component_id", "name").alias("component_id")
        components = store(joined.select("id", component_id))
    min_ids = store(
        components.groupBy("component_id").agg(F.min("id").alias("smallest"))
    )
    with_min_id = components.join(min_ids, "component_id")
    return store(with_min_id.select("id", F.col("smallest").alias("component_id")))


def local_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each of ``count`` in-memory nodes to the smallest node in its component."""
    parent = np.arange(count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("draw"), F.col(node).alias("name")
        )

    symmetric_edges = edges.union(edges.select("other", "id"))
    min_hash_node = F.min(F.least(hash_node("id"), hash_node("other")))
    return symmetric_edges.groupBy("id").agg(min_hash_node["name"].alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = edges.join(labels, "id").join(
        labels.toDF("other", "other_name"), "other"
    )
    low = F.least("name", "other_name")
    high = F.greatest("name", "other_name")
    return (
        labelled.where(low < high)
        .select(low.alias("id"), high.alias("other"))
        .distinct()
    )


def _find_components_in_partition(batches: Batches) -> Iterator[Columns]:
    if endpoints := concat_columns(
        [column.to_numpy() for column in batch.columns] for batch in batches
    ):
        ids, nodes = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield ids, ids[local_connected_components(len(ids), *np.split(nodes, 2))]
