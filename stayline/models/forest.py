"""Distributed random forest training for large tables, based on PLANET (Panda et al., 2009).

Large nodes are split level by level using histograms aggregated across tasks. The rows of each
small node are then shuffled to a single task, which builds the subtree locally. A tree does no
further work on rows that have reached a leaf, and no per-row, per-tree state is cached.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD

from stayline.config import ModelRules
from stayline.models.tree_nodes import DRAW_BITS, BinnedBlock, TreeParams, Node, split

# A node is small if it exceeds neither this fraction of all rows nor this row count.
SMALL_SHARE, SMALL_ROWS = 0.005, 500_000
NODES_PER_KEY = 32
BRANCH_ROWS_PER_TASK = 4_000_000


def get_forest_growth_params(rules: ModelRules) -> TreeParams:
    """Return parameters for a Poisson bootstrap per tree and sqrt feature sampling per node."""
    num_features = len(rules.inputs)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(DRAW_BITS)]
    )
    weight_lookup = poisson_cdf.searchsorted(
        (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
    ).astype(np.uint8)
    return TreeParams(
        trees=rules.forest_trees,
        depth=rules.forest_depth,
        bins=rules.forest_bins,
        inputs=num_features,
        inputs_per_node=math.ceil(math.sqrt(num_features)),
        draws=weight_lookup,
        seed=rules.seed,
    )


def grow_forest(blocks: RDD, size: int, rules: ModelRules) -> RDD:
    """Train unpruned trees on all ``size`` rows in ``blocks`` and return their nodes."""
    growth = get_forest_growth_params(rules)
    max_small_weight = min(size * SMALL_SHARE, SMALL_ROWS)
    large_nodes = [Node(tree) for tree in range(growth.trees)]
    small_nodes = []
    finished_nodes = []
    while large_nodes:
        splits = _split_level(blocks, large_nodes, growth)
        large_nodes = []
        for parent, *children in splits:
            finished_nodes.append(parent)
            for child in children:
                pending_nodes = (
                    small_nodes if child.weight <= max_small_weight else large_nodes
                )
                (
                    pending_nodes if _is_splittable(child, growth) else finished_nodes
                ).append(child)
    finished_rdd = blocks.context.parallelize(finished_nodes, blocks.getNumPartitions())
    return finished_rdd.union(_grow_branches(blocks, small_nodes, growth))


def _is_splittable(node: Node, growth: TreeParams) -> bool:
    return 0 < node.total < node.weight and growth.may_split(node)


def _bootstrap_sample(
    block: BinnedBlock, rows: np.ndarray, tree: int, growth: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return the tree's in-bag row indices and their bootstrap weights."""
    weights = growth.weights(tree, block.keys.take(rows))
    in_bag = np.flatnonzero(weights > 0)
    return rows.take(in_bag), weights.take(in_bag)


def _split_level(
    blocks: RDD, nodes: list[Node], growth: TreeParams
) -> list[list[Node]]:
    """Split all ``nodes`` in one pass. Only splits, not histograms, are collected to the driver."""
    batches = [
        nodes[start : start + NODES_PER_KEY]
        for start in range(0, len(nodes), NODES_PER_KEY)
    ]

    def build_block_histograms(block: BinnedBlock) -> Iterator[tuple[int, np.ndarray]]:
        find_rows = block.finder()

        def build_node_histogram(node: Node) -> np.ndarray:
            rows, weights = _bootstrap_sample(
                block, find_rows(node.region), node.tree, growth
            )
            columns = (
                block.bins[feature].take(rows) for feature in growth.candidates(node)
            )
            return growth.histogram(columns, weights, block.labels.take(rows))

        return enumerate(
            np.array([build_node_histogram(node) for node in batch])
            for batch in batches
        )

    def split_batch(keyed_histograms: tuple[int, np.ndarray]) -> list[list[Node]]:
        pairs = zip(batches[keyed_histograms[0]], keyed_histograms[1])
        return [
            split(node, histogram, growth.candidates(node)) for node, histogram in pairs
        ]

    num_partitions = min(len(batches), blocks.getNumPartitions())
    return (
        blocks.flatMap(build_block_histograms)
        .reduceByKey(np.add, num_partitions)
        .flatMap(split_batch)
        .collect()
    )


def _grow_branches(blocks: RDD, nodes: list[Node], growth: TreeParams) -> RDD:
    """Build the subtree of each small node and return those nodes with all their descendants."""

    def extract_node_rows(block: BinnedBlock) -> Iterator[tuple[int, np.ndarray]]:
        find_rows = block.finder()
        for index, node in enumerate(nodes):
            rows, weights = _bootstrap_sample(
                block, find_rows(node.region), node.tree, growth
            )
            yield index, np.vstack(
                [block.bins.take(rows, 1), weights, block.labels.take(rows)]
            )

    def build_subtree(keyed_rows: tuple[int, Iterable[np.ndarray]]) -> Iterator[Node]:
        stack = [(nodes[keyed_rows[0]], np.hstack(list(keyed_rows[1])))]
        while stack:
            node, rows = stack.pop()
            candidate_features = growth.candidates(node)
            histogram = growth.histogram(rows[candidate_features], *rows[-2:])
            node, *children = split(node, histogram, candidate_features)
            yield node
            for child, compare in zip(children, (np.less_equal, np.greater)):
                if _is_splittable(child, growth):
                    stack.append(
                        (child, rows.compress(compare(rows[node.tested], node.cut), 1))
                    )
                else:
                    yield child

    min_partitions = math.ceil(
        sum(node.weight for node in nodes) / BRANCH_ROWS_PER_TASK
    )
    num_partitions = max(min_partitions, blocks.getNumPartitions())
    return (
        blocks.flatMap(extract_node_rows)
        .groupByKey(num_partitions)
        .flatMap(build_subtree)
    )
