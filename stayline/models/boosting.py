"""Gradient-boosted trees for large tables, matching MLlib's loss, step sizes and leaf values.

Trees are trained sequentially, so runtime depends on the number of passes over the data. Since
consecutive trees tend to be similar, each pass also speculatively aggregates histograms for the
nodes predicted by recent trees' histograms. A correct prediction saves a pass and an incorrect one
is discarded: every final split uses that tree's own histograms over all its rows.
"""

from __future__ import annotations

from collections import ChainMap, deque
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from stayline.config import ModelRules
from stayline.models.tree_nodes import (
    DRAW_BITS,
    ROOT_REGION,
    BinnedBlock,
    TreeParams,
    Node,
    Region,
    split,
)

REMEMBERED_TREES = 25
TREES_PER_CACHE, TREES_PER_CHECKPOINT = 5, 50
# Above this many partitions, use treeReduce to merge partial sums on the executors first.
MAX_DIRECT_SUMS = 32
# Targets are rounded to multiples of this unit so their sums are independent of row order.
_FIXED_POINT_UNIT = 2.0**-24

Histograms = dict[Region, np.ndarray]
# Margin updates from one or more trees, as (leaf region, increment) pairs.
Steps = Sequence[tuple[Region, float]]
Scored = tuple[BinnedBlock, np.ndarray]


def boost(blocks_rdd: RDD, rules: ModelRules) -> tuple[RDD, list[float]]:
    """Train gradient-boosted trees and return their nodes and per-tree weights."""
    num_features = len(rules.inputs)
    growth = TreeParams(
        trees=rules.boosting_trees,
        depth=rules.boosting_depth,
        bins=rules.boosting_bins,
        inputs=num_features,
        inputs_per_node=max(1, int(rules.boosting_sample * num_features)),
        draws=np.arange(2**DRAW_BITS) < rules.boosting_sample * 2**DRAW_BITS,
        seed=rules.seed,
    )
    tree_weights = [1.0] + [rules.boosting_rate] * (growth.trees - 1)
    scored_rdd = blocks_rdd.map(lambda block: (block, np.zeros(len(block.labels))))
    nodes = []
    steps = []
    recent_histograms = deque(maxlen=REMEMBERED_TREES)
    try:
        for tree, tree_weight in enumerate(tree_weights):
            previous_rdd = scored_rdd
            if tree and tree % TREES_PER_CACHE == 0:
                scored_rdd, steps = scored_rdd.map(partial(_advanced, steps=steps)), []
                scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
                if tree % TREES_PER_CHECKPOINT == 0:
                    scored_rdd.checkpoint()
            tree_nodes, histograms = _grow_tree(
                scored_rdd, steps, tree, growth, recent_histograms
            )
            if previous_rdd is not scored_rdd:
                previous_rdd.unpersist()
            recent_histograms.appendleft(histograms)
            nodes += tree_nodes
            leaves = (node for node in tree_nodes if node.tested < 0 and node.weight)
            steps = steps + [
                (leaf.region, tree_weight * leaf.total / leaf.weight) for leaf in leaves
            ]
    finally:
        scored_rdd.unpersist()
    return blocks_rdd.context.parallelize(nodes, 1), tree_weights


def _advanced(scored_block: Scored, steps: Steps) -> Scored:
    block = scored_block[0]
    margins = scored_block[1].copy()
    find_rows = block.finder()
    for region, increment in steps:
        margins[find_rows(region)] += increment
    return block, margins


def _grow_tree(
    scored_rdd: RDD,
    steps: Steps,
    tree: int,
    growth: TreeParams,
    recent_histograms: Iterable[Histograms],
) -> tuple[list[Node], Histograms]:
    """Grow one tree and return its nodes and histograms.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger is derived
    from the parent.
    """
    histograms: Histograms = {}
    while True:
        nodes, splits = _build_partial_tree(
            ChainMap(histograms, *recent_histograms), tree, growth
        )
        pending_splits = [
            triple
            for triple in splits
            if not all(region in histograms for region in triple)
        ]
        if histograms and not pending_splits:
            return nodes, histograms
        if regions := list(
            {ROOT_REGION, *(smaller for _, smaller, _ in pending_splits)}
            - set(histograms)
        ):
            histograms.update(
                zip(regions, _sum_histograms(scored_rdd, steps, tree, growth, regions))
            )
        for parent, smaller, larger in pending_splits:
            histograms[larger] = histograms[parent] - histograms[smaller]


def _build_partial_tree(
    histograms: Mapping[Region, np.ndarray], tree: int, growth: TreeParams
) -> tuple[list[Node], list[tuple[Region, Region, Region]]]:
    """Build as much of the tree as ``histograms`` allows.

    Return the nodes and the required regions as (parent, smaller child, larger child) triples.
    """
    nodes, splits, stack = [], [], [Node(tree)]
    while stack:
        node = stack.pop()
        if node.region not in histograms:
            continue
        candidates = growth.candidates(node)
        histogram = histograms[node.region][:, candidates]
        if not growth.may_split(node):
            histogram = histogram.sum(axis=2, keepdims=True)
        node, *children = split(node, histogram, candidates)
        nodes.append(node)
        if children and growth.may_split(children[0]):
            smaller, larger = sorted(children, key=lambda child: child.weight)
            splits.append((node.region, smaller.region, larger.region))
            stack += children
        else:
            nodes += children
    return nodes, splits


def _sum_histograms(
    scored_rdd: RDD, steps: Steps, tree: int, growth: TreeParams, regions: list[Region]
) -> np.ndarray:
    histograms_rdd = scored_rdd.map(
        partial(
            _compute_histograms, steps=steps, tree=tree, growth=growth, regions=regions
        )
    )
    reduce_on_driver = scored_rdd.getNumPartitions() <= MAX_DIRECT_SUMS
    return (
        histograms_rdd.reduce(np.add)
        if reduce_on_driver
        else histograms_rdd.treeReduce(np.add)
    )


def _compute_histograms(
    scored_block: Scored,
    steps: Steps,
    tree: int,
    growth: TreeParams,
    regions: list[Region],
) -> np.ndarray:
    """Compute one block's histogram for each region.

    The first tree fits the labels encoded as -1 and 1; later trees fit the negative gradient of
    the log loss. Margins, targets and sample weights are computed once per row, and only for rows
    in the requested regions.
    """
    block, margins = scored_block
    if ROOT_REGION not in regions:
        selected_rows = block.finder()(*regions)
        block, margins = BinnedBlock(
            *(array.take(selected_rows, -1) for array in block)
        ), margins.take(selected_rows)
    block, margins = _advanced((block, margins), steps)
    targets = signs = 2.0 * block.labels - 1
    if tree:
        targets = (
            np.rint(4 / _FIXED_POINT_UNIT * signs / (1 + np.exp(2 * signs * margins)))
            * _FIXED_POINT_UNIT
        )
    weights = growth.weights(tree, block.keys)
    find_rows = block.finder()

    def compute_region_histogram(region: Region) -> np.ndarray:
        if region == ROOT_REGION:
            return growth.histogram(block.bins, weights, targets)
        row_indices = find_rows(region)
        columns = (bins.take(row_indices) for bins in block.bins)
        return growth.histogram(
            columns, weights.take(row_indices), targets.take(row_indices)
        )

    return np.array([compute_region_histogram(region) for region in regions])
