"""Row selection, histograms and split finding for decision tree nodes.

A histogram holds the total sample weight and weighted target sum per feature and bin. The best
split gives the largest variance reduction; for 0/1 labels this is equivalent to the Gini criterion.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

# The split conditions on the path to a node, each as ((feature, is_left), last bin of left child).
Region = frozenset[tuple[tuple[int, bool], int]]
ROOT_REGION: Region = frozenset()

DRAW_BITS = 16


class Node(NamedTuple):
    """A decision tree node.

    The root has ``number`` 1, and the children of n have 2n and 2n + 1. ``tested`` is the index of
    the split feature, or -1 for a leaf.
    """

    tree: int
    number: int = 1
    region: Region = ROOT_REGION
    weight: float = 0.0
    total: float = 0.0
    tested: int = -1
    cut: int = -1
    gain: float = 0.0


class BinnedBlock(NamedTuple):
    """A block of customers: bin indices (one row per feature), labels, and random sampling keys."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    def finder(self) -> Callable[..., np.ndarray]:
        """Return a function that finds the row indices in any given region, caching split masks."""
        row_count = len(self.labels)
        all_rows_mask = np.packbits(np.ones(row_count, bool))

        @cache
        def get_split_mask(feature: int, is_left: bool, split_bin: int) -> np.ndarray:
            left_mask = np.packbits(self.bins[feature] <= split_bin)
            return left_mask if is_left else ~left_mask

        def get_region_mask(region: Region) -> np.ndarray:
            return reduce(
                np.bitwise_and,
                (get_split_mask(*branch, split_bin) for branch, split_bin in region),
                all_rows_mask,
            )

        def find_rows(*regions: Region) -> np.ndarray:
            mask = reduce(np.bitwise_or, map(get_region_mask, regions))
            return np.flatnonzero(np.unpackbits(mask, count=row_count).view(bool))

        return find_rows


class TreeParams(NamedTuple):
    """Tree training parameters. ``draws`` is a lookup table of equally likely row sample counts."""

    trees: int
    depth: int
    bins: int
    inputs: int
    inputs_per_node: int
    draws: np.ndarray
    seed: int

    def weights(self, tree: int, keys: np.ndarray) -> np.ndarray:
        """Return each row's sample count for this tree, independent of partitioning."""
        multiplier = np.uint64(
            random.Random(f"{self.seed}/rows/{tree}").getrandbits(64) | 1
        )
        return self.draws.take(
            (keys * multiplier >> np.uint64(64 - DRAW_BITS)).view(np.int64)
        )

    def candidates(self, node: Node) -> list[int]:
        """Sample the candidate split features for a node."""
        rng = random.Random(f"{self.seed}/inputs/{node.tree}/{node.number}")
        return rng.sample(range(self.inputs), self.inputs_per_node)

    def may_split(self, node: Node) -> bool:
        """Return whether the node's depth is less than the maximum."""
        return node.number.bit_length() <= self.depth

    def histogram(
        self, columns: Iterable[np.ndarray], weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the weight sums followed by the weighted target sums, per column and bin."""
        # Pack both values into a complex number to sum them in one pass over each column.
        packed = np.empty(len(weights), complex)
        packed.real, packed.imag = weights, weights * targets

        def sum_by_bin(column: np.ndarray) -> np.ndarray:
            sums = np.zeros(self.bins, complex)
            np.add.at(sums, column.astype(np.intp), packed)
            return sums

        bin_sums = np.array([sum_by_bin(column) for column in columns])
        return np.array([bin_sums.real, bin_sums.imag])


def split(node: Node, histogram: np.ndarray, candidates: Sequence[int]) -> list[Node]:
    """Return the node with its best split and its two children, or a leaf if there is no gain."""
    left_weights, left_totals = histogram.cumsum(axis=2, dtype=float)
    weight = float(left_weights[0, -1])
    total = float(left_totals[0, -1])
    right_weights = weight - left_weights
    mean_diffs = left_totals / np.maximum(left_weights, 1) - (
        total - left_totals
    ) / np.maximum(right_weights, 1)
    gains = left_weights * right_weights * mean_diffs**2
    candidate_index, split_bin = best = divmod(int(gains.argmax()), gains.shape[1])
    if not gains[best]:
        return [node._replace(weight=weight, total=total)]
    feature = candidates[candidate_index]
    left_weight = float(left_weights[best])
    left_total = float(left_totals[best])
    left_region, right_region = (
        frozenset({**dict(node.region), (feature, is_left): split_bin}.items())
        for is_left in (True, False)
    )
    gain = float(gains[best]) / weight**2
    return [
        Node(
            node.tree, node.number, node.region, weight, total, feature, split_bin, gain
        ),
        Node(node.tree, 2 * node.number, left_region, left_weight, left_total),
        Node(
            node.tree,
            2 * node.number + 1,
            right_region,
            weight - left_weight,
            total - left_total,
        ),
    ]
