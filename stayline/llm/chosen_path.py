"""Chosen-path trees over MinHash sketches (Christiani, Pagh and Sivertsen, 2018).

Each node samples on average ``1 / threshold`` sketch positions and routes its documents to one
child per token at those positions. Two documents at the threshold therefore share one child on
average, while less similar ones quickly diverge. Splitting stops when a node is small, or so
homogeneous that splitting would add more comparisons than it saves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.columns import hash_bucket
from stayline.llm.shingles import NUM_PERMUTATIONS
from stayline.llm.tables import store

LEVELS_PER_PASS = 3
_DRAW_STEPS = 1 << 20
_SAMPLED_BITS = 32
# A node becomes a leaf once its average similarity reaches this fraction of the threshold.
_UNIFORM_FROM = 0.9


@dataclass(frozen=True)
class ChosenPathForest:
    """Search parameters for finding pairs with Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair in the worst case: exactly at the threshold, and
    in nodes that stay large for all ``passes``. Nearly all pairs reach a small node early and have
    a much lower false negative rate.
    """

    threshold: float = 0.75
    recall: float = 0.995
    leaf_size: int = 200
    passes: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses 0.1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 1000)
        )

    @property
    def trees(self) -> int:
        """Minimum number of independent trees needed to reach the target recall."""
        base_fanout, p_extra = divmod(1 / self.threshold, 1)
        p_match = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        p_collision = np.ones(NUM_PERMUTATIONS + 1)
        for _ in range(self.passes * LEVELS_PER_PASS):
            p_split = 1 - p_match * p_collision
            p_collision = 1 - p_split**base_fanout * (1 - p_extra + p_extra * p_split)
        p_collision[: self.min_agreement] = 0
        p_miss, num_trees = self._agreement_odds(), 0
        while p_miss.sum() > 1 - self.recall:
            p_miss = p_miss * (1 - p_collision)
            num_trees = num_trees + 1
        return num_trees

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        counts = range(NUM_PERMUTATIONS + 1)
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n) * p**n * q ** (NUM_PERMUTATIONS - n)
                for n in counts
            ]
        )


def leaves(sketches: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Assign documents to leaves by their ``tokens`` and ``bits``, dropping singleton leaves.

    Returns ``node``, ``doc_id``, the node's ``size`` and its ``first`` document. Only node and
    document ids are shuffled. Homogeneous leaves can be any size, so callers split them into tiles.
    """
    roots = F.explode(F.sequence(F.lit(1), F.lit(forest.trees).cast("long")))
    frontier = _expand_nodes(
        sketches.select("doc_id", "tokens", roots.alias("node")), forest.threshold
    )
    is_large = F.col("size") > forest.leaf_size
    leaf_dfs = []
    for _ in range(forest.passes - 1):
        large = frontier.where(is_large)
        diverse = store(
            _find_diverse_nodes(large.join(sketches, "doc_id"), forest.threshold)
        )
        if diverse.isEmpty():
            break
        leaf_dfs += [
            frontier.where(~is_large),
            store(large.join(diverse, "node", "left_anti")),
        ]
        frontier = _expand_nodes(
            _join_sketches(large.join(diverse, "node"), sketches), forest.threshold
        )
    return reduce(DataFrame.union, leaf_dfs, frontier)


def _find_diverse_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes whose average pairwise similarity is well below the threshold.

    With a token's bit encoded as -1 or 1, its squared mean estimates the probability that two
    documents match on that token.
    """
    means = (
        2 * F.avg(F.getbit("bits", F.lit(pos))) - 1 for pos in range(_SAMPLED_BITS)
    )
    similarity = sum(F.pow(mean, 2) for mean in means) / _SAMPLED_BITS
    nodes = members.groupBy("node").agg(
        (similarity < _UNIFORM_FROM * threshold).alias("is_varied")
    )
    return nodes.where("is_varied").select("node")


def _expand_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Expand nodes by one pass and keep the descendants with at least two documents."""
    base_fanout, p_extra = divmod(1 / threshold, 1)
    extra_branch = (hash_bucket(_DRAW_STEPS, "node") < p_extra * _DRAW_STEPS).cast(
        "int"
    )
    branch = F.explode(F.sequence(F.lit(1), int(base_fanout) + extra_branch))
    child = F.xxhash64(
        "node",
        "branch",
        F.col("tokens")[hash_bucket(NUM_PERMUTATIONS, "node", "branch")],
    )
    for _ in range(LEVELS_PER_PASS):
        members = (
            members.withColumn("branch", branch)
            .withColumn("node", child)
            .drop("branch")
        )
    sizes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    multi_doc_nodes = store(sizes.where(F.col("size") > 1))
    return store(members.drop("tokens").join(multi_doc_nodes, "node"))


def _join_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join each document to its sketch, shuffling the sketch once rather than once per node."""
    nodes_by_doc = members.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    joined = store(sketches.select("doc_id", "tokens").join(nodes_by_doc, "doc_id"))
    return joined.select("doc_id", "tokens", F.explode("nodes").alias("node"))
