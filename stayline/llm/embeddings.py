"""Near-duplicate vector search using a pivot-permutation index (Tellez, Chávez and Navarro, 2011).

A vector's signature is its nearest pivots, in order, and the vector is added to the posting lists
of the first few. Two vectors in the same list are candidates if their signatures share enough
pivots, and are linked if their exact cosine similarity meets the threshold. Exact duplicates are
indexed once, with a count. Long lists are split into tiles, and each tile emits link counts and a
spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.columns import indices, hash_bucket
from stayline.llm.components import connected_components, local_connected_components
from stayline.llm.tables import keeps_only_its_result, deduplicate_by_id, store
from stayline.llm.tasks import Batches, Columns, map_batches, map_groups, concat_columns
from stayline.sources.small import measure

VECTORS_PER_SLICE = 1000
_SCORES_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Increasing ``posted`` or decreasing ``min_shared`` improves recall.

    The pivot sample size is ``pivots_per_root`` times the square root of the number of vectors,
    which balances signature cost against comparison cost. It is capped by ``max_pivot_bytes``.
    """

    described_by: int = 12
    posted: int = 4
    min_shared: int = 4
    pivots_per_root: float = 6.0
    max_pivot_bytes: int = 32 << 20


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Two vectors with the same label and
    dimension are linked if the index finds the pair and their double-precision cosine similarity
    is at least ``threshold``. ``n_links`` counts direct links, ``component_id`` is the smallest id
    in the connected component, and the vector with that id is kept.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a
    null or non-finite value. A row with a null id also has no links; it is kept, with a null
    component. Rows are deduplicated by id, keeping the greatest. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    typed = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    return _build_clusters(deduplicate_by_id(typed, "vec_id"), threshold, index)


@keeps_only_its_result
def _build_clusters(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = vectors.dropna().where(is_finite & F.exists("embedding", lambda x: x != 0))
    dedup_keys = ["label", "embedding"]
    counted = valid.groupBy(*dedup_keys).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")
    )
    deduped = store(counted)
    duplicates = store(
        valid.join(deduped.where("n > 1"), dedup_keys).select("vec_id", "id", "n")
    )

    pivots = vectors.sparkSession.sparkContext.broadcast(
        _choose_pivots(deduped, threshold, index)
    )
    tile_links = store(_search_neighbors(deduped, pivots, threshold, index))
    components = connected_components(
        tile_links.where(F.col("id") != F.col("root")).select("id", "root").distinct()
    )
    linked = store(
        tile_links.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id")
    )
    clustered = (
        vectors.join(duplicates, "vec_id", "left")
        .withColumn("id", F.coalesce("id", "vec_id"))
        .join(linked, "id", "left")
    )
    component_id = F.coalesce("component_id", "id")
    return clustered.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _choose_pivots(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit-length pivots deterministically, dropping any that are close to an earlier one.

    If many pivots fell in one near-duplicate cluster, noise would determine which are nearest.
    """
    count, width = measure(
        vectors, count=F.count("*"), width=F.max(F.size("embedding"))
    )
    if not count:
        return np.ones((1, 1))
    max_pivots = max(index.max_pivot_bytes // (8 * width), 1)
    num_pivots = min(math.ceil(index.pivots_per_root * math.sqrt(count)), max_pivots)
    candidates = vectors.where(hash_bucket(count, "id") < 2 * num_pivots + 64)
    sample = (
        candidates.orderBy(F.xxhash64("id"), "id")
        .select("embedding")
        .limit(num_pivots)
        .toArrow()
    )
    pivots = _to_unit_vectors(sample["embedding"].combine_chunks(), width)
    cos_double_angle = 2 * threshold**2 - 1
    too_close = [
        np.tril(pivots[rows] @ pivots.T > cos_double_angle, rows.start - 1).any(axis=1)
        for rows in _row_blocks(len(pivots), len(pivots))
    ]
    return pivots[~np.concatenate(too_close)]


def _search_neighbors(
    vectors: DataFrame, pivots: Broadcast, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return the link count (``links``) and component ``root`` of each linked vector per tile."""
    assign_pivots = partial(_assign_nearest_pivots, pivots, index.described_by)
    indexed = map_batches(
        vectors, assign_pivots, f"{vectors.schema.toDDL()}, nearest array<int>"
    )
    indexed = store(indexed.withColumn("width", F.size("embedding")))
    postings = indexed.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.posted))
    )
    list_keys = ["label", "width", "pivot"]
    sizes = postings.groupBy(*list_keys).agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    num_slices = F.ceil(F.col("size") / VECTORS_PER_SLICE)
    candidates = postings.join(store(sizes.where(F.col("size") > 1)), list_keys)
    replicated = candidates.withColumns(
        {"own": hash_bucket(num_slices, "id"), "met": F.explode(indices(num_slices))}
    )
    tiles = replicated.withColumns(
        {"row": F.least("own", "met"), "column": F.greatest("own", "met")}
    )
    tile_keys = ["first", "pivot", "row", "column"]
    return map_groups(
        tiles.select(*tile_keys, "own", "id", "n", "nearest", "embedding"),
        tile_keys,
        partial(_link_similar_vectors, threshold, index),
        "id long, links long, root long",
        ["own", "id"],
    )


def _row_blocks(rows: int, columns: int) -> Iterator[slice]:
    step = max(_SCORES_PER_BLOCK // columns, 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def _to_scaled_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two to avoid overflow."""
    matrix = np.zeros((len(embeddings), width))
    value_mask = np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_nearest_pivots(
    pivots: Broadcast, num_nearest: int, batches: Batches
) -> Iterator[Columns]:
    num_pivots, width = pivots.value.shape
    k = min(num_nearest, num_pivots)
    for batch in batches:
        for rows in _row_blocks(batch.num_rows, max(num_pivots, width)):
            distances = (
                -_to_unit_vectors(batch["embedding"][rows], width) @ pivots.value.T
            )
            nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            yield *batch[rows].columns, np.take_along_axis(
                nearest, order, axis=1
            ).tolist()


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, id_limit: float = math.inf
) -> np.ndarray:
    """Count the pivots with an id below ``id_limit`` that each pair of signatures shares."""
    pivots, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    inverse = inverse.reshape(-1, left.shape[1])
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = right < id_limit
    return sum(membership[column] for column in inverse[: len(left)].T)


def _link_similar_vectors(
    threshold: float, index: PivotIndex, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    names = ("id", "n", "pivot", "own", "row", "column")
    ids, copy_counts, pivot, slice_ids, row, column = (
        batch[name].to_numpy() for name in names
    )
    nearest = batch["nearest"].flatten().to_numpy().reshape(len(ids), -1)
    posted = nearest[:, : index.posted]
    min_shared = min(index.min_shared, nearest.shape[1])
    results = []
    for start, end in pairwise(bounds):
        left, right = (
            np.flatnonzero(slice_ids[start:end] == side[start])
            for side in (row, column)
        )
        candidates = (
            _count_shared_pivots(nearest[start + left], nearest[start + right])
            >= min_shared
        )
        candidates &= left[:, None] < right[None, :]
        if not candidates.any():
            continue
        # Count a pair that appears in several posting lists only once, under the lowest pivot id.
        candidates &= (
            _count_shared_pivots(
                posted[start + left], posted[start + right], pivot[start]
            )
            == 0
        )
        embeddings = batch["embedding"][start:end]
        matrix = _to_scaled_matrix(embeddings, len(embeddings[0]))
        sq_norms = np.einsum("ij,ij->i", matrix, matrix)
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        )
        rows, columns = np.nonzero(candidates & (cosines >= threshold))
        src, dst = left[rows], right[columns]
        link_counts = np.bincount(
            np.r_[src, dst], copy_counts[start + np.r_[dst, src]], end - start
        )
        linked = np.flatnonzero(link_counts)
        roots = local_connected_components(end - start, src, dst)[linked]
        results.append(
            (
                ids[start + linked],
                link_counts[linked].astype(np.int64),
                ids[start + roots],
            )
        )
    yield concat_columns(results)
