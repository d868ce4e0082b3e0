"""Executor-side steps of the tiled near-duplicate search: sketch, compare and verify."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stayline.llm.chosen_path import ChosenPathForest
from stayline.llm.shingles import NUM_PERMUTATIONS, JaccardVerifier, compute_minhash
from stayline.llm.tasks import Batches, Columns, rows_to_columns

SKETCH_SCHEMA = "doc_id long, digest binary, n_shingles long, tokens array<int>, sketch binary, bits long"
MATCH_SCHEMA = "doc_id long, partner long, agreement int"
PROBE_SCHEMA = "doc_id long, n_shingles long, area long, part long"
LINK_SCHEMA = "id long, other long"


def sketch(width: int, batches: Batches) -> Iterator[Columns]:
    """Compute each document's MinHash sketches (``SKETCH_SCHEMA``).

    ``tokens`` is the full signature, used for branching. ``sketch`` has the low byte of each value,
    for comparison, and ``bits`` has the low bit of the first 64 values, for averaging.
    """
    for batch in batches:
        texts = (text.as_py() or b"" for text in batch["text"])
        shingle_counts, signatures = rows_to_columns(
            compute_minhash(text, width) for text in texts
        )
        low_bytes = np.array(signatures).astype(np.uint8)
        bits = np.packbits(low_bytes[:, :64] & 1).view(np.int64)
        tokens = [row.view(np.int32) for row in signatures]
        sketches = list(map(bytes, low_bytes))
        yield batch["doc_id"], batch["digest"], shingle_counts, tokens, sketches, bits


def closest_earlier(
    forest: ChosenPathForest, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Match each document to the most similar earlier one in its tile (``MATCH_SCHEMA``).

    A document with only later matches is paired with itself. Documents with no match are omitted.
    """
    sketches = _SketchBatch(batch, forest)
    ids = batch["doc_id"].to_numpy()
    match_ids = ids.copy()
    best_scores = np.zeros(len(ids), np.int32)
    has_match = np.zeros(len(ids), bool)
    for tile in (slice(*tile_bounds) for tile_bounds in pairwise(bounds)):
        scores = np.tril(sketches.agreement(tile, tile), -1)
        if scores.any():
            best_scores[tile], match_ids[tile] = (
                scores.max(axis=1),
                ids[tile][scores.argmax(axis=1)],
            )
            has_match[tile] = scores.any(axis=0) | scores.any(axis=1)
    yield ids[has_match], np.where(best_scores > 0, match_ids, ids)[
        has_match
    ], best_scores[has_match]


def across_classes(
    forest: ChosenPathForest, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield probes for candidate pairs that span two clusters (``PROBE_SCHEMA``).

    The document from the smaller cluster probes the other document's block.
    """
    sketches = _SketchBatch(batch, forest)
    column_names = ("doc_id", "home", "peers", "area", "part")
    ids, cluster_ids, cluster_sizes, areas, parts = (
        batch[name].to_numpy() for name in column_names
    )
    _, ranks = np.unique(np.c_[cluster_sizes, cluster_ids], axis=0, return_inverse=True)
    blocks, block_indices = np.unique(np.c_[areas, parts], axis=0, return_inverse=True)
    probe_keys = []
    for left, right in _split_tile_sides(batch["side"], bounds):
        is_similar = sketches.agreement(right, left) > 0
        rows, columns = np.nonzero(
            is_similar & (cluster_ids[right, None] != cluster_ids[None, left])
        )
        pairs = np.stack([right.start + rows, left.start + columns])
        probes, targets = np.where(
            ranks[pairs[0]] < ranks[pairs[1]], pairs, pairs[::-1]
        )
        probe_keys.append(np.unique(probes * len(blocks) + block_indices[targets]))
    probes, target_blocks = np.divmod(
        np.unique(np.concatenate(probe_keys)), len(blocks)
    )
    yield ids[probes], sketches.sizes[probes], *blocks[target_blocks].T


def confirm(
    forest: ChosenPathForest, width: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Verify probe-target pairs using exact Jaccard similarity on their full shingle sets.

    Yields only the links needed to merge their clusters (``LINK_SCHEMA``).
    """
    sketches = _SketchBatch(batch, forest)
    threshold = Fraction(str(forest.threshold))
    links = []
    for targets, probes in _split_tile_sides(batch["side"], bounds):
        tile = batch[targets.start : probes.stop]
        ids = tile["doc_id"].to_pylist()
        cluster_ids = tile["home"].to_numpy().copy()
        verifier = JaccardVerifier(tile["text"].to_pylist(), width, threshold)
        for row in range(probes.start, probes.stop):
            probe, (scores,) = row - targets.start, sketches.agreement(
                slice(row, row + 1), targets
            )
            for target in np.argsort(scores)[::-1][: np.count_nonzero(scores)].tolist():
                if cluster_ids[target] != cluster_ids[probe] and verifier.are_similar(
                    probe, target
                ):
                    links.append((ids[probe], ids[target]))
                    cluster_ids[cluster_ids == cluster_ids[probe]] = cluster_ids[target]
    yield rows_to_columns(links)


def _split_tile_sides(
    sides: pa.Array, bounds: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield two slices per tile: its side 0 rows and the side 1 rows that follow them."""
    split_points = bounds[1:] - np.add.reduceat(sides.to_numpy(), bounds[:-1])
    for start, split, end in zip(bounds, split_points, bounds[1:]):
        yield slice(start, split), slice(split, end)


class _SketchBatch:
    """The MinHash sketches and shingle counts of a record batch."""

    def __init__(self, batch: pa.RecordBatch, forest: ChosenPathForest) -> None:
        buffer = b"".join(batch["sketch"].to_pylist())
        self.tokens = np.frombuffer(buffer, np.uint8).reshape(-1, NUM_PERMUTATIONS)
        self.sizes = batch["n_shingles"].to_numpy()
        self.smallest_match = np.floor(self.sizes * forest.threshold)
        self.min_agreement = forest.min_agreement

    def agreement(self, rows: slice, columns: slice) -> np.ndarray:
        """Count matching sketch values per pair; 0 if the count or set sizes rule out a link."""
        matches = self.tokens[rows, None] == self.tokens[None, columns]
        match_counts = np.einsum("ijk->ij", matches.view(np.uint8))
        is_candidate = match_counts >= self.min_agreement
        is_candidate &= self.sizes[rows, None] >= self.smallest_match[None, columns]
        is_candidate &= self.sizes[None, columns] >= self.smallest_match[rows, None]
        return match_counts * is_candidate
