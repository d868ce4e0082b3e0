"""Split texts into segments so that identical byte windows always map to the same bucket.

A window's anchor is its minimizer: the half-length substring with the smallest hash. Identical
windows have the same anchor at the same offset. Consecutive windows usually share an anchor, and
each such run of windows forms a segment, so one row represents dozens of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from stayline.llm.tasks import Batches, Columns, rows_of, find_run_boundaries

SCHEMA = "bucket long, digest binary, doc_id long, start int, windows int, lead int"
# Small enough for the working arrays to fit in the CPU cache.
PORTION_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def cut_into_segments(length: int, batches: Batches) -> Iterator[Columns]:
    """Split ``(doc_id, text)`` rows into segments. Each text must be at least one window long.

    Each segment has its anchor hash (``bucket``), a ``digest`` of its bytes, the ``start`` of its
    first window, its window count (``windows``), and the byte offset of its anchor (``lead``).
    """
    positions, chunks, buffer_size = [], [], 0
    for doc_id, text in chain.from_iterable(map(rows_of, batches)):
        for start in range(0, len(text) - length + 1, PORTION_BYTES):
            positions.append((doc_id, start))
            chunks.append(text[start : start + PORTION_BYTES + length - 1])
            if (buffer_size := buffer_size + len(chunks[-1])) >= PORTION_BYTES:
                yield _build_segments(np.array(positions), chunks, length)
                positions, chunks, buffer_size = [], [], 0
    if chunks:
        yield _build_segments(np.array(positions), chunks, length)


def _build_segments(positions: np.ndarray, chunks: list[bytes], length: int) -> Columns:
    text = b"".join(chunks)
    anchor_length = (length + 1) // 2
    hashes = _rolling_hashes(text, anchor_length)
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchors = (
        _rolling_minima(packed_keys, length - anchor_length + 1) & _POSITION_MASK
    ).view(np.int64)
    chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
    anchors[(chunk_ends[:-1, None] - np.arange(1, length)).ravel()] = -1
    bounds = find_run_boundaries(anchors)
    is_valid = anchors[bounds[:-1]] >= 0
    offsets = bounds[:-1][is_valid]
    window_counts = np.diff(bounds)[is_valid]
    spans = zip(offsets.tolist(), (offsets + window_counts + length - 1).tolist())
    digests = pa.array(
        [xxh3_128_digest(text[start:end]) for start, end in spans], pa.binary()
    )
    chunk_indices = np.searchsorted(chunk_ends, offsets, side="right")
    starts = offsets - np.r_[0, chunk_ends][chunk_indices] + positions[chunk_indices, 1]
    buckets = hashes[anchors[offsets]].view(np.int64)
    return (
        buckets,
        digests,
        positions[chunk_indices, 0],
        starts,
        window_counts,
        anchors[offsets] - offsets,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to ``width``, at most doubling it each time."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _rolling_hashes(text: bytes, width: int) -> np.ndarray:
    hashes = np.frombuffer(text, np.uint8) * _HASH_MULTIPLIER
    factor = int(_HASH_MULTIPLIER)
    for step in _doubling_steps(width):
        combined = hashes[:-step] * np.uint64(factor)
        combined += hashes[step:]
        hashes = combined
        factor = factor * factor % (1 << 64)
    return hashes


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
