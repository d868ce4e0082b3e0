"""Bin packing of chunks into sequences, computed from a histogram of chunk lengths.

The input has one count per length up to the capacity, and identical sequences are planned
together, so neither the run time nor the plan size grows in proportion to the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

# Maximum number of chunks combined to fill a sequence's remaining capacity exactly.
MAX_COMBINATION_SIZE = 3


class SequenceLayout(NamedTuple):
    """A layout shared by ``times`` sequences; ``pieces`` maps chunk length to count per sequence."""

    pieces: Counter[int]
    times: int


class ChunkPool:
    """Unassigned chunks, indexed by the sums of one, two and three of their lengths."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        is_available = (self.counts > 0).astype(np.int64)
        # ways[k][total] is the number of ordered k-tuples of available lengths that sum to total.
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_COMBINATION_SIZE):
            self.ways.append(np.convolve(self.ways[-1], is_available)[: capacity + 1])

    def longest(self, max_length: int, selected: Counter[int]) -> int:
        """Return the largest length up to ``max_length`` still available after ``selected``, or 0."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def completed(self, selected: Counter[int], free_space: int) -> Counter[int] | None:
        """Return ``selected`` plus the fewest available chunks that sum to ``free_space``, or None."""
        for size in range(MAX_COMBINATION_SIZE + 1):
            for lengths in self._combinations(free_space, size, 1):
                if self.copies_of(chunks := selected + Counter(lengths)):
                    return chunks
        return None

    def copies_of(self, chunks: Counter[int]) -> int:
        """Return how many copies of ``chunks`` the pool can supply."""
        return int(
            min(self.counts[length] // count for length, count in chunks.items())
        )

    def remove(self, chunks: Counter[int], num_copies: int) -> None:
        """Remove ``num_copies`` of ``chunks`` and drop exhausted lengths from the sum index."""
        for length, count in chunks.items():
            self.counts[length] -= count * num_copies
            if not self.counts[length]:
                self._unindex(length)

    def _combinations(
        self, total: int, size: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield sorted lengths that sum to ``total``, even splits first to conserve short chunks."""
        if not self.ways[size][total]:
            return
        if size <= 1:
            yield (total,) * size
            return
        first_lengths = np.arange(total // size, min_length - 1, -1)
        is_feasible = (self.counts[first_lengths] > 0) & (
            self.ways[size - 1][total - first_lengths] > 0
        )
        for first in first_lengths[is_feasible].tolist():
            for rest in self._combinations(total - first, size - 1, first):
                yield first, *rest

    def _unindex(self, length: int) -> None:
        """Subtract the tuples that use ``length`` one, two or three times from the sum index."""
        for size in range(1, MAX_COMBINATION_SIZE + 1):
            for multiplicity in range(1, size + 1):
                affected = self.ways[size][multiplicity * length :]
                affected -= (
                    comb(size, multiplicity)
                    * self.ways[size - multiplicity][: len(affected)]
                )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Return layouts that hold every chunk exactly once, given the chunk count for each length.

    Each sequence starts with the longest available chunk, and the sum index is searched for an exact
    fit. Until one is found, the longest chunk that fits is added greedily. Chunks that cannot start
    an exactly full sequence are packed last, using best-fit decreasing.
    """
    pool = ChunkPool(length_counts, capacity)
    layouts = []
    residuals = {}
    while first_length := pool.longest(capacity, Counter()):
        if chunks := _find_exact_fit(pool, first_length, capacity):
            layouts.append(SequenceLayout(chunks, pool.copies_of(chunks)))
            pool.remove(*layouts[-1])
        else:
            residuals[first_length] = int(pool.counts[first_length])
            pool.remove(Counter([first_length]), residuals[first_length])
    return layouts + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each chunk, longest first, to the sequence with the least free space that fits it."""
    bins: list[tuple[int, SequenceLayout]] = []

    def get_free_space(entry: tuple[int, SequenceLayout]) -> int:
        return entry[0]

    for length, num_remaining in sorted(length_counts.items(), reverse=True):
        while num_remaining:
            index = bisect_left(bins, length, key=get_free_space)
            empty_bin = capacity, SequenceLayout(Counter(), num_remaining)
            free_space, (chunks, num_sequences) = (
                bins.pop(index) if index < len(bins) else empty_bin
            )
            per_sequence = min(free_space // length, num_remaining)
            num_updated = min(num_sequences, num_remaining // per_sequence)
            updated_layout = SequenceLayout(
                chunks + Counter({length: per_sequence}), num_updated
            )
            insort(
                bins,
                (free_space - per_sequence * length, updated_layout),
                key=get_free_space,
            )
            if chunks and num_sequences > num_updated:
                insort(
                    bins,
                    (free_space, SequenceLayout(chunks, num_sequences - num_updated)),
                    key=get_free_space,
                )
            num_remaining -= per_sequence * num_updated
    return [layout for _, layout in bins]


def _find_exact_fit(
    pool: ChunkPool, first_length: int, capacity: int
) -> Counter[int] | None:
    selected = Counter([first_length])
    free_space = capacity - first_length
    while not (chunks := pool.completed(selected, free_space)) and (
        length := pool.longest(free_space, selected)
    ):
        # No combination can fill more space than MAX_COMBINATION_SIZE copies of the longest chunk.
        num_needed = max(free_space // length - MAX_COMBINATION_SIZE, 1)
        num_added = min(num_needed, int(pool.counts[length]) - selected[length])
        selected[length] += num_added
        free_space -= num_added * length
    return chunks
