"""Per-language byte statistics and code lengths for prediction by partial matching (PPM).

An n-gram is a byte plus its preceding context, packed into a big-endian integer. A key is an n-gram
prefixed with a 1, so that n-grams of different lengths never collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

BYTE_VALUES = 256
# Pads the context at the start of a text. This byte never occurs in UTF-8.
PADDING_BYTE = b"\xff"

Grams = TypeVar("Grams", np.ndarray, Column)


def suffix_keys(ngrams: Grams, length: int) -> Grams:
    """Return the key for the last ``length`` bytes of each n-gram."""
    return ngrams % BYTE_VALUES**length + BYTE_VALUES**length


def extract_ngrams(chunks: Sequence[bytes], order: int) -> np.ndarray:
    """Return one n-gram per byte. The first ``order`` bytes of each chunk are context only."""
    data = np.frombuffer(b"".join(chunks), np.uint8)
    count = len(data) - order
    ngrams = data[:count].astype(np.int64)
    for offset in range(1, order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + count]
    chunk_ends = np.cumsum([len(chunk) for chunk in chunks])[:-1]
    return np.delete(ngrams, (chunk_ends[:, None] - np.arange(1, order + 1)).ravel())


@dataclass(frozen=True)
class ContextTree:
    """Immutable next-byte counts for each context. A node's parent context is one byte shorter.

    The escape weight is the number of distinct bytes seen in the context (PPM method C). After an
    escape, the bytes that the longer context would have predicted are excluded, so the
    probabilities of the 256 byte values sum to exactly 1 in any context.
    """

    order: int
    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded_in_parent: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, keys: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build the tree from n-gram counts. ``keys`` must include every suffix of each n-gram."""
        sort_idx = np.argsort(keys)
        keys, counts = keys[sort_idx], counts[sort_idx]
        parent_counts = np.zeros_like(counts)
        for length in range(1, order + 1):
            at_depth = keys // BYTE_VALUES ** (length + 1) == 1
            parent_counts[at_depth] = counts[
                np.searchsorted(keys, suffix_keys(keys[at_depth], length))
            ]
        contexts, starts, escapes = np.unique(
            keys >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts)
        excluded = np.add.reduceat(parent_counts, starts)
        return cls(order, keys, counts, contexts, totals, escapes, excluded)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            keys = suffix_keys(ngrams[pending], length)
            node, has_context = search_sorted(self.contexts, keys >> 8)
            entry, predicted = search_sorted(self.keys, keys)
            weight = np.where(predicted, self.counts[entry], self.escapes[node])[
                has_context
            ]
            matched = pending[has_context]
            node = node[has_context]
            total_weight = self.totals[node] - excluded[matched] + self.escapes[node]
            bits[matched] += np.log2(total_weight / weight)
            excluded[matched] = self.excluded_in_parent[node]
            pending = pending[~predicted]
        bits[pending] += np.log2(max(BYTE_VALUES - self.escapes[0], 1))
        return bits


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index and a found flag per target. ``sorted_values`` cannot be empty."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets
