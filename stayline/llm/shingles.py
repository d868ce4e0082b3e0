"""Word shingling: exact shingle sets and MinHash signatures.

Texts are UTF-8 bytes. ASCII letters are lowercased, and words are split on ASCII whitespace. A text
with fewer words than the shingle width yields one shingle, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

NUM_PERMUTATIONS = 128
_SHINGLES_PER_BATCH = 2048
# Each odd multiplier defines a different permutation of the 32-bit hashes.
_PERMUTATIONS = np.array(
    [[xxh32_intdigest(b"", seed) | 1] for seed in range(NUM_PERMUTATIONS)], np.uint32
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of ``width`` words, each joined by single spaces."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def compute_minhash(text: bytes, width: int) -> tuple[int, np.ndarray]:
    """Return the distinct shingle count and the MinHash signature of the text."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(hashes)
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    signature = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
        permuted = _PERMUTATIONS * hashes32[start : start + _SHINGLES_PER_BATCH]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return len(hashes) - np.count_nonzero(hashes[1:] == hashes[:-1]), signature


class JaccardVerifier:
    """Verify candidate near-duplicates using exact Jaccard similarity.

    Each shingle set is cached as a delta (symmetric difference) from the first. Two sets differ
    exactly where their deltas do, so comparing near-duplicates is cheap regardless of text length.
    """

    def __init__(self, texts: Sequence[bytes], width: int, threshold: Fraction) -> None:
        self.texts = texts
        self.width = width
        self.threshold = threshold
        self.first = shingle_set(texts[0], width)
        self.known: dict[int, tuple[int, set[bytes]]] = {0: (len(self.first), set())}

    def are_similar(self, left: int, right: int) -> bool:
        """Return whether the texts at these indices meet the similarity threshold."""
        (left_size, left_delta), (right_size, right_delta) = self._described(
            left
        ), self._described(right)
        difference_size = (
            len(left_delta) + len(right_delta) - 2 * len(left_delta & right_delta)
        )
        intersection_size = (left_size + right_size - difference_size) // 2
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * intersection_size >= numerator * (
            intersection_size + difference_size
        )

    def _described(self, index: int) -> tuple[int, set[bytes]]:
        if index not in self.known:
            shingles = shingle_set(self.texts[index], self.width)
            # The ^ operator would retain a hash table as large as the full set.
            self.known[index] = len(shingles), (shingles - self.first) | (
                self.first - shingles
            )
        return self.known[index]
