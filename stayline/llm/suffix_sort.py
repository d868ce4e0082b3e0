"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders the suffixes by their first few bytes. It is slow on long common prefixes,
so groups that are still tied are sorted with blind tries, which inspect only the offsets where
suffixes differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stayline.llm.tasks import concat_ranges

SHALLOW_BYTES = 32
_KEY_BYTES = 8
_PAIRS_PER_BATCH = 1 << 13


def sort_suffixes(
    text: bytes, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of consecutive ``starts`` by the first ``depth`` bytes of each suffix.

    Returns the sorted start offsets and a mask of the suffixes that match the previous one in their
    bucket to that depth.
    """
    shallow_depth = min(SHALLOW_BYTES, depth) // _KEY_BYTES * _KEY_BYTES
    suffix_array, tie_positions, tie_sizes = _multikey_quicksort(
        text, starts, bucket_sizes, shallow_depth
    )
    is_repeat = np.zeros(len(suffix_array), bool)
    pairs = tie_positions[tie_sizes == 2]
    for offset in range(0, len(pairs), _PAIRS_PER_BATCH):
        _sort_pairs(
            text,
            depth,
            pairs[offset : offset + _PAIRS_PER_BATCH],
            suffix_array,
            is_repeat,
        )
    tied_indices = concat_ranges(tie_positions[tie_sizes > 2], tie_sizes[tie_sizes > 2])
    tied_starts, leaves, offset = suffix_array[tied_indices].tolist(), [], 0
    for size in tie_sizes[tie_sizes > 2].tolist():
        leaves += _blind_trie_sort(text, depth, tied_starts[offset : offset + size])
        offset += size
    suffix_array[tied_indices] = [start for leaf in leaves for start in leaf]
    is_repeat[tied_indices] = [
        index > 0 for leaf in leaves for index in range(len(leaf))
    ]
    return suffix_array, is_repeat


def _multikey_quicksort(
    text: bytes, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts sorted by ``depth``-byte prefix, and the positions and sizes of tied groups.

    Each group is partitioned three ways, using the eight-byte key of its middle suffix as the
    pivot. The equal partition advances to the next key. Each step is vectorized across all groups.
    """
    keys = np.ndarray(len(text), ">u8", text + bytes(_KEY_BYTES), strides=(1,)).astype(
        np.uint64
    )
    suffix_array = np.empty_like(starts)
    tie_positions = []
    tie_sizes = []
    positions = np.cumsum(sizes) - sizes
    offsets = np.zeros_like(sizes)
    while True:
        group_done = (sizes <= 1) | (offsets >= depth)
        suffix_done = np.repeat(group_done, sizes)
        suffix_array[concat_ranges(positions[group_done], sizes[group_done])] = starts[
            suffix_done
        ]
        tie_positions.append(positions[group_done & (sizes > 1)])
        tie_sizes.append(sizes[group_done & (sizes > 1)])
        starts = starts[~suffix_done]
        positions = positions[~group_done]
        sizes = sizes[~group_done]
        offsets = offsets[~group_done]
        if not len(sizes):
            return (
                suffix_array,
                np.concatenate(tie_positions),
                np.concatenate(tie_sizes),
            )
        group_starts = np.cumsum(sizes) - sizes
        suffix_keys = keys[starts + np.repeat(offsets, sizes)]
        pivots = np.repeat(suffix_keys[group_starts + sizes // 2], sizes)
        masks = suffix_keys < pivots, suffix_keys == pivots, suffix_keys > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64) for mask in masks[:2]
        )
        starts = starts[np.concatenate([np.flatnonzero(mask) for mask in masks])]
        positions = np.concatenate(
            [positions, positions + n_less, positions + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        offsets = np.concatenate([offsets, offsets + _KEY_BYTES, offsets])


def _sort_pairs(
    text: bytes,
    depth: int,
    positions: np.ndarray,
    suffix_array: np.ndarray,
    is_repeat: np.ndarray,
) -> None:
    """Sort suffix pairs in place by their first differing byte, and flag equal pairs as repeats.

    A trie of two suffixes has a single node, so all pairs are compared in one vectorized step.
    """
    windows = sliding_window_view(np.frombuffer(text, np.uint8), depth)
    left = suffix_array[positions]
    right = suffix_array[positions + 1]
    mismatch_offsets = (windows[left] != windows[right]).argmax(axis=1)
    swap = windows[left, mismatch_offsets] > windows[right, mismatch_offsets]
    suffix_array[positions], suffix_array[positions + 1] = np.where(
        swap, right, left
    ), np.where(swap, left, right)
    is_repeat[positions + 1] = (
        windows[left, mismatch_offsets] == windows[right, mismatch_offsets]
    )


def _blind_trie_sort(
    text: bytes, depth: int, starts: Sequence[int]
) -> Iterator[list[int]]:
    """Yield start offsets in suffix order, grouping equal suffixes into one list.

    An internal node holds the offset where its suffixes differ and a child per byte at that offset;
    a leaf is a list of starts. Insertion descends the trie checking only those offsets, then makes
    one full comparison with the leaf it reaches to find the actual branch point.
    """
    root = {0: [starts[0]]}
    for start in starts[1:]:
        node = root[0]
        while type(node) is tuple:
            node = node[1].get(text[start + node[0]]) or next(iter(node[1].values()))
        suffix = text[start : start + depth]
        leaf_suffix = text[node[0] : node[0] + depth]
        if suffix == leaf_suffix:
            node.append(start)
            continue
        diff_bits = int.from_bytes(suffix, "big") ^ int.from_bytes(leaf_suffix, "big")
        offset = depth - (diff_bits.bit_length() + 7) // 8
        siblings, byte, node = root, 0, root[0]
        while type(node) is tuple and node[0] < offset:
            siblings, byte = node[1], suffix[node[0]]
            node = siblings[byte]
        if type(node) is tuple and node[0] == offset:
            node[1][suffix[offset]] = [start]
        else:
            siblings[byte] = offset, {
                leaf_suffix[offset]: node,
                suffix[offset]: [start],
            }
    stack = [root[0]]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            yield node
