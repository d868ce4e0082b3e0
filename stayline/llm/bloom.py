"""Blocked Bloom filter, stored as a bounded-size table, to prefilter rows before a shuffle join.

A hash selects one block (row) and one bit in each of its masks (Putze, Sanders and Singler, 2007).
More keys set more bits, but the table never exceeds ``BLOCKS`` rows, so it can always be broadcast.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.tables import store, unique_column_name

# 8 MB of masks. With five million keys, the false positive rate is about 1%.
BLOCKS = 1 << 18
_NUM_MASKS = 4


def apply_bloom_filter(rows: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep all ``rows`` whose ``key``, a 64-bit hash, is in ``build_df``, plus false positives.

    The rows are not shuffled and their columns are preserved. Null keys never match.
    """
    block_col = unique_column_name(rows, "block")
    masks_col = unique_column_name(rows, "masks")
    block_id = F.pmod(key, F.lit(BLOCKS))
    bits = [_bit_mask(F.col(key), mask) for mask in range(_NUM_MASKS)]
    blocks = build_df.groupBy(block_id.alias(block_col)).agg(
        F.array(*map(F.bit_or, bits)).alias(masks_col)
    )
    bit_checks = (
        F.col(masks_col)[mask].bitwiseAND(bit) != 0 for mask, bit in enumerate(bits)
    )
    join_condition = reduce(operator.and_, bit_checks, block_id == F.col(block_col))
    return rows.join(F.broadcast(store(blocks)), join_condition, "left_semi")


def _bit_mask(key: Column, mask: int) -> Column:
    """Return the key's bit in one mask. Each mask uses six high bits; low bits select the block."""
    bit_index = F.shiftrightunsigned(key, 58 - 6 * mask).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
