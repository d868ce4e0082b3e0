"""Deterministic random draws derived from a seed and a row key.

``rand()`` depends on row position, so it changes with the partitioning and when a task is
retried. A hash of the key does not. ``salt`` makes multiple draws for the same key independent.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.functions.rules import first_match

_MANTISSA_BITS = 53
_LARGEST_POISSON_DRAW = (
    17  # The tail beyond this is below the resolution of a uniform draw.
)


def random_sort_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)


def uniform_draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform draw from ``[0, 1)``."""
    bits = F.shiftrightunsigned(
        random_sort_key(seed, salt, *key_cols), 64 - _MANTISSA_BITS
    )
    return bits * 2.0**-_MANTISSA_BITS


def draw_to_float(draw: Column, low: float, high: float) -> Column:
    """Map a uniform draw to a float in ``[low, high)``."""
    return draw * (high - low) + low


def draw_to_int(draw: Column, low: int, high: Column | int) -> Column:
    """Map a uniform draw to an integer from ``low`` to ``high``, inclusive."""
    return (draw * (high - low + 1)).cast("int") + low


def draw_to_choice(draw: Column, choices: Sequence[str]) -> Column:
    """Map a uniform draw to one of ``choices``."""
    return F.get(F.lit(list(choices)), draw_to_int(draw, 0, len(choices) - 1))


def draw_to_poisson(draw: Column) -> Column:
    """Map a uniform draw to a Poisson count with mean 1, using the inverse CDF."""
    pmf = (
        math.exp(-1) / math.factorial(count) for count in range(_LARGEST_POISSON_DRAW)
    )
    cdf = enumerate(itertools.accumulate(pmf))
    return first_match(
        ((draw < cum_prob, count) for count, cum_prob in cdf), _LARGEST_POISSON_DRAW
    )
