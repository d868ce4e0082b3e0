"""Arithmetic with explicit handling of null, NaN, infinity and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last digits of a floating-point sum depend on summation order. Values compared by rules or
# rankings are rounded first, so that partitioning and row order cannot flip a comparison.
SCORE_DECIMALS = 9
THRESHOLD_DECIMALS = 6


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return finite_or_null(value).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, in the data type of ``value``."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning zero if the denominator is zero or either operand is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_to(value: Column, decimals: int) -> Column:
    """Round half to even in binary floating point, as NumPy does. Never returns negative zero."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def meets_threshold(value: Column, threshold: float | None) -> Column:
    """Check whether ``value`` is at least ``threshold``, ignoring floating-point error."""
    bound = F.lit(threshold).cast("double")
    return round_to(value, THRESHOLD_DECIMALS) >= round_to(bound, THRESHOLD_DECIMALS)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]``. Return 0.5 if the bounds are equal."""
    return F.when(high > low, (value - low) / (high - low)).otherwise(0.5)
