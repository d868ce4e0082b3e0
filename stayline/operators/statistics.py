"""Population-level statistics for use in row-level expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayline.sources.small import measure

Statistics = Mapping[str, Column]

GRID_STEPS = 1_000
SKETCH_ACCURACY = 10 * GRID_STEPS
MAX_SORTED_VALUES = 100_000


def population_statistics(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> Statistics:
    """Compute numeric aggregates in one pass and return them as literal columns."""
    stats = measure(rows, **aggregates)
    return {name: F.lit(stats[name]).cast("double") for name in aggregates}


def exact_quantiles(
    rows: DataFrame, /, **quantiles: tuple[Column, float]
) -> dict[str, float | None]:
    """Compute exact quantiles of finite values at any scale, each given as ``name=(column, q)``.

    A quantile lies at position ``q * (n - 1)`` of the sorted non-null values, interpolated
    linearly; it is None if there are none. Spark's ``percentile`` would collect all distinct values
    in one task. Instead, a sketch narrows the range containing the position by about 250x per pass,
    until the remaining values are few enough to sort. No rows are shuffled, all quantiles share
    the same passes, and six billion rows take three passes.
    """
    searches = {
        name: _QuantileSearch(value.cast("double"), q)
        for name, (value, q) in quantiles.items()
    }
    while pending := {
        name: search for name, search in searches.items() if not search.done
    }:
        probe_results = measure(
            rows, **{name: search.probe() for name, search in pending.items()}
        )
        for name, search in pending.items():
            search.advance(probe_results[name])
    return {name: search.answer for name, search in searches.items()}


def exact_quantile(rows: DataFrame, value: Column, q: float) -> float | None:
    """Compute a single exact quantile. See ``exact_quantiles``."""
    return exact_quantiles(rows, only=(value, q))["only"]


@dataclass
class _QuantileSearch:
    """Search state for a quantile: ``[low, high]`` contains the two values to interpolate between.

    Values equal to either bound are only counted, so a heavily duplicated value is never collected.
    """

    value: Column
    q: float
    low: float = -math.inf
    high: float = math.inf
    few_inside: bool = False
    done: bool = False
    answer: float | None = None

    def probe(self) -> Column:
        """Build an aggregate of exact counts plus the in-range values or their percentile grid."""
        value_in_range = F.when(
            (self.value > self.low) & (self.value < self.high), self.value
        )
        if self.few_inside:
            values = F.sort_array(F.collect_list(value_in_range))
        else:
            grid_json = json.dumps(
                [step / GRID_STEPS for step in range(GRID_STEPS + 1)]
            )
            grid = F.from_json(F.lit(grid_json), "array<double>")
            values = F.percentile_approx(value_in_range, grid, SKETCH_ACCURACY)
        return F.struct(
            F.count(self.value).alias("size"),
            F.count_if(self.value <= self.low).alias("before"),
            F.count(value_in_range).alias("inside"),
            values.alias("values"),
        )

    def advance(self, stats: Row) -> None:
        """Resolve the quantile from a ``probe`` result, or use it to narrow the search range."""
        if not stats.size:
            self.done = True
            return
        position = Fraction(str(self.q)) * (stats.size - 1) - stats.before
        lower_index = math.floor(position)
        upper_index = math.ceil(position)
        if self.few_inside or not stats.inside:
            lower, upper = (
                self._at(stats["values"] or [], index)
                for index in (lower_index, upper_index)
            )
            self.done, self.answer = True, lower + (upper - lower) * float(
                position - lower_index
            )
            return
        # Pad by one grid step on each side, which is ten times the sketch's maximum rank error.
        first_step = lower_index * GRID_STEPS // stats.inside - 1
        last_step = (
            math.ceil(Fraction((upper_index + 1) * GRID_STEPS, stats.inside)) + 1
        )
        self.low, self.high = (
            self._at(stats["values"], step) for step in (first_step, last_step)
        )
        max_remaining = stats.inside * (last_step - first_step + 1) / GRID_STEPS
        self.few_inside = min(max_remaining, stats.inside) <= MAX_SORTED_VALUES
        if self.low == self.high:
            self.done, self.answer = True, self.low

    def _at(self, values: list[float], index: int) -> float:
        if index < 0:
            return self.low
        return values[index] if index < len(values) else self.high
