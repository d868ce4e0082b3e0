"""Helpers for running NumPy and Python code in Spark tasks on bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
# Output rows in columnar form: one array or list per column.
Columns = Sequence[Any]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                pairs = zip(columns, arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [pa.array(*pair) for pair in pairs], schema=arrow_schema
                )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group boundaries as row offsets.

    Unlike ``applyInArrow``, this avoids a round trip per group, which matters with millions of
    two-row groups. Keys must be integers, and the caller must ensure group sizes are bounded.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            bounds = find_run_boundaries(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = [batch.slice(bounds[-1])]
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
        for batch in pending:
            yield from func(batch, np.array([0, batch.num_rows]))

    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(partitioned_df, process_groups, schema)


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], changed, [True]]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most ``limit`` plus one item's weight."""
    if len(weights):
        offsets = np.cumsum(weights, dtype=np.int64) - weights
        yield from (
            slice(*bounds)
            for bounds in pairwise(find_run_boundaries(offsets // limit).tolist())
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def concat_columns(chunks: Iterable[Columns]) -> Columns:
    """Concatenate chunks of NumPy columns into one array per column."""
    return [np.concatenate(column) for column in zip(*chunks, strict=True)]


def rows_to_columns(rows: Iterable[Sequence[Any]]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows, strict=True))


def rows_of(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[tuple[Any, ...]]:
    """Yield a batch's rows as Python tuples, converting ``chunk_size`` rows at a time."""
    for start in range(0, batch.num_rows, chunk_size):
        columns = batch.slice(start, chunk_size).columns
        yield from zip(*(column.to_pylist() for column in columns), strict=True)
