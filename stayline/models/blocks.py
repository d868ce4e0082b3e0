"""Cache training rows as NumPy blocks for iterative algorithms over large tables."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sized
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stayline.sources.shipping import ship_library

MAX_ROWS_PER_TASK = 1_000_000

Batch = TypeVar("Batch", bound=Sized)


def task_count(spark: SparkSession, num_rows: int, target_rows_per_task: int) -> int:
    """Return the number of tasks to use, aiming for ``target_rows_per_task`` rows each.

    The count is capped at the fewest full waves (one task per core) that keep tasks within
    ``MAX_ROWS_PER_TASK``.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(num_rows / MAX_ROWS_PER_TASK / num_cores)
    return max(
        1, min(math.ceil(num_rows / target_rows_per_task), num_waves * num_cores)
    )


def group_batches(batches: Iterable[Batch], rows: int) -> Iterator[list[Batch]]:
    """Group non-empty batches into lists of at least ``rows`` rows. The last may be smaller."""
    buffer: list[Batch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def cached_blocks(
    rows: DataFrame, pack: Callable[[pa.Table], Any], block_rows: int
) -> RDD:
    """Apply ``pack`` to chunks of about ``block_rows`` rows and return a persisted RDD of blocks.

    The caller must unpersist it. Unlike a DataFrame, an RDD avoids query planning for each of the
    many short jobs that follow.
    """
    ship_library(rows.sparkSession)

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pickle.dumps(pack(pa.Table.from_batches(batches)))
        return pa.record_batch([pa.array([block])], ["block"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(serialize_block, group_batches(batches, block_rows))

    blocks_rdd = rows.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    return blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
