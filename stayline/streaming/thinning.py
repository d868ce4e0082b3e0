"""Map-side partial deduplication, which Spark's streaming ``dropDuplicates`` lacks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch, without state or a shuffle.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one task.
    This step first reduces them to one per Arrow batch of roughly 10,000 rows.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
