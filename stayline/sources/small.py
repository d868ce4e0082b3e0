"""Helpers for transferring small, bounded datasets between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def measure(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Compute aggregates over all rows in one pass, and return the single result row."""
    return rows.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    ).collect()[0]


def collect_at_most(rows: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if the count exceeds ``max_rows``."""
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of {', '.join(rows.columns)}"
        )
    return collected_rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
