"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.session import default_options
from stayline.sources.scratch import (
    materialize,
    create_scratch_directory,
    scratch_scope,
)
from stayline.sources.small import measure

# Broadcast size limit. ROW_BYTES estimates a row's fixed-width fields plus its hash table entry.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 80

_STORE_OPTIONS = {
    # Upstream shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, so they survive executor loss, and read them back.

    Materialize per-key aggregates before joining them back to their rows: Spark only optimizes a
    skewed join if neither side comes directly from an aggregation.
    """
    with default_options(rows.sparkSession, _STORE_OPTIONS):
        return materialize(rows, folder=folder)


def keeps_only_its_result(
    transform: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and clean up its intermediates."""

    @wraps(transform)
    def wrapper(rows: DataFrame, *args: Any) -> DataFrame:
        folder = create_scratch_directory(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return store(transform(rows, *args), folder)

    return wrapper


def is_broadcastable(df: DataFrame, variable_bytes: Column | int = 0) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    ``variable_bytes`` is the size of a row's arrays and strings.
    """
    size = measure(df, size=F.sum(F.lit(variable_bytes) + ROW_BYTES)).size or 0
    return size <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame ``is_broadcastable``; else joins shuffle it."""
    return F.broadcast(df) if is_broadcastable(df, variable_bytes) else df


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the maximum row per id and all rows with a null id.

    Rows are compared as serialized JSON, so columns of any type are supported. If there are no
    duplicate ids, this costs one pass over the id column, and the other columns are not shuffled.
    """
    counts = rows.select(F.col(key).alias("id")).dropna().groupBy("id").count()
    duplicate_ids = store(
        counts.where(F.col("count") > 1).select(F.col("id").alias(key))
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids).select(F.col(key).alias("id"))
    keyed_rows = rows.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    duplicate_rows = keyed_rows.join(duplicate_ids, "id", "left_semi")
    deduplicated = duplicate_rows.groupBy("id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return (
        keyed_rows.join(duplicate_ids, "id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
