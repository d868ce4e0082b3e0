"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayline.session import is_local
from stayline.sources import files

CHECKPOINT_OPTION = "spark.checkpoint.dir"
# Thread-local Spark property, inherited by child threads.
_SCOPE_PROPERTY = "stayline.scratch.scope"


def get_checkpoint_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_OPTION} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayline-"))
    return sc.getCheckpointDir()


def create_scratch_directory(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        files.create_directory(spark, path := files.join(scope_dir, uuid.uuid4().hex))
        return path
    return files.create_temp_directory(spark, get_checkpoint_directory(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a job's intermediate tables on exit. Final results must be written elsewhere."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = files.create_temp_directory(spark, get_checkpoint_directory(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        files.discard(spark, scope_dir)


def materialize(
    df: DataFrame, *partition_by: str, folder: str | None = None
) -> DataFrame:
    """Write ``df`` and read it back, for results that are reused or must not be recomputed.

    Uses Parquet rather than ``checkpoint()`` so that later reads benefit from column pruning and
    the planner has accurate size statistics when choosing a join strategy. Writes to a new
    scratch directory unless an empty ``folder`` is given.
    """
    spark = df.sparkSession
    path = folder or create_scratch_directory(spark)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    ensure_checkpoint_directory(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_directory(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory if it is not already set."""
    sc = spark.sparkContext
    folder = get_checkpoint_directory(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
