"""Shared source, sink and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayline.session import default_options, is_local
from stayline.sources import files
from stayline.sources.inputs import resolve_table_path
from stayline.sources.live import LiveTable, LiveTotals
from stayline.sources.schemas import TableSpec, require_columns

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def caching(handler: BatchHandler) -> BatchHandler:
    """Cache each micro-batch while ``handler`` runs, so multiple actions do not recompute it."""

    def wrapper(df: DataFrame, batch_id: int) -> None:
        try:
            handler(df.persist(), batch_id)
        finally:
            df.unpersist()

    return wrapper


@dataclass(frozen=True)
class Streams:
    """The Spark session, input and output locations, and trigger settings of a streaming job.

    With an ``interval`` such as "10 minutes" the job keeps running; otherwise it processes the
    available files and stops. Either way, a batch reads at most ``files_per_batch`` files per feed.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table as a stream using its declared schema."""
        path = resolve_table_path(self.spark, self.input_folder, spec)
        self._check_columns(path, spec)
        if files.is_file(self.spark, path):
            # The streaming file source rejects a single-file path but accepts a glob matching it.
            path = path.removesuffix(".parquet") + ".{parquet}"
        reader = self.spark.readStream.schema(spec.ddl)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def live_table(self, name: str) -> LiveTable:
        """Return an output table whose contents are replaced by each batch."""
        return LiveTable(self.spark, self.output_folder, name)

    def live_totals(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> LiveTotals:
        """Return an output table of per-customer totals, updated incrementally by each batch."""
        return LiveTotals(self.spark, self.output_folder, name, merge)

    def appended_path(self, name: str) -> str:
        """Return the path of an append-only output table."""
        return files.join(self.output_folder, f"{name}.parquet")

    def appended_table(self, name: str) -> DataFrame:
        """Read an append-only output table."""
        return self.spark.read.parquet(self.appended_path(name))

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Start appending a stream to a table with exactly-once semantics."""
        return self._start(
            name, df.writeStream.format("parquet"), self.appended_path(name)
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start passing micro-batches to ``handler``. A batch may be replayed after a restart."""
        return self._start(name, df.writeStream.foreachBatch(handler))

    def _check_columns(self, path: str, spec: TableSpec) -> None:
        """Validate required columns up front, since missing ones would silently be read as null."""
        try:
            require_columns(self.spark.read.parquet(path), spec.required, spec.name)
        except AnalysisException as error:
            has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not has_no_files_yet:
                raise

    def _start(
        self, name: str, writer: DataStreamWriter, path: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = files.join(self.output_folder, "_checkpoints", name)
        options = dict(STATE_STORE_OPTIONS)
        if is_local(self.spark):
            # Each partition has its own state stores, so the default of 200 is too many locally.
            options["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with default_options(self.spark, options):
            return writer.trigger(**trigger).start(
                path, checkpointLocation=checkpoint_dir
            )
