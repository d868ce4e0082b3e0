"""File-based storage for named output tables."""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayline.errors import InvalidInputError, MissingTableError
from stayline.session import run_concurrently
from stayline.sources import csv_files, files

REVISIONS_DIR = "_revisions"
_RECEIPT, _SWITCH = "_receipt.json", "switch.json"
_switch_lock = threading.Lock()


@dataclass(frozen=True)
class TableStore:
    """A directory of tables, each stored as a standard Spark output named ``<table>.<format>``.

    A table is committed only once its receipt exists: a commit marker, written last, that holds the
    schema and the writer's metadata (``notes``). Partial output has no marker and is never read.

    Overwrites are staged and then swapped in by renaming, so a failed write leaves the existing
    tables intact. An interrupted swap is completed on the next access. Replaced data stays in a
    timestamped directory under ``_revisions`` until its owner deletes it. A store only overwrites
    tables written by a ``TableStore``, and supports one job at a time.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return files.join(self.folder, self._entry(name))

    def notes(self, name: str) -> dict[str, Any] | None:
        """Return the metadata written with the table, or None if it is missing or uncommitted."""
        marker = self._receipt(name)
        return None if marker is None else marker["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        return self.read_all(name)[0]

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables. Raises a single error listing any that are missing or uncommitted."""
        markers = {name: self._receipt(name) for name in names}
        missing = [name for name, marker in markers.items() if marker is None]
        if missing:
            raise MissingTableError(
                f"Absent or unfinished in {self.folder}: {', '.join(missing)}"
            )
        return [
            self._load(name, StructType.fromJson(markers[name]["schema"]))
            for name in names
        ]

    def write(
        self,
        name: str,
        rows: DataFrame,
        only_partitions_of: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite a table and return it as stored. Sort order is preserved across its files.

        With ``only_partitions_of``, the table is partitioned by that column and only partitions
        present in ``rows`` are replaced (dynamic partition overwrite).
        """
        return self._replace({name: rows}, notes, only_partitions_of)[name]

    def write_all(
        self, tables: Mapping[str, DataFrame], **notes: Any
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, replacing all of them or, on failure, none."""
        return self._replace(tables, notes, None)

    def _entry(self, name: str) -> str:
        return f"{name}.{self.file_format}"

    def _claim_path(self, name: str) -> str:
        """Return the path of the table's ownership marker, which records any pending revision."""
        return files.join(self.folder, "_claims", f"{self._entry(name)}.claim")

    def _receipt(self, name: str) -> dict[str, Any] | None:
        if revision := files.read_json(self.spark, self._claim_path(name)):
            self._switch(revision)
        return files.read_json(self.spark, files.join(self.path(name), _RECEIPT))

    def _claim(self, *names: str, revision: str | None = None) -> None:
        for name in names:
            files.write_json(self.spark, self._claim_path(name), revision)

    def _replace(
        self,
        tables: Mapping[str, DataFrame],
        notes: dict[str, Any],
        partition_by: str | None,
    ) -> dict[str, DataFrame]:
        def save_tables(folder: str) -> None:
            def save_table(name: str) -> None:
                self._save(
                    files.join(folder, self._entry(name)),
                    tables[name],
                    notes,
                    partition_by,
                )

            run_concurrently(self.spark, save_table, tables)

        committed = [name for name in tables if self._receipt(name)]
        existing = [
            name for name in tables if files.exists(self.spark, self.path(name))
        ]
        for name in existing:
            if not files.exists(self.spark, self._claim_path(name)):
                raise InvalidInputError(
                    f"Not replacing {self.path(name)}: another tool wrote it"
                )
        if existing:
            revision = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
            self._claim(*tables, revision=revision)
            save_tables(files.join(self.folder, REVISIONS_DIR, revision, "new"))
            self._commit(
                revision, list(tables), by_partition=bool(partition_by and committed)
            )
        else:
            self._claim(*tables)
            save_tables(self.folder)
        return {name: self._load(name, df.schema) for name, df in tables.items()}

    def _save(
        self,
        path: str,
        rows: DataFrame,
        notes: dict[str, Any],
        partition_by: str | None,
    ) -> None:
        options = csv_files.WRITE_OPTIONS if self.file_format == "csv" else {}
        rows.write.save(path, self.file_format, partitionBy=partition_by, **options)
        marker = {"schema": rows.schema.jsonValue(), "notes": notes}
        files.write_json(self.spark, files.join(path, _RECEIPT), marker)

    def _commit(self, revision: str, names: list[str], by_partition: bool) -> None:
        """Write the manifest of paths to swap, then apply it. The write is the commit point."""
        folder = files.join(self.folder, REVISIONS_DIR, revision)
        entries = [self._entry(name) for name in names]
        if by_partition:
            partitions = files.list_directory(
                self.spark, files.join(folder, "new", *entries)
            )
            entries = [files.join(*entries, partition) for partition in partitions]
        files.write_json(self.spark, files.join(folder, _SWITCH), [names, entries])
        self._switch(revision)

    def _switch(self, revision: str) -> None:
        """Complete a revision's pending swaps, if its manifest was written."""
        spark = self.spark
        folder = files.join(self.folder, REVISIONS_DIR, revision)
        with _switch_lock:
            names, entries = files.read_json(spark, files.join(folder, _SWITCH)) or (
                [],
                [],
            )
            for entry in entries:
                staged, target = files.join(folder, "new", entry), files.join(
                    self.folder, entry
                )
                if files.exists(spark, staged):
                    if files.exists(spark, target):
                        files.move(spark, target, files.join(folder, "old", entry))
                    files.move(spark, staged, target)
            self._claim(*names)

    def _load(self, name: str, schema: StructType) -> DataFrame:
        options = csv_files.READ_OPTIONS if self.file_format == "csv" else {}
        df = self.spark.read.load(self.path(name), self.file_format, schema, **options)
        # Spark moves partition columns to the end, so restore the original column order.
        return df if df.columns == schema.names else df.select(*schema.names)
