"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stayline.sources.store import TableStore

# Floating-point error near a midpoint can make a value round either way at 9 decimals.
ABSOLUTE_TOLERANCE = 2.5e-9
RELATIVE_TOLERANCE = 1e-9


def day(text: str) -> dt.date:
    """Parse a yyyy-MM-dd string into a date."""
    return dt.date.fromisoformat(text)


def run_sql(folder: str | Path, sql: str, arrival_filter: str = "true") -> pa.Table:
    """Run ``sql`` in DuckDB on the folder's tables, applying ``arrival_filter`` to the feeds."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            relation = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            is_feed = "received_at" in relation.columns
            (relation.filter(arrival_filter) if is_feed else relation).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def run_previous_run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` as of the 2026-02-01 run, using only feed rows received before that date."""
    arrival_filter = "received_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'"
    return run_sql(folder, sql.replace("2026-03-01", "2026-02-01"), arrival_filter)


def read_stored_column(store: TableStore, table_name: str, column: str) -> list:
    """Read a column from a stored table's Parquet files, preserving the on-disk row order."""
    part_files = sorted(Path(store.path(table_name)).glob("*.parquet"))
    return [
        value
        for path in part_files
        for value in pq.read_table(path)[column].to_pylist()
    ]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        [row.values() for row in actual.to_pylist()],
        [row.values() for row in expected.to_pylist()],
    )


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert equal rows, ignoring row order and small float errors."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair) for pair in pairs
        ), f"{actual_row} instead of {expected_row}"


def _is_close(actual: Any, expected: Any) -> bool:
    if not isinstance(actual, float) or expected is None:
        return actual == expected
    if math.isnan(actual):
        return math.isnan(expected)
    return math.isclose(
        actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-numeric values first, so float noise does not misalign rows."""
    numbers = [value for value in row if isinstance(value, (int, float))]
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [
        math.inf if math.isnan(value) else round(value, 5) for value in numbers
    ]


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
