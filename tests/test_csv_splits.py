"""Test how the input splits of a single CSV file are distributed across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stayline.session import default_options
from stayline.sources import csv_records
from stayline.sources.scratch import materialize
from tests.support import assert_same_rows

# All CSV content in these tests is synthetic.
QUOTED = '1,"January 5, 2025"\n'
LONG = '2,"one\ntwo\n\nfour"\n'


@pytest.fixture
def stored_plans(spark, tmp_path, monkeypatch, capsys):
    """Return a function that reads CSV content and captures each materialized DataFrame's plan."""
    plans = []

    def materialize_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    def capture_plans(content):
        (tmp_path / "file.csv").write_text(content)
        csv_records.read_records(spark, str(tmp_path / "file.csv"))
        return plans

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    return capture_plans


@pytest.mark.usefixtures("like_a_cluster")
def test_line_grouping_uses_one_task_per_split(spark, tmp_path):
    (path := tmp_path / "long.csv").write_text("1234,6789\n" * 2_000)
    with default_options(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines = csv_records._group_by_quote_state(
            csv_records._read_lines(spark, str(path))
        )
        partition_ids, splits = zip(
            *lines.select(F.spark_partition_id(), "split").collect()
        )
    assert len(set(partition_ids)) == len(set(splits)) == 20


def test_file_without_multiline_records_avoids_shuffle_and_sort(stored_plans):
    assert not re.search("Exchange|Sort|Window", "".join(stored_plans(QUOTED * 50)))


def test_line_grouping_keeps_only_boundary_lines_and_drops_text(spark, tmp_path):
    (path := tmp_path / "file.csv").write_text(QUOTED * 50 + LONG + QUOTED * 50)
    boundaries_df = csv_records._group_by_quote_state(
        csv_records._read_lines(spark, str(path))
    )
    assert "line" not in boundaries_df.columns
    assert sorted(row.number for row in boundaries_df.collect()) == [0, 50, 53, 103]


@pytest.mark.usefixtures("like_a_cluster")
def test_multiline_records_use_hash_join_with_bounded_build_side(
    stored_plans, monkeypatch
):
    monkeypatch.setattr(csv_records, "PARTS_PER_TASK", 40)
    *_, plan = stored_plans(QUOTED + LONG * 50)
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    assert re.findall(r"\bExchange .*?, (\d+)\), [A-Z]", plan) == ["5", "5"]


@pytest.mark.parametrize(
    "long_records", [[], ['"a\n\n\r\nb"', '"\n","\n"', '"' + "\n" * 99 + '"']]
)
def test_edge_case_records_are_preserved_across_block_and_split_boundaries(
    spark, tmp_path, monkeypatch, long_records
):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 3)
    records = ["id,text", ",", '"",""', 'a 5" screen', *long_records, " "] * 3
    (path := tmp_path / "odd.csv").write_bytes(
        ("\n" * 90 + "\r\n\n".join(records)).encode()
    )
    with default_options(spark, {"spark.sql.files.maxPartitionBytes": 80}):
        actual = csv_records.read_records(spark, str(path)).select(
            "is_header", "record"
        )
    assert_same_rows(
        actual, [(index == 0, record) for index, record in enumerate(records)]
    )
