"""Tests for how events are partitioned across tasks when computing daily totals."""

from __future__ import annotations

import math
import re

import pytest

from stayline.operators import monitoring
from stayline.sources.inputs import Feeds
from tests.support import assert_same_rows, day

PURCHASES_SCHEMA = "customer_id string, date date, amount double"
TEXTS_SCHEMA = "customer_id string, date date, text string"
JAN, FEB = day("2025-01-01"), day("2025-02-01")


@pytest.mark.parametrize(("events", "tasks"), [(30, 3), (300, 30)])
def test_repartition_directly_follows_scan_and_scales_with_event_count(
    table, monkeypatch, capsys, events, tasks
):
    monkeypatch.setattr(monitoring, "EVENTS_PER_TASK", 10)
    purchases = table(PURCHASES_SCHEMA, *((f"c{i}", JAN, 1.0) for i in range(events)))
    monitoring.daily_totals(
        Feeds(purchases, table(TEXTS_SCHEMA), table(TEXTS_SCHEMA))
    ).explain()
    shuffle_pattern = (
        rf"Exchange hashpartitioning\(date#\d+, customer_id#\d+, {tasks}\).*\n.*Scan"
    )
    assert re.search(shuffle_pattern, capsys.readouterr().out)


@pytest.mark.parametrize("guest", ["guest", None])
def test_hot_keys_are_split_from_regular_keys(table, monkeypatch, guest):
    monkeypatch.setattr(monitoring, "EVENTS_PER_TASK", 10)
    regular_rows = [("a", JAN, 1.0), (guest, FEB, 1.0)]
    hot_rows = [(guest, JAN, 1.0)] * 11
    regular_df, hot_df = monitoring._split_hot_visits(
        table(PURCHASES_SCHEMA, *regular_rows, *hot_rows)
    )
    assert_same_rows(regular_df, regular_rows)
    assert_same_rows(hot_df, hot_rows)


@pytest.mark.parametrize("events_per_task", [1, 2, 100])
def test_totals_with_nulls_and_duplicates_are_independent_of_hot_key_threshold(
    table, monkeypatch, events_per_task
):
    monkeypatch.setattr(monitoring, "EVENTS_PER_TASK", events_per_task)
    duplicates = [("a", JAN, 2.0)] * 3 + [(None, JAN, 1.0)] * 2
    edge_cases = [
        ("b", JAN, math.nan),
        ("", JAN, None),
        ("a", None, 4.0),
        (None, FEB, -math.inf),
    ]
    tickets = table(TEXTS_SCHEMA, ("a", JAN, None), ("a", JAN, "é"), (None, None, ""))
    assert_same_rows(
        monitoring.daily_totals(
            Feeds(
                table(PURCHASES_SCHEMA, *duplicates, *edge_cases),
                tickets,
                table(TEXTS_SCHEMA),
            )
        ),
        [
            ("purchases", JAN, 7, 3, 8, 0),
            ("purchases", FEB, 1, 0, 0, 0),
            ("purchases", None, 1, 1, 4, 0),
            ("support_tickets", JAN, 2, 1, 0, 1),
            ("support_tickets", None, 1, 0, 0, 0),
        ],
    )
