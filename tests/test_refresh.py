"""Tests for incremental refresh from the totals of a previous run."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest

from stayline.config import DEFAULTS
from stayline.errors import InvalidInputError
from stayline.operators import profiles
from stayline.operators.sentiment import keyword_scorer
from stayline.operators.totals import customer_totals
from stayline.plans import publish
from stayline.plans.shortcut import CUSTOMER_TABLES, write_customer_tables
from stayline.queries import runs
from stayline.queries.common import PREVIOUS_RUN_DATE, create_run
from stayline.sources.scratch import materialize
from tests.odd_tables import make_table, make_edge_case_tables, write_tables
from tests.support import assert_same_table, day

ARRIVAL_CUTOFF = dt.datetime.combine(PREVIOUS_RUN_DATE, dt.time.min, dt.timezone.utc)
JUST_BEFORE_CUTOFF = ARRIVAL_CUTOFF - dt.timedelta(microseconds=1)


def make_previous_run(spark, folder):
    run = create_run(spark, folder)
    return replace(
        run, reference_date=PREVIOUS_RUN_DATE, received_before=PREVIOUS_RUN_DATE
    )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    # Synthetic rows arrive around the cutoff or have a null arrival time, and some are
    # future-dated. The first purchase of customer "writer" arrives only after the previous run.
    past_date = day("2025-06-01")
    future_date = day("2026-03-20")
    arrivals = (JUST_BEFORE_CUTOFF, ARRIVAL_CUTOFF, None)
    extra_rows = {
        "purchases": [
            ("buyer", past_date, 5.0, None, None, arrival) for arrival in arrivals
        ]
        + [("writer", past_date, 7.0, None, None, ARRIVAL_CUTOFF)],
        "social_mentions": [
            (customer_id, date, None, text, arrival)
            for customer_id in ("writer", "writer", None)
            for date, text in (
                (past_date, "great"),
                (future_date, "terrible"),
                (future_date, None),
            )
            for arrival in arrivals
        ]
        + [("writer", future_date, None, "great", JUST_BEFORE_CUTOFF)]
        + [(None, day("2026-03-25"), None, None, JUST_BEFORE_CUTOFF)],
    }
    tables = make_edge_case_tables()
    for name, rows in extra_rows.items():
        tables[name] = pa.concat_tables([tables[name], make_table(name, rows)])
    folder = write_tables(tmp_path, tables)

    previous_run = make_previous_run(spark, folder)
    incremental_run = create_run(spark, folder)
    full_run = create_run(spark, folder)
    write_customer_tables(previous_run, "rfm_base", keep_totals=True)
    write_customer_tables(incremental_run, *CUSTOMER_TABLES, since=previous_run)
    write_customer_tables(full_run, *CUSTOMER_TABLES)
    for name in CUSTOMER_TABLES:
        assert_same_table(incremental_run.store.read(name), full_run.store.read(name))


def test_incremental_filter_is_pushed_down_to_all_feed_scans(
    spark, sample_folder, capsys
):
    scorer = keyword_scorer()
    sentiment_config = DEFAULTS.sentiment
    previous_entries_df = profiles.feed_entries(
        make_previous_run(spark, sample_folder).feeds(), scorer, sentiment_config
    )
    previous_totals = profiles.PreviousTotals(
        materialize(customer_totals(previous_entries_df)), PREVIOUS_RUN_DATE
    )
    entries_df = profiles.feed_entries(
        create_run(spark, sample_folder).feeds(),
        scorer,
        sentiment_config,
        previous_totals,
    )
    entries_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [Or(GreaterThanOrEqual(received_at," in plan
    # A subquery predicate is pushed down after the subquery runs, if it is a simple comparison.
    assert (
        len(re.findall(r"Condition : .*received_at.* OR \(date#\d+ >= Subquery", plan))
        == 2
    )


@pytest.mark.parametrize(
    "change",
    [
        {"received_before": None},
        {"received_before": day("2026-02-16")},
        {"dated_through": PREVIOUS_RUN_DATE},
        {"input_folder": "elsewhere"},
    ],
)
def test_rejects_totals_from_incompatible_run(spark, sample_folder, change):
    run = replace(create_run(spark, sample_folder), received_before=day("2026-02-15"))
    previous_run = replace(make_previous_run(spark, sample_folder), **change)
    with pytest.raises(InvalidInputError, match="do not fit"):
        write_customer_tables(run, "features", since=previous_run)


def test_refresh_reuses_previous_totals_and_manifest(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(publish, "manifest", Mock(wraps=publish.manifest))
    monkeypatch.setattr(
        profiles, "continue_totals", Mock(wraps=profiles.continue_totals)
    )
    runs.dashboard_refresh(spark, sample_folder)
    assert (publish.manifest.call_count, profiles.continue_totals.call_count) == (2, 1)
