"""Tests that every query expressible in plain SQL matches its reference SQL result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayline.operators import joins
from stayline.queries import sql
from stayline.queries.catalog import catalog
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_table, run_sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in sql.names() if name in QUERIES]
# Reports that return a fixed set of rows, or have special handling, for nearly empty input.
FIXED_SHAPE_QUERIES = [
    "publish_bi_tables",
    "executive_summary",
    "best_scenario",
    "budget_targeted_value",
    "dashboard_kpis",
    "health_components",
    "health_history",
    "population_thresholds",
    "portfolio_kpis",
    "score_calibration",
    "score_density",
    "score_histogram",
    "top_decile_value",
    "weight_sensitivity",
]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("odd", name) for name in QUERIES_WITH_SQL),
    *(("no buyers", name) for name in FIXED_SHAPE_QUERIES),
]


@pytest.fixture(scope="module")
def folders(sample_folder, odd_folder, tmp_path_factory):
    tables = make_edge_case_tables()
    tables["purchases"] = tables["purchases"].slice(0, 0)
    no_buyers_folder = write_tables(tmp_path_factory.mktemp("no_buyers"), tables)
    return {"sample": sample_folder, "odd": odd_folder, "no buyers": no_buyers_folder}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Return a completed future per selected case. Small queries run much faster concurrently."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]

    def run_query(dataset, name):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    futures = {}
    for dataset in folders:
        with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
            if dataset == "odd":
                # Treat any key with a few rows as hot to exercise the skew-handling paths.
                monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
            futures |= {
                case: pool.submit(run_query, *case)
                for case in selected_cases
                if case[0] == dataset
            }
    return futures


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(folders, outcomes, tables, name):
    expected = run_sql(folders[tables], sql.load_statement(name))
    assert_same_table(outcomes[tables, name].result(), expected)
