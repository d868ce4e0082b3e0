from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.plans.schedule import ACTION_HISTORY, DRIFT_REPORTS, run_on_schedule
from stayline.plans.scoring import snapshot_features
from stayline.sources.inputs import read_feeds
from stayline.sources.store import TableStore
from tests.support import assert_same_rows, assert_same_table, day

FIRST = day("2025-07-01")
DAY_AFTER = day("2025-07-02")
MUCH_LATER = day("2026-03-01")


def test_model_is_reused_until_features_drift(
    spark, larger_folder, small_models, store
):
    def run_and_list_models(run_date):
        run_on_schedule(larger_folder, store, run_date, small_models)
        return sorted(Path(store.folder).glob("models/*/model-*"))

    assert run_and_list_models(FIRST) == run_and_list_models(DAY_AFTER)
    published_df = TableStore(spark, f"{store.folder}/export").read("Features")
    expected_df = snapshot_features(read_feeds(spark, larger_folder), DAY_AFTER)
    assert_same_table(published_df, expected_df.select(*published_df.columns))

    model_paths = run_and_list_models(MUCH_LATER)
    history = store.read(ACTION_HISTORY).toArrow()
    assert [path.parent.name for path in model_paths] == [str(FIRST), str(MUCH_LATER)]
    assert run_and_list_models(MUCH_LATER) == model_paths
    assert_same_table(store.read(ACTION_HISTORY), history)

    max_psi_by_date = dict(
        store.read(DRIFT_REPORTS)
        .groupBy("run_date")
        .agg(F.max("stability_index"))
        .collect()
    )
    assert (
        max_psi_by_date[DAY_AFTER] < 0.25 <= max_psi_by_date[MUCH_LATER]
        and FIRST not in max_psi_by_date
    )
    assert_same_rows(
        store.read(ACTION_HISTORY)
        .select("run_date", "trained_on", "max_psi")
        .distinct(),
        [
            (FIRST, FIRST, None),
            (DAY_AFTER, FIRST, max_psi_by_date[DAY_AFTER]),
            (MUCH_LATER, MUCH_LATER, max_psi_by_date[MUCH_LATER]),
        ],
    )
    assert history["churn_probability"].null_count == 0
    with pytest.raises(InvalidInputError, match="older than the published"):
        run_and_list_models(DAY_AFTER)
