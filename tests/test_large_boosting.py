"""Tests for large-table gradient boosting, using small synthetic datasets."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from stayline.models import boosting, churn
from stayline.models.tree_nodes import DRAW_BITS, ROOT_REGION, BinnedBlock, TreeParams
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)


def predict_probabilities(model, customers):
    return [row.churn_probability for row in model.score(customers).collect()]


def test_boosting_matches_mllib_without_subsampling(spark, monkeypatch):
    customers = make_synthetic_customers(spark, noise=0.1)
    settings = replace(MODEL_SETTINGS, boosting_trees=7, boosting_sample=1.0)
    mllib_model = churn.fit(churn.BOOSTED_TREES, customers, settings)

    force_large_table_fit(monkeypatch, GBTClassifier)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 4)
    model = churn.fit(churn.BOOSTED_TREES, customers, settings)
    assert predict_probabilities(model, customers) == pytest.approx(
        predict_probabilities(mllib_model, customers)
    )
    assert model.importances() == pytest.approx(mllib_model.importances())


def test_speculative_histograms_reduce_passes_without_changing_predictions(
    spark, monkeypatch
):
    force_large_table_fit(monkeypatch, GBTClassifier)
    customers = make_synthetic_customers(spark, noise=0.1)
    settings = replace(MODEL_SETTINGS, boosting_trees=8)
    monkeypatch.setattr(
        boosting,
        "_sum_histograms",
        histogram_spy := Mock(wraps=boosting._sum_histograms),
    )
    speculative_scores = predict_probabilities(
        churn.fit(churn.BOOSTED_TREES, customers, settings), customers
    )
    speculative_passes = histogram_spy.call_count

    monkeypatch.setattr(boosting, "REMEMBERED_TREES", 0)
    monkeypatch.setattr(boosting, "MAX_DIRECT_SUMS", 0)
    monkeypatch.setattr(churn, "task_count", lambda *sizes: 3)
    assert (
        predict_probabilities(
            churn.fit(churn.BOOSTED_TREES, customers, settings), customers
        )
        == speculative_scores
    )
    assert speculative_passes < histogram_spy.call_count - speculative_passes


@pytest.mark.parametrize("cuts, needed", [((0, 1), 200), ((-1,), 0)])
def test_histogram_pass_processes_region_rows_once_and_skips_others(
    monkeypatch, cuts, needed
):
    rng = np.random.default_rng(1)
    bins = np.array([np.arange(1000) % 10, rng.integers(0, 10, 1000)], np.uint8)
    labels = rng.integers(0, 2, 1000, np.uint8)
    keys = rng.integers(0, 2**63, 1000, np.uint64)
    cached = BinnedBlock(bins, labels, keys), rng.normal(size=1000)
    tree_params = TreeParams(2, 3, 10, 2, 2, np.arange(2**DRAW_BITS) % 10 > 0, seed=1)
    steps = [(frozenset({((1, True), 4)}), 0.3), (frozenset({((1, False), 4)}), -0.2)]
    regions = [frozenset({((0, True), threshold)}) for threshold in cuts]
    root_histogram, *expected = boosting._compute_histograms(
        cached, steps, 1, tree_params, [ROOT_REGION, *regions]
    )

    monkeypatch.setattr(
        boosting, "_advanced", advance_spy := Mock(wraps=boosting._advanced)
    )
    actual = boosting._compute_histograms(cached, steps, 1, tree_params, regions)
    assert np.array_equal(actual, expected)
    assert np.array_equal(
        actual[-1][:, 0], root_histogram[:, 0] * (np.arange(10) <= cuts[-1])
    )
    assert [len(call.args[0][1]) for call in advance_spy.call_args_list] == [needed]
