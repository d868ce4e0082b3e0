"""Tests for the large-table random forest, using small synthetic datasets."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.models import churn, forest
from stayline.models.binning import build_binned_blocks
from stayline.models.tree_nodes import BinnedBlock
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)
from tests.support import assert_same_table


@pytest.fixture(autouse=True)
def large(monkeypatch):
    force_large_table_fit(monkeypatch, RandomForestClassifier)


def test_each_node_has_correct_weights_and_best_gini_split(spark):
    blocks, _ = build_binned_blocks(
        make_synthetic_customers(spark, noise=0.1),
        MODEL_SETTINGS,
        MODEL_SETTINGS.forest_bins,
        3,
    )
    nodes = forest.grow_forest(blocks, 600, MODEL_SETTINGS).collect()
    tree_params = forest.get_forest_growth_params(MODEL_SETTINGS)
    rows = BinnedBlock(*map(np.hstack, zip(*blocks.collect())))
    blocks.unpersist()

    def compute_impurity(weights):
        return (
            2
            * (weights @ rows.labels)
            * (weights @ (1 - rows.labels))
            / max(weights.sum(), 1)
        )

    weights_by_node = {
        (tree, 1): tree_params.weights(tree, rows.keys) * 1.0
        for tree in range(MODEL_SETTINGS.forest_trees)
    }
    assert (
        len(rows.labels) == 600
        and len({root_weights.tobytes() for root_weights in weights_by_node.values()})
        == 4
    )
    assert np.mean(list(weights_by_node.values())) == pytest.approx(1, abs=0.1)
    for node in sorted(nodes, key=lambda node: node.number):
        weights = weights_by_node.pop((node.tree, node.number))
        assert (node.weight, node.total) == (weights.sum(), weights @ rows.labels)
        columns = rows.bins[tree_params.candidates(node)]
        left_masks = (
            bins <= threshold
            for bins in columns
            for threshold in set(bins[weights > 0])
        )
        min_impurity = min(
            compute_impurity(weights * left) + compute_impurity(weights * ~left)
            for left in left_masks
        )
        split_weights = [weights]
        if node.tested >= 0:
            left = rows.bins[node.tested] <= node.cut
            split_weights = [weights * left, weights * ~left]
            (
                weights_by_node[node.tree, 2 * node.number],
                weights_by_node[node.tree, 2 * node.number + 1],
            ) = split_weights
        assert sum(map(compute_impurity, split_weights)) == pytest.approx(min_impurity)
    assert not weights_by_node


def test_forest_is_accurate_and_independent_of_partitioning(spark, monkeypatch):
    customers = make_synthetic_customers(spark)
    train_df = customers.where("id % 4 > 0")
    test_df = customers.where("id % 4 = 0")
    model = churn.fit(churn.RANDOM_FOREST, train_df, MODEL_SETTINGS)
    scored = model.score(test_df).toPandas()
    assert ((scored["churn_probability"] > 0.5) == scored["churned"]).mean() > 0.95
    assert model.importances()["constant"] == 0

    monkeypatch.setattr(churn, "task_count", lambda *sizes: 5)
    monkeypatch.setattr(forest, "SMALL_SHARE", 0)
    refit_model = churn.fit(
        churn.RANDOM_FOREST, train_df.repartition(7), MODEL_SETTINGS
    )
    assert_same_table(refit_model.score(test_df), model.score(test_df))


def test_fit_rejects_missing_values_and_reports_column_name(spark):
    customers = make_synthetic_customers(spark).withColumn(
        "mood", F.expr("nullif(mood, 3)")
    )
    with pytest.raises(InvalidInputError, match="values of mood$"):
        churn.fit(
            churn.RANDOM_FOREST, customers, replace(MODEL_SETTINGS, forest_trees=1)
        )


def test_histogram_is_exact_with_bounded_peak_memory():
    rng, num_rows = np.random.default_rng(1), 50_000
    columns = rng.integers(0, MODEL_SETTINGS.forest_bins, (9, num_rows), np.uint8)
    weights, labels = (rng.integers(0, high, num_rows, np.uint8) for high in (9, 2))
    tree_params = forest.get_forest_growth_params(MODEL_SETTINGS)
    tracemalloc.start()
    actual = tree_params.histogram(columns, weights, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    row_stats = (weights, weights * labels)
    assert np.array_equal(
        actual, [[np.bincount(bins, stat) for bins in columns] for stat in row_stats]
    )
    assert peak_bytes < 40 * num_rows
