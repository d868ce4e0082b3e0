"""Tests for feature contributions of the large-table random forest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from stayline.models import churn
from stayline.models.explanations import explain_forest
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)


@pytest.mark.usefixtures("like_a_cluster")
def test_explanations_sum_to_prediction_without_shuffling_by_tree(
    spark, monkeypatch, capsys
):
    force_large_table_fit(monkeypatch, RandomForestClassifier)
    customers = make_synthetic_customers(spark, noise=0.1)
    explanations = explain_forest(
        churn.fit(churn.RANDOM_FOREST, customers, MODEL_SETTINGS), customers
    )
    explanations.explain()
    assert "hashpartitioning(tree" not in capsys.readouterr().out

    by_customer = explanations.toPandas().groupby("customer_id")
    totals = by_customer["baseline"].first() + by_customer["contribution"].sum()
    np.testing.assert_allclose(
        totals, by_customer["churn_probability"].first(), atol=1e-9
    )
