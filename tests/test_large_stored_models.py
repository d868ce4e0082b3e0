"""Tests for saving and loading large-table models."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from stayline.models import churn
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)


@pytest.mark.parametrize("name", [churn.RANDOM_FOREST, churn.BOOSTED_TREES])
def test_save_load_round_trip_preserves_predictions(spark, monkeypatch, tmp_path, name):
    force_large_table_fit(monkeypatch, RandomForestClassifier, GBTClassifier)
    customers = make_synthetic_customers(spark, noise=0.1)
    model = churn.fit(name, customers, MODEL_SETTINGS)
    model.save(str(tmp_path / name))
    loaded = churn.ChurnModel.load(str(tmp_path / name))
    assert (
        loaded.inputs == list(MODEL_SETTINGS.inputs)
        and loaded.importances() == model.importances()
    )
    assert loaded.score(customers).collect() == model.score(customers).collect()


def test_loaded_forest_uses_batch_scoring_and_matches_mllib(
    spark, monkeypatch, tmp_path
):
    customers = make_synthetic_customers(spark, noise=0.2)
    model = churn.fit(churn.RANDOM_FOREST, customers, MODEL_SETTINGS)
    expected = model.score(customers).collect()
    model.save(str(tmp_path / "forest"))

    monkeypatch.setattr(
        PipelineModel, "_transform", lambda *_: pytest.fail("Scored row by row")
    )
    assert (
        churn.ChurnModel.load(str(tmp_path / "forest")).score(customers).collect()
        == expected
    )
