"""Tests for scoring with the large-table random forest, using small synthetic datasets."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stayline.models import churn
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_large_table_fit(monkeypatch)
        return churn.fit(
            churn.RANDOM_FOREST,
            make_synthetic_customers(spark, noise=0.2),
            MODEL_SETTINGS,
        )


def test_batch_scoring_matches_mllib_exactly(spark, model, monkeypatch):
    # Half-integers fall exactly on split thresholds. The single partition spans multiple batches.
    feature_cols = [
        (F.pmod(F.hash("id", F.lit(name)), 26) / 2 - 1).alias(name)
        for name in MODEL_SETTINGS.inputs
    ]
    customers = spark.range(0, 70_001, 1, 1).select("id", *feature_cols)
    expected = churn.ChurnModel(model.fitted).score(customers).toArrow()

    monkeypatch.setattr(
        PipelineModel, "_transform", lambda *_: pytest.fail("Scored row by row")
    )
    assert model.score(customers).toArrow().equals(expected)
    assert model.score(customers.where("id < 0")).collect() == []


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_scoring_rejects_missing_values(spark, model, missing):
    customers = make_synthetic_customers(spark).withColumn(
        "mood", F.lit(missing).cast("double")
    )
    with pytest.raises(PythonException, match="missing values of mood"):
        model.score(customers.coalesce(1)).collect()
