"""Tests for model selection on large tables."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from stayline.models import binning, churn
from tests.large_fits import (
    MODEL_SETTINGS,
    force_large_table_fit,
    make_synthetic_customers,
)


def test_best_model_scores_all_customers_and_ranks_features(spark, monkeypatch):
    force_large_table_fit(monkeypatch, RandomForestClassifier, GBTClassifier)
    settings = replace(
        MODEL_SETTINGS, candidates=(churn.RANDOM_FOREST, churn.BOOSTED_TREES)
    )
    selection = churn.select_model(make_synthetic_customers(spark), settings)
    is_correct = (F.col("churn_probability") >= 0.5) == (F.col("churned") == 1)
    assert selection.metrics.first().roc_auc >= 0.95
    assert selection.predictions.count() == 600
    assert selection.predictions.where(is_correct).count() >= 570
    assert {row.feature for row in selection.importance.take(2)} == {"absence", "mood"}


def test_metrics_use_materialized_predictions(spark, monkeypatch, capsys):
    original_metrics = churn.classification_metrics

    def explain_and_compute_metrics(predictions, *args, **kwargs):
        predictions.explain()
        return original_metrics(predictions, *args, **kwargs)

    monkeypatch.setattr(churn, "classification_metrics", explain_and_compute_metrics)
    settings = replace(MODEL_SETTINGS, candidates=(churn.LOGISTIC_REGRESSION,))
    churn.select_model(make_synthetic_customers(spark), settings)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "UDF" not in plan


def test_forest_and_boosting_share_one_cache_that_is_unpersisted_afterwards(
    spark, monkeypatch
):
    force_large_table_fit(monkeypatch, RandomForestClassifier, GBTClassifier)
    monkeypatch.setattr(
        binning, "cached_blocks", cache_spy := Mock(wraps=binning.cached_blocks)
    )
    monkeypatch.setattr(churn, "boost", boost_spy := Mock(wraps=churn.boost))
    settings = replace(
        MODEL_SETTINGS,
        candidates=(churn.RANDOM_FOREST, churn.BOOSTED_TREES),
        boosting_trees=1,
    )
    selection = churn.select_model(make_synthetic_customers(spark), settings)
    assert cache_spy.call_count == 1 and not boost_spy.call_args.args[0].is_cached
    assert (
        selection.predictions.where("churn_probability between 0 and 1").count() == 600
    )
