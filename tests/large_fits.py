"""Helpers for exercising the large-table training code paths with small synthetic datasets."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from stayline.config import DEFAULTS
from stayline.models import churn, forest

MODEL_SETTINGS = replace(
    DEFAULTS.models,
    inputs=("absence", "mood", "spend", "visits", "constant"),
    forest_trees=4,
    boosting_trees=4,
    boosting_depth=3,
)


def make_synthetic_customers(spark: SparkSession, noise: float = 0.0) -> DataFrame:
    """Generate 600 customers who churn when ``absence`` is high and ``mood`` is low.

    Each label is flipped with probability ``noise``.
    """
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.integers(0, 12, (600, 4)), columns=list(MODEL_SETTINGS.inputs[:4])
    )
    churned = ((pdf["absence"] > 4) & (pdf["mood"] < 6)) ^ (rng.random(600) < noise)
    pdf = pdf.assign(constant=1.5, churned=churned.astype(int), id=pdf.index)
    return spark.createDataFrame(pdf.assign(customer_id=pdf.index.astype(str)))


def force_large_table_fit(
    monkeypatch: pytest.MonkeyPatch, *forbidden_estimators: type
) -> None:
    """Treat every table as large, and fail the test if any given MLlib estimator is fitted."""
    monkeypatch.setattr(churn, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(forest, "SMALL_SHARE", 0.3)
    for estimator in forbidden_estimators:
        monkeypatch.setattr(
            estimator, "_fit", lambda *_: pytest.fail("MLlib fitted a large table")
        )
