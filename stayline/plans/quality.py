"""Data quality checks that a completed run must pass before its outputs are used."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import CONFIDENCE_LEVELS, DEFAULTS, SEGMENTS, Settings
from stayline.errors import InvalidInputError, MissingTableError
from stayline.session import run_concurrently
from stayline.sources.inputs import read_table
from stayline.sources.schemas import FEEDS, absent_columns
from stayline.sources.small import measure, create_small_dataframe
from stayline.sources.store import TableStore

MIN_ROC_AUC = 0.75
MIN_SEGMENTS = 2
# The columns that consumers of each output rely on.
EXPECTED_COLUMNS = {
    "features": (
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_avg",
        "sentiment_mean",
        "clv",
        "churned",
    ),
    "customer_value": ("expected_net_value", "expected_roi"),
    "customer_actions": ("next_best_action", "priority_score"),
}


class QualityCheck(NamedTuple):
    """An aggregate metric on a table column and its allowed range (inclusive)."""

    name: str
    table: str
    column: str
    observe: Callable[[Column], Column]
    lowest: float = 0
    highest: float = 0


def check_outputs(
    input_folder: str, outputs: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the stored tables; return one row per check with its observed value and result.

    Every check is reported. A check whose table or column is missing fails with a null value.
    """
    spark = outputs.spark
    feed_specs = {spec.name: spec for spec in FEEDS}
    checks = _build_checks(settings)

    def profile_table(name: str) -> tuple[dict[str, float | None], int]:
        """Compute a table's metrics in a single pass and count its missing expected columns."""
        expected_cols = EXPECTED_COLUMNS.get(name, ())
        try:
            spec = feed_specs.get(name)
            table = (
                read_table(spark, input_folder, spec) if spec else outputs.read(name)
            )
        except (MissingTableError, InvalidInputError):
            return {}, len(expected_cols)
        aggregates = {
            check.name: check.observe(F.col(check.column)).cast("double")
            for check in checks
            if check.table == name and check.column in table.columns
        }
        metrics = measure(table, **aggregates).asDict() if aggregates else {}
        return metrics, len(absent_columns(table, expected_cols))

    profiles = run_concurrently(
        spark, profile_table, dict.fromkeys(check.table for check in checks)
    )
    observed = {
        name: value for metrics, _ in profiles for name, value in metrics.items()
    }
    total_missing_cols = sum(missing_count for _, missing_count in profiles)
    results = [("absent_columns", float(total_missing_cols), total_missing_cols == 0)]
    for check in checks:
        value = observed.get(check.name)
        passed = value is not None and check.lowest <= value <= check.highest
        results.append((check.name, value, passed))
    return create_small_dataframe(
        spark, results, "check_name string, observed double, passed boolean"
    )


def _build_checks(settings: Settings) -> list[QualityCheck]:
    def count_violations(
        predicate: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda column: F.count("*") - F.count_if(predicate(column))

    scenario_count = len(set(settings.campaigns.percents))
    nulls = count_violations(lambda value: value.isNotNull())
    out_of_range = count_violations(lambda score: score.between(0, 100))
    unknown_segments = count_violations(lambda segment: segment.isin(*SEGMENTS))
    unknown_levels = count_violations(lambda level: level.isin(*CONFIDENCE_LEVELS))
    return [
        *(
            QualityCheck(
                f"{spec.name}_rows",
                spec.name,
                "date",
                lambda _: F.count("*"),
                1,
                math.inf,
            )
            for spec in FEEDS
        ),
        QualityCheck("null_customer_ids", "features", "customer_id", nulls),
        QualityCheck(
            "best_roc_auc", "model_metrics", "roc_auc", F.max, MIN_ROC_AUC, math.inf
        ),
        QualityCheck(
            "scores_out_of_range", "health_scores", "health_score", out_of_range
        ),
        QualityCheck(
            "unknown_segments", "health_scores", "health_segment", unknown_segments
        ),
        QualityCheck(
            "distinct_segments",
            "health_scores",
            "health_segment",
            F.count_distinct,
            MIN_SEGMENTS,
            math.inf,
        ),
        QualityCheck(
            "unknown_confidence", "customer_value", "score_confidence", unknown_levels
        ),
        QualityCheck("null_actions", "customer_actions", "next_best_action", nulls),
        QualityCheck(
            "valued_scenarios",
            "campaign_scenarios",
            "expected_net_value",
            F.count,
            scenario_count,
            scenario_count,
        ),
    ]
