"""Customer grades based on exact quantile thresholds over the whole population."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, HIGH, LOW, MEDIUM, Settings
from stayline.functions.numeric import zero_if_null, meets_threshold
from stayline.functions.rules import first_match
from stayline.operators.features import base_churn_rate
from stayline.operators.statistics import SKETCH_ACCURACY, exact_quantiles

CONFIDENCE = "score_confidence"
HIGH_VALUE = "is_high_value"
HIGH_RETURN = "is_high_return"

# Per grade: the label at or above each threshold, highest threshold first, and the default label.
_GRADE_SCALES = {
    CONFIDENCE: ({"volume_q66": HIGH, "volume_q33": MEDIUM}, LOW),
    HIGH_VALUE: ({"clv_p75": True}, False),
    HIGH_RETURN: ({"roi_p75": True}, False),
}


class QuantileSpec(NamedTuple):
    """A threshold definition used by the rules: the metric name, its expression and a quantile."""

    measure: str
    value: Column
    q: float


def with_grades(
    customers: DataFrame, *grades: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the named grades. Grades requested together share the passes that compute thresholds.

    ``CONFIDENCE`` is High, Medium or Low, based on the number of events behind a customer's score.
    ``HIGH_VALUE`` and ``HIGH_RETURN`` flag whether lifetime value and expected ROI reach their
    upper quantile. Customers with equal values always get the same grade.
    """
    specs = _quantile_specs(settings)
    thresholds = _compute_thresholds(
        customers,
        {name: specs[name] for grade in grades for name in _GRADE_SCALES[grade][0]},
    )

    def assign_grade(labels: dict[str, str | bool], default: str | bool) -> Column:
        cases = (
            (meets_threshold(specs[name].value, thresholds[name]), label)
            for name, label in labels.items()
        )
        return first_match(cases, default)

    return customers.withColumns(
        {grade: assign_grade(*_GRADE_SCALES[grade]) for grade in grades}
    )


def population_thresholds(
    customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of exact statistics used for lifetime value, confidence, actions and tiers."""
    thresholds = _compute_thresholds(customers, _quantile_specs(settings))
    return customers.agg(
        F.count("*").alias("customers"),
        base_churn_rate(settings.churn).alias("base_churn_rate"),
        *(
            F.lit(threshold).cast("double").alias(name)
            for name, threshold in thresholds.items()
        ),
        F.max("expected_net_value").alias("max_net_value"),
    )


def approx_thresholds(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the quantile thresholds in a single pass, with a rank error of at most 0.01%."""
    estimates = [
        F.struct(
            F.lit(spec.measure).alias("measure"),
            F.lit(round(spec.q * 100)).alias("percentile"),
            F.count("*").alias("customers"),
            F.percentile_approx(
                spec.value.cast("double"), spec.q, SKETCH_ACCURACY
            ).alias("estimate"),
        )
        for spec in _quantile_specs(settings).values()
    ]
    return customers.agg(F.array(*estimates).alias("cuts")).select(F.inline("cuts"))


def _quantile_specs(settings: Settings) -> dict[str, QuantileSpec]:
    volume = (
        zero_if_null("ticket_volume")
        + zero_if_null("social_mentions_count")
        + zero_if_null("frequency")
    )
    value_rules = settings.value
    action_rules = settings.actions
    return {
        "recency_median": QuantileSpec("recency_days", F.col("recency_days"), 0.5),
        "volume_q33": QuantileSpec(
            "signal_volume", volume, value_rules.medium_quantile
        ),
        "volume_q66": QuantileSpec("signal_volume", volume, value_rules.high_quantile),
        "clv_p75": QuantileSpec("clv", F.col("clv"), action_rules.high_value_quantile),
        "roi_p75": QuantileSpec(
            "expected_roi", F.col("expected_roi"), action_rules.high_return_quantile
        ),
    }


def _compute_thresholds(
    customers: DataFrame, specs: dict[str, QuantileSpec]
) -> dict[str, float | None]:
    return exact_quantiles(
        customers, **{name: (spec.value, spec.q) for name, spec in specs.items()}
    )
