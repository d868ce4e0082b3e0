"""Exact stratified train/test splits and cross-validation folds.

Within each class, customers are assigned in the order of a seeded hash of their ID, so the
result depends only on the IDs, labels and seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, ModelRules
from stayline.errors import InvalidInputError
from stayline.functions.draws import random_sort_key, uniform_draw
from stayline.functions.rules import first_match
from stayline.operators.ranking import with_running_totals
from stayline.operators.statistics import exact_quantiles
from stayline.sources.schemas import require_columns
from stayline.sources.small import measure

TRAIN, TEST = "train", "test"


def select_model_columns(
    features: DataFrame, rules: ModelRules = DEFAULTS.models
) -> DataFrame:
    """Select only the customer ID, feature and label columns."""
    columns = ["customer_id", *rules.inputs, rules.label]
    require_columns(features, columns, "The feature table")
    return features.select(*columns)


def count_classes(customers: DataFrame, label: str) -> Row:
    """Count the customers with label 0 (``without``) and label 1 (``having``)."""
    return measure(
        customers,
        without=F.count_if(F.col(label) == 0),
        having=F.count_if(F.col(label) == 1),
    )


def require_both_classes(customers: DataFrame, label: str, at_least: int) -> Row:
    """Return the class counts, raising if either class has fewer than ``at_least`` customers."""
    class_counts = count_classes(customers, label)
    if min(class_counts) < at_least:
        raise InvalidInputError(
            f"Training needs at least {at_least} customers in each class of {label}, "
            f"but {class_counts.without} have 0 and {class_counts.having} have 1"
        )
    return class_counts


def with_split(
    customers: DataFrame,
    rules: ModelRules = DEFAULTS.models,
    class_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Add ``split``: "test" for the test fraction of each class (rounded up), otherwise "train".

    Each class's cutoff is an exact quantile of the random values, computed from IDs and labels
    without sorting or persisting the data. Pass ``class_counts``, if known, to avoid recounting.
    """
    random_value = uniform_draw(rules.seed, "split", "customer_id")
    label = F.col(rules.label)

    def build_quantile_spec(class_id: int, count: int) -> tuple[Column, Fraction]:
        test_count = math.ceil(Fraction(count * rules.test_percent, 100))
        return F.when(label == class_id, random_value), Fraction(
            test_count - 1, max(count - 1, 1)
        )

    quantile_specs = {
        str(class_id): build_quantile_spec(class_id, count)
        for class_id, count in enumerate(
            class_counts or count_classes(customers, rules.label)
        )
        if count and rules.test_percent
    }
    cutoffs = exact_quantiles(customers, **quantile_specs)
    split_rules = [
        ((label == int(class_id)) & (random_value <= cutoff), TEST)
        for class_id, cutoff in cutoffs.items()
    ]
    return customers.withColumn("split", first_match(split_rules, TRAIN))


def with_fold(customers: DataFrame, rules: ModelRules = DEFAULTS.models) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    sort_keys = [
        random_sort_key(rules.seed, "fold", "customer_id"),
        F.col("customer_id"),
    ]
    ranked = with_running_totals(
        customers, sort_keys, {"customers": F.lit(1)}, within=[rules.label]
    )
    fold = (
        ((F.col("running_customers") - 1) % rules.folds + 1).cast("int").alias("fold")
    )
    return ranked.select(*customers.columns, fold)
