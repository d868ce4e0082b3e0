"""Customer prioritization: priority ranks, shortlists and top-percentage campaign scenarios."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS
from stayline.functions.numeric import round_to, total
from stayline.functions.rules import with_pushdown_barrier, lookup
from stayline.operators.actions import priority_order, filter_profitable_actions
from stayline.operators.dashboard import ALL, SLICERS
from stayline.operators.joins import compute_salt_counts, salted_join
from stayline.operators.ranking import with_report_rank, with_running_totals
from stayline.operators.statistics import SKETCH_ACCURACY
from stayline.operators.totals import union_tables
from stayline.sources.scratch import materialize
from stayline.sources.small import measure, create_small_dataframe

PERCENTS = DEFAULTS.campaigns.percents


def priority_key() -> Column:
    """Return the priority as a grouping and join key. Null becomes -inf so it ranks lowest."""
    return F.coalesce("priority_score", F.lit(-math.inf)).alias("level")


def summarize_options(
    rows: DataFrame,
    option_col: str,
    choices: Sequence[int],
    condition: Column,
    **metrics: Column,
) -> DataFrame:
    """Aggregate the rows matching ``condition`` into one row per choice, such as a budget.

    A choice with no matching rows still gets an output row, aggregated from nulls.
    """
    options = create_small_dataframe(
        rows.sparkSession, [(c,) for c in set(choices)], f"{option_col} bigint"
    )
    exploded_choices = F.explode(F.lit(sorted(set(choices))).cast("array<bigint>"))
    selected = rows.withColumn(option_col, exploded_choices).where(condition)
    aggregates = [expr.alias(name) for name, expr in metrics.items()]
    return union_tables(selected, options).groupBy(option_col).agg(*aggregates)


def with_priority_rank(actions: DataFrame) -> DataFrame:
    """Add ``priority_rank``. As with SQL ``RANK``, ties share a rank and leave a gap after it."""
    level_counts = materialize(
        actions.groupBy(priority_key()).agg(F.count("*").alias("tied"))
    )
    ranks = with_running_totals(
        level_counts, [F.desc("level")], {"tied": F.col("tied")}
    ).select(
        "level", (F.col("running_tied") - F.col("tied") + 1).alias("priority_rank")
    )
    salt_counts = compute_salt_counts(level_counts, "level", "tied")
    ranked = salted_join(
        actions.select("*", priority_key()), ranks, "level", salt_counts, "customer_id"
    )
    return ranked.drop("level")


def top_priority(
    actions: DataFrame, limit: int = DEFAULTS.campaigns.shortlist
) -> DataFrame:
    """Return the top ``limit`` customers by priority, numbered by ``position``."""
    shortlist = (
        actions.orderBy(*priority_order()).limit(limit).select("*", priority_key())
    )
    ranked = with_report_rank(shortlist, "level", "customer_id")
    return ranked.select("position", *actions.columns)


def campaign_scenarios(
    actions: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute cost and gain for each top percentage of eligible customers (at least one each)."""
    eligible = filter_profitable_actions(actions).select(
        "customer_id",
        "priority_score",
        "final_action_cost",
        "expected_clv_saved",
        "expected_net_value",
        "expected_roi",
        "churn_probability",
    )
    ranked = with_running_totals(
        eligible,
        priority_order(),
        {"customers": F.lit(1)},
        head_percent=max(percents, default=0),
    )
    position = F.col("running_customers")
    scenarios = summarize_options(
        ranked,
        "percent",
        percents,
        (position == 1) | (position * 100 <= F.col("all_customers") * F.col("percent")),
        customers_targeted=F.count(position),
        total_action_cost=round_to(total("final_action_cost"), 2),
        expected_clv_saved=round_to(total("expected_clv_saved"), 2),
        expected_net_value=round_to(total("expected_net_value"), 2),
        avg_expected_roi=round_to(F.avg("expected_roi"), 4),
        avg_churn_probability=round_to(F.avg("churn_probability"), 4),
    )
    return scenarios.select(_scenario_name(), "*").drop("percent")


def approx_campaign_scenarios(
    actions: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute campaign scenarios from approximate priority cutoffs, in two scans with no sort.

    The cutoff's rank error is at most 0.01% of the customers. Aggregates above it are exact.
    """
    priority = F.col("priority_score")
    eligible = filter_profitable_actions(actions).withColumn(
        "priority_score", with_pushdown_barrier(priority)
    )
    quantiles = [1 - percent / 100 for percent in percents]
    stats = measure(
        eligible,
        customers=F.count("*"),
        cutoffs=F.percentile_approx("priority_score", quantiles, SKETCH_ACCURACY),
    )
    cutoff = lookup(F.col("percent"), dict(zip(percents, stats.cutoffs or []))).cast(
        "double"
    )
    metrics = {
        "customers_targeted": F.count("priority_score"),
        "total_action_cost": total("final_action_cost"),
        "expected_net_value": total("expected_net_value"),
    }
    above_cutoff = priority >= cutoff
    return summarize_options(
        eligible, "percent", percents, above_cutoff, **metrics
    ).select(
        _scenario_name(),
        F.lit(stats.customers).cast("bigint").alias("eligible_customers"),
        cutoff.alias("priority_cutoff"),
        *metrics,
    )


def best_scenario(scenarios: DataFrame) -> DataFrame:
    """Return the highest net value and its scenario label. The label is null on a tie."""
    labels = scenarios.groupBy("expected_net_value").agg(
        F.when(F.count("*") == 1, F.min("scenario")).alias("label")
    )
    return labels.agg(
        F.max_by("label", "expected_net_value").alias("best_scenario_label"),
        F.max("expected_net_value").alias("best_scenario_net_value"),
    )


def top_decile_value(actions: DataFrame) -> DataFrame:
    """Compute the net value of the top priority decile, overall and for each slicer value.

    All ties at the boundary are included. The decile is empty for fewer than ten customers.
    """
    slicer_map = F.create_map(
        F.lit(ALL),
        F.lit(ALL),
        *(expr for name in SLICERS for expr in (F.lit(name), F.col(name))),
    )
    group_keys = ("slicer", "slicer_value")
    level_totals = (
        actions.select(
            F.explode(slicer_map).alias(*group_keys),
            priority_key(),
            "expected_net_value",
        )
        .groupBy(*group_keys, "level")
        .agg(F.count("*").alias("tied"), F.sum("expected_net_value").alias("value"))
    )
    ranked = with_running_totals(
        level_totals, [F.desc("level")], {"tied": F.col("tied")}, group_keys
    )
    in_top_decile = F.col("running_tied") - F.col("tied") < F.floor(
        F.col("all_tied") / 10
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("tied").alias("customers"),
        total(F.when(in_top_decile, F.col("tied"))).alias("customers_selected"),
        total(F.when(in_top_decile, F.col("value"))).alias("top_decile_net_value"),
    )


def _scenario_name() -> Column:
    return F.format_string("Top %d%%", "percent").alias("scenario")
