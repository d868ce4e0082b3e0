"""Intervention planner tables for every combination of dashboard slicer values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS
from stayline.functions.numeric import zero_if_null, total
from stayline.operators.campaigns import priority_key
from stayline.operators.dashboard import ALL, SLICERS
from stayline.operators.joins import compute_salt_counts, salted_join
from stayline.operators.ranking import with_running_totals


def rank_priorities_by_selection(actions: DataFrame) -> DataFrame:
    """Rank priority levels per selection, with the ``tied`` customer count and cumulative cost.

    A selection has one value, or "All", for each slicer, and is ranked independently. Tied
    customers are pre-aggregated into one row before being exploded into selections or sorted.
    """
    sum_inputs = {
        "tied": F.lit(1),
        "cost": "final_action_cost",
        "value": "expected_net_value",
    }
    pre_aggregated = actions.groupBy(*SLICERS, priority_key()).agg(
        *(F.sum(column).alias(name) for name, column in sum_inputs.items())
    )
    grouped = _expand_slicer_selections(pre_aggregated).groupBy(*SLICERS, "level")
    level_totals = grouped.agg(*(F.sum(name).alias(name) for name in sum_inputs))
    measures = {"tied": F.col("tied"), "cost": F.col("cost")}
    return with_running_totals(
        level_totals, [F.desc("level")], measures, SLICERS
    ).select(
        *level_totals.columns,
        (F.col("running_tied") - F.col("tied") + 1).alias("priority_rank"),
        F.col("running_cost").alias("cumulative_cost"),
        F.col("all_tied").alias("customers"),
    )


def sliced_budgets(
    ranked_levels: DataFrame, budgets: Sequence[int] = DEFAULTS.campaigns.slider_budgets
) -> DataFrame:
    """Summarise targeted customers and top-decile value for each selection and budget.

    Takes the output of ``rank_priorities_by_selection``. Each selection gets the full budget. Tied
    customers are either all targeted or all excluded.
    """
    rank = F.col("priority_rank")
    cumulative_cost = F.col("cumulative_cost")
    within_budget = cumulative_cost <= F.col("budget")
    in_top_decile = rank <= F.floor(F.col("customers") / 10)
    exploded_budgets = F.explode(F.lit(sorted(set(budgets))).cast("array<bigint>"))
    candidates = ranked_levels.where(
        (cumulative_cost <= max(budgets)) | in_top_decile | (rank == 1)
    )
    return (
        candidates.withColumn("budget", exploded_budgets)
        .groupBy(*SLICERS, "budget", "customers")
        .agg(
            total(F.when(within_budget, F.col("tied"))).alias("customers_targeted"),
            total(F.when(within_budget, F.col("cost"))).alias("total_action_cost"),
            total(F.when(within_budget, F.col("value"))).alias("targeted_net_value"),
            zero_if_null(F.max(F.when(within_budget, rank))).alias("last_rank"),
            total(F.when(in_top_decile, F.col("tied"))).alias("top_decile_customers"),
            total(F.when(in_top_decile, F.col("value"))).alias("top_decile_net_value"),
        )
    )


def sliced_worklists(actions: DataFrame, ranked_levels: DataFrame) -> DataFrame:
    """Return one row per customer and matching selection, with its rank and cumulative cost."""
    join_key = F.to_json(F.struct(*SLICERS, "level")).alias("place")
    ranks = ranked_levels.select(join_key, "tied", "priority_rank", "cumulative_cost")
    detail_columns = (
        "customer_id",
        "priority_score",
        "final_action_cost",
        "expected_net_value",
    )
    expanded = _expand_slicer_selections(
        actions.select(*SLICERS, *detail_columns, priority_key())
    )
    salt_counts = compute_salt_counts(ranks, "place", "tied")
    ranked = salted_join(
        expanded.select("*", join_key), ranks, "place", salt_counts, "customer_id"
    )
    return ranked.select(*SLICERS, "priority_rank", *detail_columns, "cumulative_cost")


def _expand_slicer_selections(df: DataFrame) -> DataFrame:
    for slicer in SLICERS:
        df = df.withColumn(slicer, F.explode(F.array(slicer, F.lit(ALL))))
    return df
