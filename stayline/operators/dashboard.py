"""Tables for the dashboard's cards, charts and slicers."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import AT_RISK, CONFIDENCE_LEVELS, CRITICAL, HIGH
from stayline.functions.numeric import safe_divide, total
from stayline.operators.joins import join_customer_tables
from stayline.operators.ranking import with_report_rank

ALL = "All"
SLICERS = ("health_segment", "score_confidence", "next_best_action")
VIEW_COLUMNS = (
    "customer_id",
    "health_score",
    "health_segment",
    "churn_probability",
    "sentiment_mean",
    "score_confidence",
    "retention_uplift_prob",
    "intervention_cost",
    "expected_clv_saved",
    "expected_net_value",
    "next_best_action",
    "final_action_cost",
    "priority_score",
    "total_spend",
    "purchases",
)


def customer_view(
    customers: DataFrame,
    *related_tables: DataFrame,
    segments: Collection[str] | None = None,
    confidence_levels: Collection[str] | None = None,
    actions: Collection[str] | None = None,
) -> DataFrame:
    """Join health, value, action and spend per customer, and apply the given slicer filters.

    Pass one wide table, or the health table followed by the value, action and spend tables.
    """
    view = join_customer_tables(customers, *related_tables).select(*VIEW_COLUMNS)
    for slicer, selected_values in zip(SLICERS, (segments, confidence_levels, actions)):
        if selected_values is not None:
            view = view.where(F.col(slicer).isin(list(selected_values)))
    return view


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """Compute the twelve dashboard KPIs for every slicer combination with matching customers.

    Costs use ``intervention_cost``, since that is the cost deducted to get net value.
    """
    segment = F.col("health_segment")
    net_value = F.col("expected_net_value")
    totals = _cube(
        view,
        SLICERS,
        total_customers=F.count("*"),
        score_sum=F.sum("health_score"),
        at_risk_customers=F.count_if(segment == AT_RISK),
        critical_customers=F.count_if(segment == CRITICAL),
        saved_customers=F.count_if(net_value > 0),
        expected_net_value=F.sum(net_value),
        expected_clv_saved=F.sum("expected_clv_saved"),
        total_action_cost=F.sum("intervention_cost"),
        high_confidence_net_value=F.sum(
            F.when(F.col("score_confidence") == HIGH, net_value)
        ),
    )
    return totals.select(
        *SLICERS,
        "total_customers",
        safe_divide("score_sum", "total_customers").alias("avg_health_score"),
        "at_risk_customers",
        "critical_customers",
        safe_divide("at_risk_customers", "total_customers").alias("at_risk_share"),
        safe_divide("critical_customers", "total_customers").alias("critical_share"),
        "expected_net_value",
        "expected_clv_saved",
        "total_action_cost",
        safe_divide("expected_net_value", "total_action_cost").alias("campaign_roi"),
        safe_divide("total_action_cost", "saved_customers").alias(
            "cost_per_saved_customer"
        ),
        "high_confidence_net_value",
    )


def value_decomposition(actions: DataFrame) -> DataFrame:
    """Aggregate net value by every subset of segment, confidence, action and risk driver."""
    return _cube(
        actions,
        (*SLICERS, "top_driver"),
        customers=F.count("*"),
        total_expected_net_value=F.sum("expected_net_value"),
    )


def portfolio_kpis(customer_values: DataFrame) -> DataFrame:
    """Compute portfolio-wide value KPIs. Average ROI is a mean of ratios, not a ratio of totals."""
    return customer_values.agg(
        F.count("customer_id").alias("total_customers"),
        total("expected_clv_saved").alias("expected_clv_saved"),
        total("expected_net_value").alias("expected_net_value"),
        F.avg("expected_roi").alias("avg_expected_roi"),
    )


def segment_counts(health: DataFrame) -> DataFrame:
    """Return the customer count and share per health segment, largest segment first."""
    counts = health.groupBy("health_segment").agg(F.count("*").alias("customers"))
    total_customers = health.agg(F.count("*")).scalar()
    shares = counts.withColumn("share", F.col("customers") / total_customers)
    return with_report_rank(shares, "customers", "health_segment")


def action_mix(actions: DataFrame) -> DataFrame:
    """Return the customer count, net value and mean ROI per action, highest net value first."""
    action_summary = actions.groupBy("next_best_action").agg(
        F.count("*").alias("customers"),
        F.sum("expected_net_value").alias("total_expected_net_value"),
        F.avg("expected_roi").alias("avg_expected_roi"),
    )
    return with_report_rank(
        action_summary, "total_expected_net_value", "next_best_action"
    )


def confidence_matrix(customer_values: DataFrame, group_col: str) -> DataFrame:
    """Pivot mean net value per ``group_col`` on confidence level. Empty cells are null."""
    return (
        customer_values.select(
            group_col, F.lower("score_confidence").alias("level"), "expected_net_value"
        )
        .groupBy(group_col)
        .pivot("level", [level.lower() for level in CONFIDENCE_LEVELS])
        .avg("expected_net_value")
    )


def _cube(customers: DataFrame, keys: Sequence[str], /, **metrics: Column) -> DataFrame:
    """Compute additive aggregates for every subset of ``keys``, with "All" for rolled-up keys.

    ``cube`` replicates each input row once per grouping set, so the input is pre-aggregated.
    """
    pre_aggregated = customers.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    level = (len(keys) - F.bit_count(F.grouping_id())).alias("level")
    cube = pre_aggregated.cube(*keys).agg(
        level, *(total(name).alias(name) for name in metrics)
    )
    return cube.fillna(ALL, list(keys))
