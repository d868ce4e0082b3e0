"""Publish the seven tables that the dashboard loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.functions.numeric import finite_or_null, total
from stayline.operators.rfm import transactions_summary
from stayline.operators.totals import union_tables
from stayline.sources.inputs import read_table, filter_by_cutoffs
from stayline.sources.schemas import PURCHASES
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.small import collect_at_most, measure, create_small_dataframe
from stayline.sources.store import TableStore

# Maps each dashboard table name to the stage output it is copied from.
COPIED_TABLES = {
    "HealthScores": "health_scores",
    "Features": "features",
    "ModelMetrics": "model_metrics",
    "CustomerValue": "customer_value",
    "CustomerActions": "customer_actions",
    "CampaignScenarios": "campaign_scenarios",
}
# The control total column of each published table, which consumers can use to reconcile a load.
CONTROL_COLUMNS = {
    "HealthScores": "health_score",
    "Features": "clv",
    "ModelMetrics": "roc_auc",
    "CustomerValue": "expected_net_value",
    "CustomerActions": "final_action_cost",
    "CampaignScenarios": "expected_net_value",
    "TransactionsSummary": "total_spend",
}


def publish_run(
    input_folder: str, outputs: TableStore, export: TableStore
) -> DataFrame:
    """Overwrite the export with a run's outputs and return its manifest.

    The previous export is left unchanged if an input is missing, the purchases do not match the
    run, or a write fails.
    """
    tables = dict(zip(COPIED_TABLES, outputs.read_all(*COPIED_TABLES.values())))
    tables["ModelMetrics"] = tables["ModelMetrics"].drop("is_best")
    with scratch_scope(export.spark):
        export.write_all(
            {
                **tables,
                "TransactionsSummary": _load_customer_spend(input_folder, outputs),
            }
        )
    return manifest(export)


def manifest(export: TableStore) -> DataFrame:
    """Read the export and return each table's row count, column count and control total."""
    tables = dict(zip(CONTROL_COLUMNS, export.read_all(*CONTROL_COLUMNS)))
    values = union_tables(
        *(
            table.select(F.lit(name), CONTROL_COLUMNS[name]).toDF("table_name", "value")
            for name, table in tables.items()
        )
    )
    stats = collect_at_most(
        compute_control_totals(values, "value", "table_name"), len(tables)
    )
    stats_by_table = {
        name: (row_count, control_total) for name, row_count, control_total in stats
    }
    manifest_rows = []
    for name, table in tables.items():
        row_count, control_total = stats_by_table.get(name, (0, 0.0))
        manifest_rows.append((name, row_count, len(table.columns), control_total))
    schema = (
        "table_name string, row_count bigint, column_count int, control_total double"
    )
    return create_small_dataframe(export.spark, manifest_rows, schema)


def refresh_export(
    input_folder: str,
    outputs: TableStore,
    export: TableStore,
    previous_manifest: DataFrame | None = None,
) -> DataFrame:
    """Overwrite an existing export and compare row counts and control totals before and after.

    The existing export is read first, unless ``previous_manifest`` is provided.
    """

    def select_stats(manifest_df: DataFrame, suffix: str) -> DataFrame:
        return manifest_df.select(
            "table_name",
            F.col("row_count").alias(f"rows_{suffix}"),
            F.col("control_total").alias(f"total_{suffix}"),
        )

    before = select_stats(
        manifest(export) if previous_manifest is None else previous_manifest, "before"
    )
    after = select_stats(publish_run(input_folder, outputs, export), "after")
    return before.join(after, "table_name").select(
        "table_name",
        "rows_before",
        "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("row_change"),
        "total_before",
        "total_after",
    )


def compute_control_totals(table: DataFrame, column: str, *by: str) -> DataFrame:
    """Return ``row_count`` and ``control_total`` (sum of the column's finite values) per group."""
    return table.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        total(finite_or_null(F.col(column))).alias("control_total"),
    )


def _load_customer_spend(input_folder: str, outputs: TableStore) -> DataFrame:
    """Compute spend per customer from raw purchases, whose customers must exactly match the run's.

    Customer IDs are unique in both tables, so the XOR of their hashes is zero if the sets match.
    """
    purchases = read_table(outputs.spark, input_folder, PURCHASES)
    spend = materialize(
        transactions_summary(filter_by_cutoffs(purchases, outputs.notes("features")))
    )
    customer_ids = spend.select("customer_id").union(
        outputs.read("features").select("customer_id")
    )
    if measure(customer_ids, unpaired=F.bit_xor(F.xxhash64("customer_id"))).unpaired:
        raise InvalidInputError(
            f"The purchases in {input_folder} are not those of the run's customers. "
            "Run again, with received_before if the feed keeps growing."
        )
    return spend
