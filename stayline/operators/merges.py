"""Incremental updates and upserts for stored customer tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.rules import first_match
from stayline.operators.rfm import rfm_entries
from stayline.sources.inputs import Feeds


def batch_entries(batch: Feeds, batch_id: int) -> DataFrame:
    """Return a batch's RFM entries, tagged to track each customer's first and last batch.

    Customers with only tickets or mentions are included, so their texts count once they purchase.
    """
    batch_columns = {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
    return rfm_entries(batch).withColumns(batch_columns)


def merge_actions(
    stored: DataFrame | None, actions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Upsert a run's actions into the stored actions, marking each as new, changed or unchanged.

    ``action_since`` is the date of the run that first assigned a customer's current action. Stored
    rows for customers missing from this run are preserved as is.
    """
    incoming = actions.select(
        "customer_id", "health_segment", "next_best_action", "priority_score"
    )
    if stored is None:
        null_string = F.lit(None).cast("string")
        return incoming.withColumns(
            {
                "previous_segment": null_string,
                "previous_action": null_string,
                "change_type": F.lit("new"),
                "action_since": F.lit(run_date),
            }
        )

    def pack_as_struct(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column != "customer_id"]
        return df.select("customer_id", F.struct(*value_columns).alias(struct_name))

    old, new = F.col("old"), F.col("new")
    is_unchanged = old["next_best_action"].eqNullSafe(new["next_best_action"])
    change_type = first_match(
        [(old.isNull(), "new"), (is_unchanged, "unchanged")], "changed"
    )
    updated_row = F.struct(
        "new.*",
        old["health_segment"].alias("previous_segment"),
        old["next_best_action"].alias("previous_action"),
        change_type.alias("change_type"),
        F.coalesce(F.when(is_unchanged, old["action_since"]), F.lit(run_date)).alias(
            "action_since"
        ),
    )
    return (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(incoming, "new"), "customer_id", "full")
        .select(
            "customer_id", F.when(new.isNull(), old).otherwise(updated_row).alias("row")
        )
        .select("customer_id", "row.*")
    )
