"""Incrementally update stored tables from new batches and runs, without reprocessing history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import InvalidInputError
from stayline.operators.merges import batch_entries, merge_actions
from stayline.operators.rfm import rfm_from_totals
from stayline.operators.totals import customer_totals
from stayline.sources.inputs import Feeds
from stayline.sources.live import LiveTable, LiveTotals

RFM_TOTALS = "rfm_totals"
ACTION_LIST = "action_list"


def open_totals_table(spark: SparkSession, folder: str) -> LiveTotals:
    """Open the per-customer totals table stored in ``folder``."""
    return LiveTotals(spark, folder, RFM_TOTALS, customer_totals)


def upsert_batch(totals: LiveTotals, batch: Feeds, batch_id: int) -> None:
    """Merge a batch of raw rows into the stored totals. Idempotent for a given ``batch_id``."""
    totals.add(batch_id, batch_entries(batch, batch_id))


def current_rfm(totals: LiveTotals, reference_date: dt.date) -> DataFrame:
    """Return ``rfm_base`` over all applied batches, with each customer's first and last batch."""
    return rfm_from_totals(totals.read(), reference_date, "first_batch", "last_batch")


def upsert_action_list(
    action_list: LiveTable, actions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Idempotently upsert the actions for ``run_date`` into the stored list and return the list."""
    batch_id = run_date.toordinal()
    latest_batch_id = action_list.latest_batch()
    if (
        latest_batch_id is not None
        and batch_id < latest_batch_id
        and not action_list.has_applied(batch_id)
    ):
        latest_date = dt.date.fromordinal(latest_batch_id)
        raise InvalidInputError(
            f"The run of {run_date} is older than the list of {latest_date}"
        )
    return action_list.apply(
        batch_id, lambda existing_df: merge_actions(existing_df, actions, run_date)
    )
