"""Jobs that build reports from a run's outputs or from historical raw feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings
from stayline.operators.budgets import budget_plan, budget_worklist
from stayline.operators.dashboard import SLICERS, action_mix
from stayline.operators.grades import HIGH_RETURN, HIGH_VALUE, with_grades
from stayline.operators.history import health_history, with_follow_up
from stayline.operators.planner import (
    sliced_budgets,
    rank_priorities_by_selection,
    sliced_worklists,
)
from stayline.operators.sentiment import union_texts
from stayline.operators.strategy import (
    analysis_view,
    executive_summary,
    strategic_summary,
    with_tier,
)
from stayline.operators.warning_words import warning_words
from stayline.sources.inputs import Feeds
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.store import TableStore


def analyse_decisions(outputs: TableStore, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the tier, budget and action reports to ``outputs``; return the top result of each."""
    tables = outputs.read_all("customer_actions", "customer_value", "features")
    customers = materialize(analysis_view(*tables))
    graded_df = with_grades(customers, HIGH_VALUE, HIGH_RETURN, settings=settings)
    reports = outputs.write_all(
        {
            "strategic_summary": strategic_summary(
                with_tier(graded_df, settings.actions)
            ),
            "budget_plan": budget_plan(customers, settings.campaigns.budgets),
            "action_mix": action_mix(customers),
        }
    )
    return executive_summary(*reports.values())


def write_contact_list(
    actions: DataFrame, target: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the retention team's contact list in priority order."""
    worklist = budget_worklist(actions, settings.campaigns.budgets)
    return target.write("budget_worklist", worklist.orderBy("position"))


def plan_sliced_budgets(
    outputs: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the worklist and ``sliced_budgets`` for each slicer selection to ``outputs``."""
    actions = outputs.read("customer_actions")
    with scratch_scope(outputs.spark):
        priority_levels = materialize(rank_priorities_by_selection(actions))
        sort_cols = (*SLICERS, "priority_rank", "customer_id")
        tables = {
            "sliced_worklists": sliced_worklists(actions, priority_levels).orderBy(
                *sort_cols
            ),
            "sliced_budgets": sliced_budgets(
                priority_levels, settings.campaigns.slider_budgets
            ),
        }
        return outputs.write_all(tables)["sliced_budgets"]


def find_warning_words(
    feeds: Feeds, snapshot: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the association between words buyers used up to ``snapshot`` and later lapses."""
    snapshot_feeds = feeds.dated_through(snapshot)
    buyers = snapshot_feeds.purchases.select(
        "customer_id", F.lit(snapshot).alias("snapshot_date")
    )
    outcomes = with_follow_up(buyers.distinct(), feeds.purchases, [snapshot])
    return warning_words(
        union_texts(snapshot_feeds.tickets, snapshot_feeds.mentions),
        outcomes,
        settings.sentiment,
    )


def backfill_history(
    feeds: Feeds,
    target: TableStore,
    snapshots: Sequence[dt.date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite only the health history partitions for ``snapshots``; return the full table."""
    history = health_history(feeds, snapshots, settings)
    return target.write("health_history", history, only_partitions_of="snapshot_date")
