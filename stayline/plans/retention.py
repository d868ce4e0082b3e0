"""End-to-end pipeline: run all stages in order and publish, from any of the three input types."""

from __future__ import annotations

import itertools
import logging
import uuid
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.operators.totals import union_tables
from stayline.plans.ingest import adapt_message_log, load_uploads
from stayline.plans.publish import compute_control_totals, publish_run
from stayline.plans.stages import FUSED_STAGES, STAGES, Run, stage_names
from stayline.sources import files
from stayline.sources.scratch import scratch_scope
from stayline.sources.store import TableStore

log = logging.getLogger(__name__)

EXPORT_FOLDER = "export"
RUN_FILE = "_run.json"

# The control total column of each stage's first output, used to detect lost or duplicated rows.
CONTROL_COLUMNS = {
    "rfm_base": "monetary_total",
    "customer_sentiment": "sentiment_mean",
    "customer_features": "clv",
    "train_and_score": "roc_auc",
    "health_scores": "health_score",
    "customer_value": "expected_net_value",
    "customer_actions": "priority_score",
    "campaign_scenarios": "total_action_cost",
    "evaluate_risk_scores": "roc_auc",
}


def run_retention(
    run: Run, resume: bool = False, export_format: str = "parquet"
) -> DataFrame:
    """Run every stage on the raw tables, publish the outputs and return the manifest."""
    run_stages(run, resume=resume)
    return publish_outputs(run, export_format)


def publish_outputs(run: Run, export_format: str = "parquet") -> DataFrame:
    """Publish a completed run to the export subfolder of its outputs and return the manifest."""
    export = TableStore(
        run.store.spark, files.join(run.store.folder, EXPORT_FOLDER), export_format
    )
    return publish_run(run.input_folder, run.store, export)


def run_from_uploads(uploads: DataFrame, run: Run) -> DataFrame:
    """Load the valid CSV deliveries into the run's raw tables, then run the full pipeline."""
    load_uploads(uploads, TableStore(run.store.spark, run.input_folder))
    return run_retention(run)


def run_from_messages(message_log: DataFrame, run: Run) -> DataFrame:
    """Derive the run's raw tables from a support message log, then run the full pipeline."""
    raw_store = TableStore(run.store.spark, run.input_folder)
    adapt_message_log(message_log, raw_store, run.settings.models.seed)
    return run_retention(run)


def run_stages(run: Run, through: str | None = None, resume: bool = False) -> None:
    """Run the stages in order. With ``resume``, start at the last run's first incomplete stage.

    Outputs are tagged with their run ID, so a stale table from an earlier run is not mistaken for
    a completed stage.
    """
    run = replace(run, notes=_begin_attempt(run, resume))

    def is_finished(name: str) -> bool:
        output_metadata = [
            run.store.notes(table) or {} for table in STAGES[name].outputs
        ]
        return all(
            metadata.get("run_id") == run.notes["run_id"]
            for metadata in output_metadata
        )

    pending = list(itertools.dropwhile(is_finished, stage_names(run, through)))
    log.info(
        "Attempt %d runs: %s", run.notes["attempt"], ", ".join(pending) or "nothing"
    )
    while pending:
        jobs = {**FUSED_STAGES, (pending[0],): STAGES[pending[0]].job}
        stage_group = next(
            names for names in jobs if list(names) == pending[: len(names)]
        )
        with scratch_scope(run.store.spark):
            jobs[stage_group](run)
        del pending[: len(stage_group)]


def stage_report(run: Run, through: str | None = None) -> DataFrame:
    """Report each stage's output row count and control total, and the attempt that wrote it."""

    def summarize_stage(position: int, name: str) -> DataFrame:
        table = STAGES[name].outputs[0]
        return compute_control_totals(
            run.store.read(table), CONTROL_COLUMNS[name]
        ).select(
            F.lit(name).alias("stage"),
            F.lit(position).alias("position"),
            F.lit(run.store.notes(table).get("attempt")).cast("int").alias("attempt"),
            "*",
        )

    return union_tables(
        *itertools.starmap(
            summarize_stage, enumerate(stage_names(run, through), start=1)
        )
    )


def _begin_attempt(run: Run, resume: bool) -> dict[str, Any]:
    """Record a new run, or increment the previous run's attempt number when resuming."""
    path = files.join(run.store.folder, RUN_FILE)
    parameters = {
        "input_folder": files.join(run.input_folder),
        "reference_date": run.reference_date.isoformat(),
        **run.limits,
        "settings": repr(run.settings),
        "train": run.train,
        "scorer": run.text_scorer().engine,
    }
    attempt = {"run_id": uuid.uuid4().hex, "attempt": 1}
    if resume and (previous_run := files.read_json(run.store.spark, path)):
        changed = [
            name
            for name, value in parameters.items()
            if previous_run.get(name) != value
        ]
        if changed:
            raise InvalidInputError(
                f"Cannot resume a run that had another {', '.join(changed)}"
            )
        attempt = {
            "run_id": previous_run["run_id"],
            "attempt": previous_run["attempt"] + 1,
        }
    files.write_json(run.store.spark, path, {**attempt, **parameters})
    return attempt
