"""Scheduled retention pipeline that reuses a saved churn model until its features drift."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings
from stayline.errors import InvalidInputError
from stayline.models.churn import ChurnModel, select_model
from stayline.models.drift import SHIFTED_FROM, compute_feature_drift
from stayline.models.evaluation import PROBABILITY
from stayline.operators.joins import join_customer_tables
from stayline.plans import stages
from stayline.plans.retention import publish_outputs, run_stages
from stayline.plans.stages import Run
from stayline.sources import files
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.small import measure
from stayline.sources.store import TableStore

log = logging.getLogger(__name__)

MODELS_FOLDER = "models"
ACTION_HISTORY = "action_history"
DRIFT_REPORTS = "drift_reports"
DRIFT_BASELINE = "drift_baseline"
_MODEL_REPORTS = ("model_metrics", "feature_importance")


def run_on_schedule(
    input_folder: str,
    outputs: TableStore,
    run_date: dt.date,
    settings: Settings = DEFAULTS,
    retrain_threshold: float = SHIFTED_FROM,
) -> DataFrame:
    """Run the pipeline on rows dated through ``run_date``, publish, and return the manifest.

    Models are trained only if no saved version exists, or if any feature's population stability
    index (PSI) against that version's training baseline is at least ``retrain_threshold``. Each
    version is kept in ``models/<date>`` with its metrics and baseline. ``drift_reports`` and
    ``action_history`` are partitioned by run date. Rerunning the latest date is idempotent.
    """
    latest = (outputs.notes(ACTION_HISTORY) or {}).get("run_date", "")
    if run_date.isoformat() < latest:
        raise InvalidInputError(
            f"The run of {run_date} is older than the published one, {latest}"
        )
    run = Run(input_folder, outputs, run_date, settings, dated_through=run_date)
    with scratch_scope(outputs.spark):
        run_stages(run, through="customer_features")
        trained_on = _find_latest_version(outputs, before=run_date)
        max_psi = trained_on and _report_drift(
            run, _get_version_store(outputs, trained_on)
        )
        if trained_on is None or max_psi >= retrain_threshold:
            trained_on = run_date
            _train_model_version(run, _get_version_store(outputs, run_date))
        log.info("Drift is %s; scoring with the model of %s", max_psi, trained_on)
        _score_with_version(run, _get_version_store(outputs, trained_on))
        stages.build_decisions(run)
        stages.build_campaign_scenarios(run)
        actions, features = outputs.read_all("customer_actions", "features")
        history = join_customer_tables(
            actions, features.select("customer_id", "churned")
        ).withColumns(
            {"trained_on": F.lit(trained_on), "max_psi": F.lit(max_psi).cast("double")}
        )
        _write_run_partition(run, ACTION_HISTORY, history)
        return publish_outputs(run)


def _get_version_store(outputs: TableStore, version_date: dt.date) -> TableStore:
    return TableStore(
        outputs.spark,
        files.join(outputs.folder, MODELS_FOLDER, version_date.isoformat()),
    )


def _find_latest_version(outputs: TableStore, before: dt.date) -> dt.date | None:
    folder = files.join(outputs.folder, MODELS_FOLDER)
    names = (
        files.list_directory(outputs.spark, folder)
        if files.exists(outputs.spark, folder)
        else []
    )
    earlier_dates = (
        day for day in map(dt.date.fromisoformat, reversed(names)) if day < before
    )
    return next(
        (
            day
            for day in earlier_dates
            if _get_version_store(outputs, day).notes(DRIFT_BASELINE)
        ),
        None,
    )


def _write_run_partition(run: Run, name: str, df: DataFrame) -> None:
    partition_df = df.select(F.lit(run.reference_date).alias("run_date"), "*")
    run.store.write(
        name, partition_df, "run_date", run_date=run.reference_date.isoformat()
    )


def _report_drift(run: Run, version_store: TableStore) -> float:
    """Write the per-feature drift report and return the maximum PSI."""
    baseline = version_store.read(DRIFT_BASELINE)
    current = run.store.read("features")
    report = materialize(
        compute_feature_drift(baseline, current, run.settings.models.inputs)
    )
    _write_run_partition(run, DRIFT_REPORTS, report)
    return measure(report, largest=F.max("stability_index")).largest


def _train_model_version(run: Run, version_store: TableStore) -> None:
    """Train and save a version unless its baseline, written last as a commit marker, exists."""
    if version_store.notes(DRIFT_BASELINE):
        return
    features = run.store.read("features")
    model_settings = run.settings.models
    selection = select_model(features, model_settings)
    folder = f"model-{uuid.uuid4().hex[:8]}"
    selection.model.save(files.join(version_store.folder, folder))
    reports = (selection.metrics.coalesce(1), selection.importance.coalesce(1))
    version_store.write_all(dict(zip(_MODEL_REPORTS, reports)))
    version_store.write(
        DRIFT_BASELINE,
        features.select(*model_settings.inputs),
        model=folder,
        kind=selection.name,
    )


def _score_with_version(run: Run, version_store: TableStore) -> None:
    """Score with a saved model version and write the same tables as the training stage."""
    metadata = version_store.notes(DRIFT_BASELINE)
    model = ChurnModel.load(files.join(version_store.folder, metadata["model"]))
    predictions = model.score(run.store.read("features")).select(
        "customer_id",
        run.settings.models.label,
        PROBABILITY,
        F.lit(metadata["kind"]).alias("model"),
    )
    reports = dict(zip(_MODEL_REPORTS, version_store.read_all(*_MODEL_REPORTS)))
    run.save_all({"model_predictions": predictions, **reports})
