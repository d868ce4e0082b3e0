"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import datetime as dt
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from stayline.config import DEFAULTS, Settings, apply_overrides
from stayline.errors import InvalidInputError, MissingTableError
from stayline.functions.dates import TIME_FORMATS
from stayline.operators.history import month_starts
from stayline.operators.sentiment import Scorer
from stayline.plans import (
    analysis,
    incremental,
    ingest,
    learning,
    publish,
    quality,
    scoring,
)
from stayline.plans.retention import run_retention
from stayline.plans.schedule import run_on_schedule
from stayline.plans.stages import STAGES, Run
from stayline.plans.texts import score_with_transformer
from stayline.queries.catalog import catalog
from stayline.session import build_session
from stayline.sources.inputs import (
    read_feeds,
    read_message_log,
    read_risk_scores,
    read_table,
)
from stayline.sources.live import LiveTable
from stayline.sources.schemas import UPLOADS
from stayline.sources.store import TableStore
from stayline.streaming import aggregates, events
from stayline.streaming.runner import Streams

STREAMS = (
    "intake",
    "rfm",
    "sentiment",
    "rolling-sentiment",
    "health",
    "alerts",
    "escalations",
)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run all stages on the raw tables and publish the dashboard tables."""
    run_retention(
        _run(spark, args), resume=args.resume, export_format=args.format
    ).show()


def scheduled_run(spark: SparkSession, args: Namespace) -> None:
    """Run and publish with the saved churn model, retraining only on feature drift."""
    output_store = TableStore(spark, args.output)
    run_on_schedule(args.input, output_store, args.reference_date, args.settings).show()


def stage(spark: SparkSession, args: Namespace) -> None:
    """Run a single stage on the raw tables or the saved outputs of upstream stages."""
    STAGES[args.stage].job(_run(spark, args))


def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate the three CSV sources in a directory and write them to the raw tables."""
    ingest.ingest_csv_files(args.input, TableStore(spark, args.output)).show()


def load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load valid uploads from csv_uploads into the raw tables and quarantine the rest."""
    ingest.load_uploads(
        read_table(spark, args.input, UPLOADS), TableStore(spark, args.output)
    )


def adapt_messages(spark: SparkSession, args: Namespace) -> None:
    """Convert a support message log (a CSV or Parquet path) into the raw tables."""
    message_log = read_message_log(spark, args.input)
    output_store = TableStore(spark, args.output)
    ingest.adapt_message_log(
        message_log, output_store, args.seed, args.time_format
    ).show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables from a run's saved outputs."""
    export_store = TableStore(spark, args.to, args.format)
    publish.publish_run(args.input, TableStore(spark, args.output), export_store).show()


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the release checks on a run's saved outputs and fail if any check fails."""
    report = quality.check_outputs(
        args.input, TableStore(spark, args.output), args.settings
    )
    report.show(truncate=False)
    if failed_count := report.where("NOT passed").count():
        raise InvalidInputError(f"{failed_count} of the release checks failed")


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the tier, budget and action reports and the contact list alongside a run's outputs."""
    output_store = TableStore(spark, args.output)
    analysis.write_contact_list(
        output_store.read("customer_actions"), output_store, args.settings
    )
    analysis.analyse_decisions(output_store, args.settings).show(
        truncate=False, vertical=True
    )


def plan_budgets(spark: SparkSession, args: Namespace) -> None:
    """Write the budget slider data and worklists for every combination of dashboard slicers."""
    analysis.plan_sliced_budgets(TableStore(spark, args.output), args.settings)


def history(spark: SparkSession, args: Namespace) -> None:
    """Backfill monthly customer health snapshots up to the month of the reference date."""
    snapshots = month_starts(args.reference_date, args.months)
    output_store = TableStore(spark, args.output)
    analysis.backfill_history(
        read_feeds(spark, args.input), output_store, snapshots, args.settings
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a numbered batch of raw rows into the per-customer totals table."""
    totals = incremental.open_totals_table(spark, args.output)
    incremental.upsert_batch(totals, read_feeds(spark, args.input), args.batch)


def merge_actions(spark: SparkSession, args: Namespace) -> None:
    """Upsert the saved actions from the reference date's run into the team's action list."""
    actions = TableStore(spark, args.output).read("customer_actions")
    action_list = LiveTable(spark, args.to, incremental.ACTION_LIST)
    incremental.upsert_action_list(action_list, actions, args.reference_date)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a churn model on a customer snapshot as of the reference date and save it."""
    feeds = read_feeds(spark, args.input)
    model_store = TableStore(spark, args.models)
    learning.train_on_snapshot(feeds, args.reference_date, model_store, args.settings)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a run's features with a saved model and write model_predictions."""
    output_store = TableStore(spark, args.output)
    model_store = TableStore(spark, args.models)
    learning.score_with_stored_model(
        output_store.read("features"), model_store, output_store
    )


def score_texts(spark: SparkSession, args: Namespace) -> None:
    """Score every ticket and mention with a transformer classifier and write the results."""
    output_store = TableStore(spark, args.output)
    score_with_transformer(args.input, args.model, output_store, args.positive_label)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job indefinitely with --interval, otherwise until it has caught up."""
    context = Streams(spark, args.input, args.output, args.interval)
    as_of = args.reference_date
    settings = args.settings
    rules = args.settings.sentiment
    launchers = {
        "intake": lambda: events.start_message_intake(context, rules),
        "rfm": lambda: aggregates.start_rfm(context),
        "sentiment": lambda: aggregates.start_customer_sentiment(context, rules),
        "rolling-sentiment": lambda: aggregates.start_rolling_sentiment(context, rules),
        "health": lambda: aggregates.start_health(
            context, read_risk_scores(spark, args.input), as_of, settings
        ),
        "alerts": lambda: events.start_ticket_alerts(
            context,
            scoring.build_features(read_feeds(spark, args.input), as_of, settings),
            settings,
        ),
        "escalations": lambda: events.start_ticket_escalations(context, rules=rules),
    }
    launchers[args.stream]().awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result to a table of the same name."""
    result = catalog()[args.query](spark, args.input)
    TableStore(spark, args.output, args.format).write(args.query, result).show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 after reporting missing or invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (MissingTableError, InvalidInputError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: Namespace) -> Run:
    return Run(
        args.input,
        TableStore(spark, args.output),
        args.reference_date,
        args.settings,
        train=not args.supplied_scores,
        scorer=_load_scorer(spark, args),
        received_before=args.received_before,
    )


def _load_scorer(spark: SparkSession, args: Namespace) -> Scorer | None:
    if args.sentiment == "keywords":
        return None
    if args.sentiment == "weights":
        return scoring.load_token_scorer_with_fallback(spark, args.input, args.settings)
    return scoring.load_transformer_with_fallback(
        spark, args.sentiment, args.settings, args.positive_label
    )


def _settings(path: str) -> Settings:
    try:
        return apply_overrides(
            DEFAULTS, json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


_DATE_ARG_OPTIONS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TODAY = dt.datetime.now(dt.timezone.utc).date()
_ARGUMENTS = {
    "stage": {"choices": STAGES},
    "stream": {"choices": STREAMS},
    "query": {"choices": catalog(), "metavar": "NAME", "help": "one of: %(choices)s"},
    "--input": {"required": True, "help": "where the input tables are"},
    "--output": {"required": True, "help": "folder of the job's or the run's tables"},
    "--to": {"required": True, "help": "folder to write to"},
    "--models": {"required": True, "help": "folder of the stored churn model"},
    "--reference-date": {
        **_DATE_ARG_OPTIONS,
        "default": _TODAY,
        "help": "recency counts to it; default today",
    },
    "--received-before": {
        **_DATE_ARG_OPTIONS,
        "help": "ignore raw rows that arrived on or after this day",
    },
    "--settings": {
        "type": _settings,
        "default": DEFAULTS,
        "help": "JSON file of changed rules",
    },
    "--supplied-scores": {
        "action": "store_true",
        "help": "use risk_scores instead of training",
    },
    "--sentiment": {
        "default": "keywords",
        "help": "keywords, weights, or an ONNX model's folder",
    },
    "--model": {
        "required": True,
        "help": "folder of a sentiment classifier exported to ONNX",
    },
    "--positive-label": {
        "help": "which of an ONNX model's two labels is the positive one"
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that the last run finished",
    },
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--time-format": {
        "choices": TIME_FORMATS,
        "default": "log",
        "help": "how times are written",
    },
    "--seed": {"type": int, "default": DEFAULTS.models.seed},
    "--months": {"type": int, "default": 12},
    "--batch": {"type": int, "required": True, "help": "the batch's number"},
    "--interval": {"help": 'time between batches, such as "10 minutes"'},
}
_PATH_ARGS = ("--input", "--output")
_CONFIG_ARGS = ("--reference-date", "--settings")
_SCORING_ARGS = ("--sentiment", "--positive-label")
_RUN_ARGS = (
    *_PATH_ARGS,
    *_CONFIG_ARGS,
    "--supplied-scores",
    "--received-before",
    *_SCORING_ARGS,
)
_COMMANDS = {
    run: (*_RUN_ARGS, "--resume", "--format"),
    scheduled_run: (*_PATH_ARGS, *_CONFIG_ARGS),
    stage: ("stage", *_RUN_ARGS),
    ingest_csv: _PATH_ARGS,
    load_uploads: _PATH_ARGS,
    adapt_messages: (*_PATH_ARGS, "--seed", "--time-format"),
    export: (*_PATH_ARGS, "--to", "--format"),
    check: (*_PATH_ARGS, "--settings"),
    analyse: ("--output", "--settings"),
    plan_budgets: ("--output", "--settings"),
    history: (*_PATH_ARGS, *_CONFIG_ARGS, "--months"),
    upsert: (*_PATH_ARGS, "--batch"),
    merge_actions: ("--output", "--to", "--reference-date"),
    train: ("--input", "--models", *_CONFIG_ARGS),
    score: ("--output", "--models"),
    score_texts: (*_PATH_ARGS, "--model", "--positive-label"),
    stream: ("stream", *_PATH_ARGS, *_CONFIG_ARGS, "--interval"),
    query: ("query", *_PATH_ARGS, "--format"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "stayline", description="Customer retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
