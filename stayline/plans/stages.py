"""Retention pipeline stages. Each reads raw or stored tables and overwrites its own outputs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, SEGMENTS, Settings
from stayline.errors import InvalidInputError
from stayline.models.churn import select_model
from stayline.models.evaluation import classification_metrics
from stayline.operators.actions import ACTION_COLUMNS, customer_actions
from stayline.operators.campaigns import campaign_scenarios
from stayline.operators.features import customer_features
from stayline.operators.health import (
    HEALTH_COLUMNS,
    health_scores,
    with_health,
    with_probabilities,
)
from stayline.operators.profiles import feed_entries
from stayline.operators.rfm import rfm_base, rfm_from_totals
from stayline.operators.sentiment import (
    Scorer,
    customer_sentiment,
    keyword_scorer,
    sentiment_from_totals,
    union_texts,
)
from stayline.operators.totals import customer_totals
from stayline.operators.value import VALUE_COLUMNS, customer_value, with_expected_value
from stayline.plans.scoring import plan_actions
from stayline.session import run_concurrently
from stayline.sources.inputs import (
    Feeds,
    read_risk_scores,
    read_tables,
    filter_by_cutoffs,
)
from stayline.sources.schemas import FEEDS, MENTIONS, RISK_SCORES, TICKETS, TableSpec
from stayline.sources.scratch import materialize
from stayline.sources.small import measure
from stayline.sources.store import TableStore

log = logging.getLogger(__name__)

# Tables that users read as ranked lists, mapped to the column they are sorted by (descending).
_SORT_COLUMNS = {
    "health_scores": "health_score",
    "customer_value": "expected_net_value",
    "customer_actions": "priority_score",
}


@dataclass(frozen=True)
class Run:
    """Configuration and I/O shared by the stages of one run.

    With ``train``, churn probabilities come from the best trained model; otherwise, from the
    ``risk_scores`` table in the input folder. ``received_before`` restricts the run to raw rows
    ingested before 00:00 UTC on that date, making it reproducible as the feeds grow.
    ``dated_through`` restricts it to events dated on or before that date. These cutoffs and the
    ``notes`` are recorded in the commit metadata of every output.
    """

    input_folder: str
    store: TableStore
    reference_date: dt.date
    settings: Settings = DEFAULTS
    train: bool = True
    scorer: Scorer | None = None
    received_before: dt.date | None = None
    dated_through: dt.date | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def limits(self) -> dict[str, str | None]:
        """The ingestion and event date cutoffs as ISO strings, or None where unset."""
        cutoffs = {
            "received_before": self.received_before,
            "dated_through": self.dated_through,
        }
        return {name: cutoff and cutoff.isoformat() for name, cutoff in cutoffs.items()}

    def read_raw(self, *specs: TableSpec) -> list[DataFrame]:
        """Read the given feeds, filtered by the run's cutoffs."""
        feeds = read_tables(self.store.spark, self.input_folder, *specs)
        return [filter_by_cutoffs(feed, self.limits) for feed in feeds]

    def feeds(self) -> Feeds:
        """Read all three feeds, filtered by the run's cutoffs."""
        return Feeds(*self.read_raw(*FEEDS))

    def text_scorer(self) -> Scorer:
        """Return the configured sentiment scorer, defaulting to the keyword scorer."""
        return self.scorer or keyword_scorer(self.settings.sentiment)

    def predictions(self) -> DataFrame:
        """Read churn probabilities from the model predictions or the supplied risk scores."""
        if self.train:
            return self.store.read("model_predictions")
        return read_risk_scores(self.store.spark, self.input_folder)

    def save(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite one output table, sorting ranked tables first, and return it as stored."""
        if name in _SORT_COLUMNS:
            rows = rows.orderBy(F.desc(_SORT_COLUMNS[name]), "customer_id")
        return self.store.write(name, rows, **self.limits, **self.notes, **notes)

    def save_all(self, tables: Mapping[str, DataFrame], **notes: Any) -> None:
        """Overwrite several output tables together, without sorting their rows."""
        self.store.write_all(tables, **self.limits, **self.notes, **notes)


def build_rfm_base(run: Run) -> DataFrame:
    """Write recency, frequency, spend and contact volumes from the three raw feeds."""
    return run.save("rfm_base", rfm_base(run.feeds(), run.reference_date))


def build_customer_sentiment(run: Run) -> DataFrame:
    """Write customer sentiment from tickets and mentions, recording the scorer in the metadata."""
    texts = union_texts(*run.read_raw(TICKETS, MENTIONS))
    scorer = _select_scorer(run, texts)
    sentiment = customer_sentiment(scorer.score(texts), run.settings.sentiment)
    return run.save("sentiment_customer", sentiment, engine=scorer.engine)


def build_rfm_and_sentiment(run: Run) -> None:
    """Run the RFM and sentiment stages together, with one read and one shuffle of the feeds."""
    feeds = run.feeds()
    scorer = _select_scorer(run, union_texts(feeds.tickets, feeds.mentions))
    totals = materialize(
        customer_totals(feed_entries(feeds, scorer, run.settings.sentiment))
    )
    tables = {
        "rfm_base": rfm_from_totals(totals, run.reference_date),
        "sentiment_customer": sentiment_from_totals(totals),
    }
    run.save_all(tables, engine=scorer.engine)


def build_customer_features(run: Run) -> DataFrame:
    """Write the feature table from the stored RFM and sentiment tables."""
    rfm, sentiment = run.store.read_all("rfm_base", "sentiment_customer")
    return run.save("features", customer_features(rfm, sentiment, run.settings.churn))


def train_and_score(run: Run) -> DataFrame:
    """Train candidate models, score with the best one, and return all metrics, best first."""
    selection = select_model(run.store.read("features"), run.settings.models)
    log.info("The best model is %s", selection.name)
    run.save("model_predictions", selection.predictions)
    run.save("feature_importance", selection.importance.coalesce(1))
    return run.save("model_metrics", selection.metrics.coalesce(1))


def build_health_scores(run: Run) -> DataFrame:
    """Write health scores from the stored features and churn probabilities, highest first."""
    health = health_scores(
        run.store.read("features"), run.predictions(), run.settings.health
    )
    stored = run.save("health_scores", health)
    _log_segments(stored)
    return stored


def build_customer_value(run: Run) -> DataFrame:
    """Write expected value from the stored health scores and features, highest net value first."""
    value = customer_value(
        *run.store.read_all("health_scores", "features"), run.settings
    )
    return run.save("customer_value", value)


def build_customer_actions(run: Run) -> DataFrame:
    """Write customer actions from the stored value and feature tables, in priority order."""
    actions = customer_actions(
        *run.store.read_all("customer_value", "features"), run.settings
    )
    return run.save("customer_actions", actions)


def build_decisions(run: Run) -> None:
    """Write health, value and actions as projections of one table, avoiding joins between them."""
    features = materialize(
        with_probabilities(run.store.read("features"), run.predictions())
    )
    scored_customers = with_expected_value(
        with_health(features, run.settings.health), run.settings.value
    )
    customers = plan_actions(scored_customers, run.settings)
    columns = dict(zip(_SORT_COLUMNS, (HEALTH_COLUMNS, VALUE_COLUMNS, ACTION_COLUMNS)))
    health, *_ = run_concurrently(
        run.store.spark,
        lambda name: run.save(name, customers.select(*columns[name])),
        columns,
    )
    _log_segments(health)


def build_campaign_scenarios(run: Run) -> DataFrame:
    """Write the campaign scenarios from the stored actions."""
    actions = run.store.read("customer_actions")
    scenarios = campaign_scenarios(actions, run.settings.campaigns.percents)
    return run.save("campaign_scenarios", scenarios)


def evaluate_risk_scores(run: Run) -> DataFrame:
    """Evaluate the supplied risk scores against the churn label, for runs that skip training."""
    features = run.store.read("features")
    scored = with_probabilities(
        features, read_risk_scores(run.store.spark, run.input_folder)
    )
    metrics = classification_metrics(scored).select(
        F.lit(RISK_SCORES.name).alias("model"), "*"
    )
    return run.save("model_metrics", metrics)


class Stage(NamedTuple):
    """A stage's job function and output table names."""

    job: Callable[[Run], DataFrame]
    outputs: tuple[str, ...]


STAGES = {
    "rfm_base": Stage(build_rfm_base, ("rfm_base",)),
    "customer_sentiment": Stage(build_customer_sentiment, ("sentiment_customer",)),
    "customer_features": Stage(build_customer_features, ("features",)),
    "train_and_score": Stage(
        train_and_score, ("model_metrics", "model_predictions", "feature_importance")
    ),
    "health_scores": Stage(build_health_scores, ("health_scores",)),
    "customer_value": Stage(build_customer_value, ("customer_value",)),
    "customer_actions": Stage(build_customer_actions, ("customer_actions",)),
    "campaign_scenarios": Stage(build_campaign_scenarios, ("campaign_scenarios",)),
    "evaluate_risk_scores": Stage(evaluate_risk_scores, ("model_metrics",)),
}
# Consecutive stages that are cheaper as a single job when all of them need to run.
FUSED_STAGES = {
    ("rfm_base", "customer_sentiment"): build_rfm_and_sentiment,
    ("health_scores", "customer_value", "customer_actions"): build_decisions,
}


def stage_names(run: Run, through: str | None = None) -> list[str]:
    """Return the run's stage names in execution order, up to and including ``through``."""
    skipped_stage = "evaluate_risk_scores" if run.train else "train_and_score"
    names = [name for name in STAGES if name != skipped_stage]
    return names[: names.index(through) + 1] if through else names


def _log_segments(health: DataFrame) -> None:
    counts = {
        segment: F.count_if(F.col("health_segment") == segment) for segment in SEGMENTS
    }
    log.info("Customers per segment: %s", measure(health, **counts).asDict())


def _select_scorer(run: Run, texts: DataFrame) -> Scorer:
    if texts.isEmpty():
        raise InvalidInputError(
            f"Neither {TICKETS.name} nor {MENTIONS.name} has any rows"
        )
    scorer = run.text_scorer()
    log.info("Scoring texts with the %s engine", scorer.engine)
    return scorer
