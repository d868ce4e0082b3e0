"""Jobs for batch sentiment scoring and for comparing customer actions across scorers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, Settings
from stayline.models.transformer import onnx_scorer
from stayline.operators.actions import ACTION_COLUMNS
from stayline.operators.sentiment import Scorer, keyword_scorer, union_texts
from stayline.plans.scoring import plan_actions, score_customers
from stayline.session import run_concurrently
from stayline.sources.inputs import Feeds, read_tables
from stayline.sources.schemas import MENTIONS, TICKETS
from stayline.sources.scratch import scratch_scope
from stayline.sources.store import TableStore

COMPARED_COLUMNS = (
    "churned",
    "health_score",
    "health_segment",
    "expected_net_value",
    "next_best_action",
    "priority_score",
)


def score_with_transformer(
    input_folder: str,
    model_folder: str,
    target: TableStore,
    positive_label: str | None = None,
) -> DataFrame:
    """Score every ticket and mention with an ONNX classifier and write ``scored_texts``.

    There is no fallback: the job fails if the model is missing or its labels are ambiguous.
    """
    scorer = onnx_scorer(target.spark, model_folder, positive_label)
    texts = union_texts(*read_tables(target.spark, input_folder, TICKETS, MENTIONS))
    return target.write("scored_texts", scorer.score(texts), engine=scorer.engine)


def compare_scorers(
    feeds: Feeds,
    predictions: DataFrame,
    model_scorer: Scorer,
    reference_date: dt.date,
    target: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each buyer's scores and actions under the keyword scorer and ``model_scorer``.

    Population statistics are computed separately for each scorer. Actions are written to
    ``keyword_actions`` and ``model_actions``, and customer counts per action pair to
    ``action_shifts``.
    """
    scorers = {"keyword": keyword_scorer(settings.sentiment), "model": model_scorer}

    def build_actions(variant: str) -> DataFrame:
        scored_customers = score_customers(
            feeds, predictions, reference_date, settings, scorers[variant]
        )
        actions = plan_actions(scored_customers, settings).select(
            *ACTION_COLUMNS, "churned"
        )
        stored = target.write(
            f"{variant}_actions", actions, engine=scorers[variant].engine
        )
        prefixed_columns = (
            F.col(name).alias(f"{variant}_{name}") for name in COMPARED_COLUMNS
        )
        return stored.select("customer_id", *prefixed_columns)

    with scratch_scope(target.spark):
        keyword_actions, model_actions = run_concurrently(
            target.spark, build_actions, scorers
        )
    joined = keyword_actions.join(model_actions, "customer_id")
    action_pair = [f"{variant}_next_best_action" for variant in scorers]
    target.write(
        "action_shifts",
        joined.groupBy(*action_pair).agg(F.count("*").alias("customers")),
    )
    return joined.select(
        "customer_id",
        F.lit(model_scorer.engine).alias("engine"),
        *(f"{variant}_{name}" for name in COMPARED_COLUMNS for variant in scorers),
        (F.col(action_pair[0]) != F.col(action_pair[1])).alias("action_changed"),
    )
