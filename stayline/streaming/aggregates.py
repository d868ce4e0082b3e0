"""Streaming jobs that incrementally maintain aggregate tables.

Each batch is aggregated into partial totals and merged with the stored ones, so earlier events are
never reread and the stored table is the only state. A batch shuffles only its own customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayline.config import DEFAULTS, SentimentRules, Settings
from stayline.models.evaluation import PROBABILITY
from stayline.operators.health import (
    HEALTH_COLUMNS,
    score_profiles,
    filter_valid_predictions,
)
from stayline.operators.profiles import feed_entries
from stayline.operators.rfm import purchase_columns, rfm_from_totals
from stayline.operators.sentiment import (
    keyword_scorer,
    lifetime_columns,
    mean_score,
    recent_cutoff,
    sentiment_from_totals,
    union_texts,
    with_keyword_score,
    with_recent_totals,
)
from stayline.operators.totals import (
    customer_totals,
    merge_totals,
    purchase_entries,
    sentiment_entries,
    union_tables,
)
from stayline.sources.inputs import Feeds
from stayline.sources.live import LiveTotals
from stayline.sources.schemas import FEEDS, MENTIONS, PURCHASES, TICKETS
from stayline.streaming.runner import Streams, caching

LIVE_RFM = "live_rfm"
LIVE_SENTIMENT = "live_sentiment"
ROLLING_SENTIMENT = "rolling_sentiment"
LIVE_HEALTH = "live_health"


def start_rfm(context: Streams) -> StreamingQuery:
    """Maintain ``live_rfm``: one row per customer with last purchase, frequency and spend."""
    table = context.live_totals(LIVE_RFM, customer_totals)
    entries = purchase_entries(context.read(PURCHASES))
    return context.for_each_batch(
        LIVE_RFM, entries, lambda df, batch_id: table.add(batch_id, df)
    )


def get_current_rfm(context: Streams, reference_date: dt.date) -> DataFrame:
    """Return each customer's recency, frequency and spend from the purchases processed so far."""
    totals = context.live_totals(LIVE_RFM, customer_totals).read()
    return totals.select("customer_id", *purchase_columns(reference_date))


def start_customer_sentiment(
    context: Streams, rules: SentimentRules = DEFAULTS.sentiment
) -> StreamingQuery:
    """Maintain ``live_sentiment``. Use ``get_current_sentiment`` to read one row per customer."""
    daily_totals = _get_daily_sentiment_totals(context, rules)

    @caching
    def process_batch(scores: DataFrame, batch_id: int) -> None:
        daily_totals.add(batch_id, sentiment_entries(scores))

    texts = union_texts(context.read(TICKETS), context.read(MENTIONS))
    scores = with_keyword_score(texts, rules).select(
        "customer_id", "date", "sentiment_score"
    )
    return context.for_each_batch(LIVE_SENTIMENT, scores, process_batch)


def get_current_sentiment(
    context: Streams, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Return each customer's lifetime and recent sentiment from the texts processed so far."""
    totals = customer_totals(
        with_recent_totals(_get_daily_sentiment_totals(context, rules).read(), rules)
    )
    return sentiment_from_totals(totals, "texts")


def _get_daily_sentiment_totals(context: Streams, rules: SentimentRules) -> LiveTotals:
    """Return the table of sentiment totals per customer and recent date.

    Any customer's text can advance the recency window for all, so the window is applied at read
    time. It never moves backward, so each customer's older dates roll up into one null-date row.
    """

    def merge(entries: DataFrame) -> DataFrame:
        recent_date = F.when(
            F.col("date") >= recent_cutoff(entries, rules), F.col("date")
        )
        return merge_totals(
            entries.withColumn("date", recent_date), "customer_id", "date"
        )

    return context.live_totals(LIVE_SENTIMENT, merge)


def start_rolling_sentiment(
    context: Streams, rules: SentimentRules = DEFAULTS.sentiment
) -> StreamingQuery:
    """Maintain ``rolling_sentiment``: volume and sentiment per outlet over each trailing window.

    Each text falls in 31 windows by default, so texts are pre-aggregated by day before the explode.
    """
    table = context.live_table(ROLLING_SENTIMENT)

    def with_outlet(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("outlet", F.coalesce(F.lower(column), F.lit("unknown")))

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        window_ends = F.explode(
            F.sequence("date", F.date_add("date", rules.recent_days))
        )
        daily_totals = merge_totals(entries, "source", "outlet", "date")
        updates = daily_totals.withColumn("window_end", window_ends)

        def merge_windows(existing: DataFrame | None) -> DataFrame:
            windows = merge_totals(
                union_tables(existing, updates), "source", "outlet", "window_end"
            )
            return windows.withColumn("sentiment_mean", mean_score())

        table.apply(batch_id, merge_windows)

    texts = union_texts(
        with_outlet(context.read(TICKETS), "channel"),
        with_outlet(context.read(MENTIONS), "platform"),
        "outlet",
    )
    is_negative = (F.col("sentiment_score") < 0).cast("bigint").alias("negative_texts")
    entries = sentiment_entries(with_keyword_score(texts, rules)).select(
        "source", "outlet", "date", "texts", is_negative, "score_total"
    )
    return context.for_each_batch(ROLLING_SENTIMENT, entries, process_batch)


def start_health(
    context: Streams,
    predictions: DataFrame,
    reference_date: dt.date,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain ``live_health``: customer health scores from all rows processed so far.

    Scores are relative to the whole population, so each batch rescores all customers from their
    totals. Predictions are merged into the totals in the first batch, so rescoring needs no join.
    """
    totals = context.live_totals("customer_totals", customer_totals)
    table = context.live_table(LIVE_HEALTH)
    probabilities = filter_valid_predictions(predictions)

    def compute_health_scores(current_totals: DataFrame) -> DataFrame:
        profiles = rfm_from_totals(
            current_totals, reference_date, *lifetime_columns(), PROBABILITY
        )
        return score_profiles(profiles, settings).select(*HEALTH_COLUMNS)

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        totals.add(
            batch_id, union_tables(entries, probabilities.where(F.lit(batch_id == 0)))
        )
        table.apply(batch_id, lambda _: compute_health_scores(totals.read()))

    entries = feed_entries(
        Feeds(*map(context.read, FEEDS)), keyword_scorer(settings.sentiment)
    )
    return context.for_each_batch(LIVE_HEALTH, entries, process_batch)
