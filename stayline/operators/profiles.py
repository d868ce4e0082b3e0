"""Build customer profiles from all feeds with one scan, one shuffle and no joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import SentimentRules
from stayline.operators.health import filter_valid_predictions
from stayline.operators.rfm import purchase_columns, rfm_from_totals
from stayline.operators.sentiment import (
    Scorer,
    lifetime_columns,
    recent_columns,
    with_recent_totals,
)
from stayline.operators.totals import (
    continue_totals,
    customer_totals,
    mention_entries,
    purchase_entries,
    sentiment_entries,
    union_tables,
    ticket_entries,
)
from stayline.sources.inputs import Feeds, arrived_before
from stayline.sources.schemas import ARRIVAL_COLUMN


class PreviousTotals(NamedTuple):
    """Customer totals over the feed rows that arrived before the ``received_before`` date."""

    totals: DataFrame
    received_before: dt.date


def feed_entries(
    feeds: Feeds,
    scorer: Scorer,
    recent_rules: SentimentRules | None = None,
    previous: PreviousTotals | None = None,
) -> DataFrame:
    """Return one entry per row of the three feeds. Text entries carry both volume and sentiment.

    ``recent_rules`` enables recent-window totals, which need an extra scan for the latest text
    date. ``previous`` totals replace the rows they cover and must come from the same scorer.
    """
    extra_columns = [ARRIVAL_COLUMN] if previous else []
    text_entries = union_tables(
        ticket_entries(feeds.tickets, *extra_columns),
        mention_entries(feeds.mentions, *extra_columns),
    )
    scored_entries = sentiment_entries(scorer.score(text_entries)).drop("text")
    if recent_rules is not None:
        scored_entries = with_recent_totals(scored_entries, recent_rules)
    entries = union_tables(
        purchase_entries(feeds.purchases, *extra_columns), scored_entries
    )
    if previous is None:
        return entries
    is_new = ~arrived_before(previous.received_before) | F.col(ARRIVAL_COLUMN).isNull()
    return continue_totals(previous.totals, entries, is_new)


def customer_profiles(
    feeds: Feeds,
    reference_date: dt.date,
    scorer: Scorer,
    recent_rules: SentimentRules | None = None,
    predictions: DataFrame | None = None,
    previous: PreviousTotals | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``rfm_base`` columns plus lifetime sentiment (null for buyers with no texts).

    ``recent_rules`` adds recent sentiment and the trend; ``predictions`` adds churn probability.
    ``keep`` is a callback that persists the totals, including those of non-buyers, so that a later
    call can use them as ``previous``.
    """
    entries = feed_entries(feeds, scorer, recent_rules, previous)
    columns = lifetime_columns()
    if recent_rules is not None:
        columns += recent_columns()
    if predictions is not None:
        entries = union_tables(entries, filter_valid_predictions(predictions))
        columns.append(F.col("churn_probability"))
    totals = customer_totals(entries)
    return rfm_from_totals(keep(totals) if keep else totals, reference_date, *columns)


def audience_profiles(
    feeds: Feeds, reference_date: dt.date, scorer: Scorer
) -> DataFrame:
    """Return purchase metrics and lifetime sentiment for customers in any feed; null if unknown."""
    totals = customer_totals(feed_entries(feeds, scorer))
    return totals.select(
        "customer_id", *purchase_columns(reference_date), *lifetime_columns()
    )
