"""Keyword-based sentiment scoring, and per-customer aggregation of scores from any scorer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, SentimentRules
from stayline.functions.numeric import (
    SCORE_DECIMALS,
    clamp,
    finite_or_zero,
    safe_divide,
    round_to,
)
from stayline.functions.rules import first_match
from stayline.functions.text import count_matching_substrings
from stayline.operators.totals import customer_totals, sentiment_entries, union_tables
from stayline.sources.schemas import MENTIONS, TICKETS

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"
SENTIMENT_COLUMNS = (
    "sentiment_mean",
    "sentiment_min",
    "sentiment_max",
    "sentiment_recent_mean",
    "sentiment_trend",
)


@dataclass(frozen=True)
class Scorer:
    """A named transform that adds a ``sentiment_score`` in [-1, 1] based on the ``text`` column."""

    engine: str
    score: Callable[[DataFrame], DataFrame]


def keyword_scorer(
    rules: SentimentRules = DEFAULTS.sentiment, engine: str = "keyword"
) -> Scorer:
    """Create a keyword-based scorer, which requires no model."""
    return Scorer(engine, lambda texts: with_keyword_score(texts, rules))


def union_texts(
    tickets: DataFrame, mentions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union tickets and mentions, keeping duplicates and adding the table name as ``source``."""
    return union_tables(
        *(
            df.select(
                F.lit(spec.name).alias("source"),
                "customer_id",
                "date",
                "text",
                *extra_columns,
            )
            for spec, df in ((TICKETS, tickets), (MENTIONS, mentions))
        )
    )


def with_keyword_score(
    texts: DataFrame, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Add ``positive_hits``, ``negative_hits`` and their normalised difference, ``sentiment_score``.

    Keywords match as case-insensitive substrings: "breakfast" matches "fast", and "unresolved"
    counts as both positive and negative. Null text and text without a keyword score 0.
    """
    lowercase_text = F.col("_lowered")
    positive = F.col("positive_hits")
    negative = F.col("negative_hits")
    hit_counts = {
        "positive_hits": count_matching_substrings(
            lowercase_text, map(str.lower, rules.positive_words)
        ),
        "negative_hits": count_matching_substrings(
            lowercase_text, map(str.lower, rules.negative_words)
        ),
    }
    return (
        texts.withColumn("_lowered", F.lower(F.coalesce("text", F.lit(""))))
        .withColumns(hit_counts)
        .withColumn(
            "sentiment_score", safe_divide(positive - negative, positive + negative)
        )
        .drop("_lowered")
    )


def signed_confidence(
    label: Column, confidence: Column, positive_label: str | None = None
) -> Column:
    """Return a binary classifier's confidence, negated unless the label is ``positive_label``.

    By default, any label containing "POS" (case-insensitive) is treated as positive.
    """
    is_positive = (
        F.upper(label).contains("POS")
        if positive_label is None
        else label == positive_label
    )
    sign = F.when(is_positive, 1).otherwise(-1)
    return clamp(sign * finite_or_zero(confidence), -1.0, 1.0)


def customer_sentiment(
    scored: DataFrame, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Compute lifetime and recent sentiment and their difference for each customer with texts."""
    entries = with_recent_totals(sentiment_entries(scored), rules)
    return sentiment_from_totals(customer_totals(entries))


def sentiment_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """The columns of ``customer_sentiment``, and ``more``, for the totals that include a text."""
    with_texts = totals.where(F.col("texts").isNotNull())
    return with_texts.select(
        "customer_id", *extra_columns, *lifetime_columns(), *recent_columns()
    )


def recent_cutoff(df: DataFrame, rules: SentimentRules) -> Column:
    """Return the first date of the recent window.

    The window is anchored to the latest date across all rows, including those of unknown customers.
    """
    return df.agg(F.date_sub(F.max("date"), rules.recent_days)).scalar()


def with_recent_totals(entries: DataFrame, rules: SentimentRules) -> DataFrame:
    """Add ``is_recent``, and copy the count and score of recent entries to ``recent_*`` columns."""
    is_recent = F.col("is_recent")
    flagged = entries.withColumn(
        "is_recent", F.col("date") >= recent_cutoff(entries, rules)
    )
    return flagged.withColumns(
        {
            "recent_texts": F.when(is_recent, F.col("texts")),
            "recent_score_total": F.when(is_recent, F.col("score_total")),
        }
    )


def mean_score(
    score_total: Column | str = "score_total", text_count: Column | str = "texts"
) -> Column:
    """Compute the mean from a sum and a count, rounded so that summation order has no effect."""
    return round_to(F.try_divide(score_total, text_count), SCORE_DECIMALS)


def lifetime_columns() -> list[Column]:
    """Derive the mean, minimum and maximum score from totals."""
    return [
        mean_score().alias("sentiment_mean"),
        F.col("sentiment_min"),
        F.col("sentiment_max"),
    ]


def recent_columns() -> list[Column]:
    """Derive the recent mean and trend, falling back to the lifetime mean if no texts are recent."""
    lifetime_mean = mean_score()
    recent_mean = F.coalesce(
        mean_score("recent_score_total", "recent_texts"), lifetime_mean
    )
    trend = round_to(recent_mean - lifetime_mean, SCORE_DECIMALS)
    return [recent_mean.alias("sentiment_recent_mean"), trend.alias("sentiment_trend")]


def daily_trend(
    scored: DataFrame, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Compute lifetime and recent sentiment as of each date on which a customer has a text.

    Texts are first aggregated by day, which limits each customer's window to one row per day.
    """
    daily_totals = customer_totals(sentiment_entries(scored), "date")
    customer_window = Window.partitionBy("customer_id").orderBy("_day")
    lifetime_window = customer_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = customer_window.rangeBetween(-rules.recent_days, 0)
    running_totals = daily_totals.withColumn("_day", F.unix_date("date")).select(
        "customer_id",
        "date",
        F.col("texts").alias("texts_of_day"),
        F.sum("texts").over(lifetime_window).alias("texts"),
        F.sum("score_total").over(lifetime_window).alias("score_total"),
        F.sum("texts").over(recent_window).alias("recent_texts"),
        F.sum("score_total").over(recent_window).alias("recent_score_total"),
    )
    return running_totals.select(
        "customer_id",
        "date",
        F.col("texts_of_day").alias("texts"),
        mean_score().alias("sentiment_mean"),
        *recent_columns(),
    )


def engine_agreement(
    texts: DataFrame, model: Scorer, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Cross-tabulate the keyword class and a model's ``label`` on the same texts, per source."""
    keyword_scored = with_keyword_score(texts, rules).withColumnRenamed(
        "sentiment_score", "keyword"
    )
    keyword_score = F.col("keyword")
    keyword_class = first_match(
        [(keyword_score > 0, "positive"), (keyword_score < 0, "negative")], "neutral"
    )
    crosstab = (
        model.score(keyword_scored)
        .withColumns({"keyword_class": keyword_class, "model_label": F.col("label")})
        .groupBy("source", "keyword_class", "model_label")
        .agg(
            F.count("*").alias("texts"),
            F.avg(keyword_score).alias("avg_keyword_score"),
            F.avg("sentiment_score").alias("avg_model_score"),
        )
    )
    share = F.col("texts") / F.sum("texts").over(Window.partitionBy("source"))
    return crosstab.select(
        "source",
        "keyword_class",
        "model_label",
        "texts",
        share.alias("share"),
        "avg_keyword_score",
        "avg_model_score",
    )
