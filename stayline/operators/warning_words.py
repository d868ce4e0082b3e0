"""Find words that predict a purchase lapse, to validate and extend the sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, SentimentRules
from stayline.functions.text import words
from stayline.operators.joins import find_hot_keys, salted_join
from stayline.operators.sentiment import with_keyword_score
from stayline.sources.scratch import materialize

# Sentinel token added for every author to count total authors. Real tokens are never empty.
_ANY_WORD = ""


def warning_words(
    texts: DataFrame, outcomes: DataFrame, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Compute lapsed and retained author counts, the odds ratio and the keyword score per word.

    An author is a customer in ``outcomes`` who used at least one word, and is counted once per
    word. Adding 0.5 to each cell of the 2x2 contingency table (Haldane-Anscombe correction) keeps
    ``z_score`` finite for rare words.
    """
    tokenized_df = texts.select("customer_id", words(F.col("text")).alias("words"))
    tokens = F.when(
        F.size("words") > 0, F.array_append(F.array_distinct("words"), _ANY_WORD)
    )
    exploded_df = tokenized_df.select("customer_id", F.explode(tokens).alias("token"))
    deduped_df = materialize(exploded_df.dropna().distinct())
    labels = outcomes.select("customer_id", "lapsed")
    counts = materialize(
        salted_join(
            deduped_df,
            labels,
            "customer_id",
            find_hot_keys(deduped_df, "customer_id"),
            "token",
        )
        .groupBy("token")
        .agg(
            F.count_if(F.col("lapsed") == 1).alias("lapsed_writers"),
            F.count_if(F.col("lapsed") == 0).alias("retained_writers"),
        )
    )
    _, total_lapsed, total_retained = counts.where(
        F.col("token") == _ANY_WORD
    ).first() or (None, 0, 0)
    lapsed = F.col("lapsed_writers")
    retained = F.col("retained_writers")
    contingency_table = (
        lapsed,
        retained,
        total_lapsed - lapsed,
        total_retained - retained,
    )
    cells = [count + 0.5 for count in contingency_table]
    odds_ratio = cells[0] * cells[3] / (cells[1] * cells[2])
    word_counts = counts.where(F.col("token") != _ANY_WORD).withColumn(
        "text", F.col("token")
    )
    return with_keyword_score(word_counts, rules).select(
        *counts.columns,
        odds_ratio.alias("odds_ratio"),
        (F.log(odds_ratio) / F.sqrt(sum(1 / cell for cell in cells))).alias("z_score"),
        F.col("sentiment_score").alias("keyword_score"),
    )
