"""Score texts with a pretrained linear model stored as a table of token weights."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.numeric import zero_if_null, total
from stayline.functions.text import words
from stayline.operators.joins import find_hot_keys, salted_join
from stayline.operators.sentiment import NEGATIVE, POSITIVE, Scorer, signed_confidence

WEIGHT_SCALE = 1_000
MODEL_INPUT_TOKENS = 512
# Vocabularies up to this size are inlined in the query plan as a literal. Larger ones are joined.
MAX_INLINE_TOKENS = 20_000
NUM_BUCKETS = 2_048


def token_weight_scorer(
    weights: DataFrame, max_tokens: int | None = MODEL_INPUT_TOKENS
) -> Scorer:
    """Build a scorer that adds ``label``, ``confidence`` and ``sentiment_score``.

    The log-odds of the positive class are the sum of the token weights, given in thousandths. There
    is no neutral class. Texts are truncated to ``max_tokens``; None disables truncation.
    """
    weights = weights.select("token", "weight").dropna()
    vocabulary = weights.select(_bucket(F.col("token")), "*").take(
        MAX_INLINE_TOKENS + 1
    )
    tokens = words(F.col("text"))
    if max_tokens is not None:
        tokens = F.slice(tokens, 1, max_tokens)

    def score(texts: DataFrame) -> DataFrame:
        if len(vocabulary) <= MAX_INLINE_TOKENS:
            weighted_texts = texts.withColumn(
                "_weight", _sum_weights_inline(tokens, vocabulary)
            )
        else:
            weighted_texts = _with_joined_weight_sum(texts, tokens, weights)
        log_odds = zero_if_null("_weight") / WEIGHT_SCALE
        prediction_cols = {
            "label": F.when(log_odds >= 0, POSITIVE).otherwise(NEGATIVE),
            "confidence": 1 / (1 + F.exp(-F.abs(log_odds))),
        }
        return (
            weighted_texts.withColumns(prediction_cols)
            .withColumn(
                "sentiment_score",
                signed_confidence(F.col("label"), F.col("confidence")),
            )
            .drop("_weight")
        )

    return Scorer("model", score)


def _bucket(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(NUM_BUCKETS))


def _sum_weights_inline(
    tokens: Column, vocabulary: list[tuple[int, str, int]]
) -> Column:
    """Sum the token weights without a shuffle.

    Map lookups in Spark are linear scans, so the vocabulary is bucketed by hash into many small
    maps.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(NUM_BUCKETS)]
    for bucket, token, weight in vocabulary:
        buckets[bucket][token] = weight
    maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, bigint>>")
    return F.aggregate(
        tokens,
        F.lit(0).cast("bigint"),
        lambda acc, token: acc
        + zero_if_null(F.try_element_at(maps[_bucket(token)], token)),
    )


def _with_joined_weight_sum(
    texts: DataFrame, tokens: Column, weights: DataFrame
) -> DataFrame:
    """Add the total token weight, salting joins to handle skew from frequent tokens and texts."""
    keyed_texts = texts.withColumn(
        "_digest", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    distinct_texts = keyed_texts.select("_digest", "text").distinct()
    occurrences = distinct_texts.select("_digest", F.explode(tokens).alias("token"))
    weight_sums = (
        salted_join(
            occurrences,
            weights,
            "token",
            find_hot_keys(occurrences, "token"),
            "_digest",
        )
        .groupBy("_digest")
        .agg(total("weight").alias("_weight"))
    )
    hot_keys = find_hot_keys(keyed_texts, "_digest")
    row_struct = F.struct(*texts.columns)
    return salted_join(
        keyed_texts, weight_sums, "_digest", hot_keys, row_struct, how="left"
    ).drop("_digest")
