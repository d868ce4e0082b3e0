"""Distributed computation of ``context_tree`` code lengths, for trees too large for one machine.

The trees are traversed from the root, one context length at a time. An n-gram's code length is
``log2(weights - excluded) + rest``, where only ``excluded`` depends on the longer context that the
coder escaped from, so each level needs only the previous one. A context has at most 256 successor
bytes and an n-gram at most 256 extensions, so no window partition or join key exceeds 256 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.context_tree import BYTE_VALUES, suffix_keys
from stayline.llm.tables import keeps_only_its_result, store
from stayline.sources.small import create_small_dataframe

_LEVEL_SCHEMA = "lang string, key long, times long, weights long, rest double"


@keeps_only_its_result
def code_table(
    ngrams: DataFrame, counts: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Compute the code length of each distinct ``gram``'s last byte in every language.

    The lengths are returned in the ``bits`` array, sorted by language. ``counts`` has ``lang``,
    ``key`` and ``times`` for the training n-grams and all their suffixes.
    """
    # The root backs off to a uniform distribution over bytes.
    uniform = [(lang, 1, 1, BYTE_VALUES, 0.0) for lang in languages]
    level = create_small_dataframe(ngrams.sparkSession, uniform, _LEVEL_SCHEMA)
    for length in range(1, order + 2):
        suffixes = ngrams.select(
            suffix_keys(F.col("gram"), length).alias("key")
        ).distinct()
        queried = suffixes.select(F.explode(F.lit(list(languages))), "key", F.lit(0))
        observed = counts.where(F.shiftright("key", 8 * length) == 1).select(
            "lang", "key", "times"
        )
        keys = (
            observed.union(queried)
            .groupBy("lang", "key")
            .agg(F.sum("times").alias("times"))
        )
        level = store(_build_next_level(keys, level, length))
    code_length = F.struct("lang", (F.log2("weights") + F.col("rest")).alias("bits"))
    by_ngram = level.groupBy((F.col("key") - BYTE_VALUES ** (order + 1)).alias("gram"))
    code_lengths = by_ngram.agg(
        F.sort_array(F.collect_list(code_length))["bits"].alias("bits")
    )
    return ngrams.join(code_lengths, "gram")


def _build_next_level(keys: DataFrame, prev_level: DataFrame, length: int) -> DataFrame:
    parents = prev_level.select("lang", "key", F.struct("times", "weights", "rest"))
    joined = keys.withColumn("ending", suffix_keys(F.col("key"), length - 1)).join(
        parents.toDF("lang", "ending", "parent"), ["lang", "ending"]
    )
    window = Window.partitionBy("lang", F.shiftright("key", 8))
    parent = F.col("parent")
    is_observed = F.col("times") > 0
    escapes = F.count_if(is_observed).over(window)
    excluded = F.sum(F.when(is_observed, parent.times)).over(window)
    escape_bits = F.log2(F.greatest(parent.weights - excluded, F.lit(1))) - F.log2(
        escapes
    )
    weights = F.when(escapes > 0, F.sum("times").over(window) + escapes).otherwise(
        parent.weights
    )
    backoff_rest = parent.rest + F.when(escapes > 0, escape_bits).otherwise(0.0)
    rest = F.when(is_observed, -F.log2("times")).otherwise(backoff_rest)
    return joined.select(
        "lang", "key", "times", weights.alias("weights"), rest.alias("rest")
    )
