"""Benchmark decontamination of a training corpus, using built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each document window is looked
up by hash during the corpus scan, then compared word for word to rule out collisions. Only hits are
shuffled. If the benchmark is too large to broadcast, a Bloom filter of its hashes is broadcast
instead, and only the windows that pass it are shuffled for verification.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.bloom import apply_bloom_filter
from stayline.llm.columns import ascii_lower, indices, let
from stayline.llm.tables import (
    broadcast_if_small,
    is_broadcastable,
    store,
    unique_column_name,
)
from stayline.sources.small import collect_at_most

# Java regex matches listed characters with a lookup table, which is several times as fast as ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
GAP = f"[{_SEPARATORS}]*"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Any ``window`` consecutive words of an item form a
    window. A shorter item forms a single window, and one with no words or null text forms none.
    ``hit_words`` lists the zero-based positions of the words in ``text`` covered by a matching
    window. ``item_ids`` lists the ids of the matching benchmark items, as sorted strings.

    Null or empty text has no words, and long text is never truncated. Document ids do not affect
    the result, so they may be null or duplicated. Duplicate items count once; an item with a null
    id produces hits but is not listed. Existing columns are preserved unless they share a name
    with an output column.
    """
    n_words = F.coalesce(F.regexp_count(_text_column(), F.lit(WORD)), F.lit(0)).cast(
        "long"
    )
    joined, hits_col = _with_hits(
        docs.withColumn("n_words", n_words), benchmark, window
    )
    outputs = {
        name: F.coalesce(F.col(hits_col)[name], F.array())
        for name in ("hit_words", "item_ids")
    }
    return joined.withColumns(outputs).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that have no hits in ``find_contamination``, unchanged."""
    joined, hits_col = _with_hits(docs, benchmark, window)
    return joined.where(F.col(hits_col).isNull()).drop(hits_col)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows.

    Hits are computed on the original text, as in ``find_contamination``. Other text is unchanged.
    """
    joined, hits_col = _with_hits(docs, benchmark, window)

    def join_clean_words(words: Column) -> Column:
        clean_positions = F.array_except(
            indices(F.size(words)), F.col(hits_col).hit_words
        )
        return F.array_join(F.transform(clean_positions, lambda i: words[i]), "")

    prefix = F.regexp_extract(_text_column(), f"^{GAP}", 0)
    cleaned = let(
        F.regexp_extract_all(_text_column(), F.lit(WORD + GAP), 0), join_clean_words
    )
    text = F.when(F.col(hits_col).isNull(), _text_column()).otherwise(
        F.concat(prefix, cleaned)
    )
    return joined.withColumn("text", text).drop(hits_col)


def _text_column() -> Column:
    return F.col("text").cast("string")


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(_text_column()), F.lit(WORD), 0)


def _row_key() -> Column:
    """Build a join key from the text digest, salted by id to avoid skew from duplicate texts."""
    return F.struct(
        F.xxhash64("doc_id").alias("salt"), F.sha2(_text_column(), 256).alias("digest")
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of hits (null for clean rows), and that column's name.

    The key is computed before the join, so the text is only shuffled if it is selected downstream.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    hits = store(
        _find_hits(docs, store(_build_benchmark_windows(benchmark, window)), window)
    )
    row_bytes = (
        100
        + 4 * F.size("hit_words")
        + F.octet_length(F.array_join("item_ids", " " * 16))
    )
    key_col = unique_column_name(docs, "key")
    hits_col = unique_column_name(docs, "hits")
    hits_by_key = broadcast_if_small(hits, row_bytes).select(
        F.col("row").alias(key_col), F.struct("hit_words", "item_ids").alias(hits_col)
    )
    return (
        docs.withColumn(key_col, _row_key())
        .join(hits_by_key, key_col, "left")
        .drop(key_col),
        hits_col,
    )


def _explode_windows(df: DataFrame, max_length: int) -> DataFrame:
    """Explode ``words`` into sliding windows of ``length``, each with its ``start`` and hash."""
    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    tokens = [
        F.when(length > offset, words[start + offset]) for offset in range(max_length)
    ]
    return (
        df.withColumn("start", F.explode(indices(F.size(words) - length + 1)))
        .withColumns(
            {"hash": F.xxhash64(*tokens), "window": F.slice(words, start + 1, length)}
        )
        .drop("words")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _extract_words().alias("words")
    )
    non_empty = items.where(F.size("words") > 0)
    windows = _explode_windows(
        non_empty.withColumn("length", F.least(F.size("words"), F.lit(window))), window
    )
    return windows.select(
        "hash", F.col("window").alias("item_window"), "item_id"
    ).distinct()


def _join_on_hash(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    if is_broadcastable(
        item_windows, F.octet_length(F.concat_ws(" " * 16, "item_window", "item_id"))
    ):
        return doc_windows.join(F.broadcast(item_windows), "hash")
    return apply_bloom_filter(doc_windows, item_windows, "hash").join(
        item_windows, "hash"
    )


def _find_hits(docs: DataFrame, item_windows: DataFrame, window: int) -> DataFrame:
    lengths = collect_at_most(
        item_windows.select(F.size("item_window")).distinct(), window
    )
    window_length = F.explode(
        F.lit([length for (length,) in lengths]).cast("array<int>")
    )
    tokenized = docs.select(_row_key().alias("row"), _extract_words().alias("words"))
    candidates = _join_on_hash(
        _explode_windows(tokenized.withColumn("length", window_length), window),
        item_windows,
    )
    # A plain equality would be pushed into the join key, forcing a copy of every window's words.
    matches = candidates.where(
        F.array_contains(F.array("window"), F.col("item_window"))
    )
    hit_ranges = F.collect_set(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    return matches.groupBy("row").agg(
        F.sort_array(F.array_distinct(F.flatten(hit_ranges))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
