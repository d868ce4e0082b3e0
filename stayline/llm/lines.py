"""Corpus-wide line deduplication using built-in Spark functions.

This is an exact set-similarity join with prefix, positional and length filters (Xiao, Wang, Lin and
Yu, 2008). Under any global token ordering, two sets can be similar only if their prefixes share a
token. Candidates are pruned in stages, none of which introduces false negatives:

1. Deduplicate identical lines, keeping the first occurrence.
2. Prune lines whose prefix would contain only unique tokens, since they cannot match. Counting a
   quarter of all word n-grams rules out most lines and avoids sorting their tokens.
3. Sort the tokens of the remaining lines by ascending frequency and index their prefixes.
4. Compare each line with the representatives of its tokens' posting lists. Only unmatched lines
   probe the full lists, so a large cluster of near-duplicates is never expanded into all pairs.

Tokens are compared by 64-bit hashes, and identical lines are detected by 128-bit digests.
"""

from __future__ import annotations

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.rules import with_pushdown_barrier
from stayline.llm.columns import indices, let
from stayline.llm.tables import (
    broadcast_if_small,
    select_corpus_columns,
    keeps_only_its_result,
    deduplicate_by_id,
    store,
    unique_column_name,
)

_LINE_KEY = ["doc_id", "line_no"]
# Shorter shingles are rarely unique, so the prefilter (stage 2) is skipped for them.
_MIN_PREFILTER_WIDTH = 4


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of every line that matches an earlier one.

    Text is split on line feeds, and lines are ordered by document id and line number. A line's
    tokens are its distinct lowercase shingles of ``shingle_words`` words; a shorter line is a single
    token. Lines match if their Jaccard similarity is at least ``threshold``, whether or not the
    earlier line is itself a duplicate. Single-word shingles are supported, but few of them are
    rare, so the number of candidate pairs grows quadratically with corpus size.

    Blank lines, null texts and rows with a null id never match. Long lines are not truncated. Rows
    with the same id are deduplicated, keeping the greatest. Other columns are ignored.
    """
    return _find_duplicates(
        deduplicate_by_id(select_corpus_columns(docs), "doc_id"),
        threshold,
        shingle_words,
    )


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    drop_emptied: bool = False,
    removed_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with the lines reported by ``find_duplicate_lines`` removed from ``text``.

    Everything else is preserved, including null texts and blank lines. If ``drop_emptied`` is set,
    documents reduced to whitespace by the removal are dropped. ``removed_column`` names a column to
    add or overwrite with the removed line numbers.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    join_key = unique_column_name(docs, "key")
    line_nos_col = unique_column_name(docs, "gone")
    removals = _group_by_document(
        _find_duplicates(select_corpus_columns(docs), threshold, shingle_words)
    ).toDF(join_key, line_nos_col)
    joined = docs.join(removals, F.col("doc_id") == F.col(join_key), "left").drop(
        join_key
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(indices(F.size(lines)), F.col(line_nos_col))
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("text").cast("string")
    is_unchanged = F.col(line_nos_col).isNull()
    result = joined.withColumn(
        "text",
        F.when(is_unchanged, text).otherwise(let(_split_lines(text), rebuild_text)),
    )
    if drop_emptied:
        result = result.where(is_unchanged | text.rlike(r"\S"))
    if removed_column:
        result = result.withColumn(
            removed_column, F.coalesce(F.sort_array(line_nos_col), F.array())
        )
    return result if removed_column == line_nos_col else result.drop(line_nos_col)


@keeps_only_its_result
def _find_duplicates(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    min_jaccard = Fraction(str(threshold))
    docs = docs.dropna()
    exact_duplicates = store(_find_exact_duplicates(docs))
    candidates = store(
        _filter_candidate_lines(
            _get_remaining_lines(docs, exact_duplicates), min_jaccard, width
        )
    )
    line_ids = store(
        candidates.orderBy(*_LINE_KEY).withColumn(
            "line", F.monotonically_increasing_id()
        )
    )
    token_sets = store(_build_token_sets(docs, line_ids, width))
    postings = store(_build_prefix_index(token_sets, min_jaccard))
    token_sets = store(token_sets.join(postings.select("line").distinct(), "line"))
    matched = store(
        _find_matching_lines(
            postings, store(_select_representatives(postings)), token_sets, min_jaccard
        )
    )
    unmatched = store(postings.join(matched, "line", "left_anti"))
    matched = store(
        matched.union(
            _find_matching_lines(unmatched, postings, token_sets, min_jaccard)
        )
    )
    return exact_duplicates.union(line_ids.join(matched, "line").select(*_LINE_KEY))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _group_by_document(line_keys: DataFrame) -> DataFrame:
    """Return one row per document, collecting ``line_no`` and other columns into parallel arrays."""
    array_cols = [F.collect_list(name).alias(name) for name in line_keys.columns[1:]]
    grouped = store(line_keys.groupBy("doc_id").agg(*array_cols))
    return broadcast_if_small(grouped, 8 * len(array_cols) * F.size("line_no"))


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    hash_cols = {name: F.xxhash64(F.lit(name), "line") for name in ("high", "low")}
    digests = store(
        lines.where(F.col("line").rlike(r"\S")).withColumns(hash_cols).drop("line")
    )
    duplicate_digests = store(
        digests.groupBy(*hash_cols).count().where(F.col("count") > 1)
    )
    occurrences = store(
        digests.join(duplicate_digests.hint("shuffle_hash"), [*hash_cols])
    )
    line_key = F.struct(*_LINE_KEY)
    first_occurrences = store(
        occurrences.groupBy(*hash_cols).agg(F.min(line_key).alias("first"))
    )
    duplicates = occurrences.join(first_occurrences, [*hash_cols]).where(
        line_key > F.col("first")
    )
    return duplicates.select(*_LINE_KEY)


def _with_words(df: DataFrame) -> DataFrame:
    """Replace a document's ``lines`` with the ``words`` of the line at ``line_no``."""
    line = F.lower(F.col("lines")[F.col("line_no")])
    # Splitting on a literal space is much faster than splitting on a regular expression.
    for whitespace in "\t\v\f\r":
        line = F.replace(line, F.lit(whitespace), F.lit(" "))
    words = with_pushdown_barrier(F.array_remove(F.split(line, " "), ""))
    return df.withColumn("words", words).drop("text", "lines")


def _get_remaining_lines(docs: DataFrame, excluded_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not in ``excluded_lines``."""
    doc_lines = docs.join(
        _group_by_document(excluded_lines), "doc_id", "left"
    ).withColumn("lines", _split_lines("text"))
    remaining_line_nos = F.array_except(
        indices(F.size("lines")), F.coalesce("line_no", F.array())
    )
    return _with_words(
        doc_lines.withColumn("line_no", F.explode(remaining_line_nos))
    ).where(F.size("words") > 0)


def _token_count(width: int) -> Column:
    return F.greatest(F.size("words") - (width - 1), F.lit(1))


def _token_hash(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)`` using integer arithmetic."""
    scaled = size.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator)).cast("int")


def _filter_candidate_lines(
    lines: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Filter out lines whose prefix provably contains only tokens that are unique in the corpus.

    Counts n-grams one word shorter than a token: if one is unique, so are both tokens containing
    it. Only n-grams whose second word is their greatest are sampled. This rule is consistent across
    lines and never selects adjacent n-grams, so no token is counted twice. It needs two
    aggregations and no join, so a very frequent n-gram does not cause skew.
    """
    if width < _MIN_PREFILTER_WIDTH:
        return lines.select(*_LINE_KEY)
    num_tokens = _token_count(width)
    start = F.col("start")
    first, second, *others = (
        F.get("words", start + offset) for offset in range(width - 1)
    )
    is_sampled = reduce(operator.and_, (second > word for word in (first, *others)))
    num_covered = (start > 0).cast("int") + start.between(0, num_tokens - 1).cast("int")
    max_unmatched = num_tokens - _min_overlap(num_tokens, min_jaccard)
    # Start -1 is a per-line sentinel, so lines with no unique n-gram still appear in the aggregate.
    starts = F.sequence(F.lit(-1), _token_count(width - 1) - 1)
    ngrams = lines.withColumn("start", F.explode(starts)).where(
        (start < 0) | is_sampled
    )
    ngram_hash = F.when(start < 0, F.xxhash64(*_LINE_KEY)).otherwise(
        _token_hash(start, width - 1)
    )
    ngram_counts = ngrams.groupBy(ngram_hash).agg(
        F.count("*").alias("times"),
        F.min(num_covered / (max_unmatched + 0.5)).alias("part_of_prefix"),
        *(F.min(name).alias(name) for name in _LINE_KEY),
    )
    prefix_coverage = (
        ngram_counts.where("times = 1")
        .groupBy(*_LINE_KEY)
        .agg(F.sum("part_of_prefix").alias("shown"))
    )
    return prefix_coverage.where("shown < 1").select(*_LINE_KEY)


def _build_token_sets(docs: DataFrame, line_ids: DataFrame, width: int) -> DataFrame:
    """Return the distinct ``tokens`` and their count (``size``) for each ``line`` in ``line_ids``."""
    candidate_docs = docs.join(_group_by_document(line_ids), "doc_id").withColumn(
        "lines", _split_lines("text")
    )
    exploded = candidate_docs.select("lines", F.inline(F.arrays_zip("line_no", "line")))
    tokens = F.transform(
        indices(_token_count(width)), lambda start: _token_hash(start, width)
    )
    token_sets = _with_words(exploded).select(
        "line", F.array_distinct(tokens).alias("tokens")
    )
    return token_sets.withColumn("size", F.size("tokens"))


def _build_prefix_index(token_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build an inverted index of line prefixes, with tokens ordered rarest first.

    ``rest`` is the number of tokens from the current one onward. Tokens unique to one line sort
    first; they count toward the prefix length but need no posting.
    """
    tokens = token_sets.select("line", "size", F.explode("tokens").alias("token"))
    token_counts = store(tokens.groupBy("token").count().where(F.col("count") > 1))
    frequency_desc_window = Window.partitionBy("line").orderBy(
        F.desc("count"), F.desc("token")
    )
    ranked = tokens.join(token_counts.hint("shuffle_hash"), "token").select(
        "token",
        "line",
        "size",
        F.row_number().over(frequency_desc_window).alias("rest"),
    )
    return ranked.where(F.col("rest") >= _min_overlap(F.col("size"), min_jaccard))


def _select_representatives(postings: DataFrame) -> DataFrame:
    """Select the earliest line and the line with the fewest rarer tokens from each posting list."""
    posting = F.struct("line", "size", "rest")
    min_position_posting = F.min_by(
        posting, F.struct(F.col("size") - F.col("rest"), "line")
    )
    representatives = postings.groupBy("token").agg(
        F.array(F.min(posting), min_position_posting).alias("entries")
    )
    return representatives.select("token", F.inline(F.array_distinct("entries")))


def _find_matching_lines(
    probes: DataFrame, index: DataFrame, token_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each ``line`` in ``probes`` that matches an earlier line in ``index``."""
    size = F.col("size")
    other_size = F.col("other_size")
    required_overlap = _min_overlap(size + other_size, min_jaccard / (1 + min_jaccard))
    length_filter = F.least(size, other_size) >= _min_overlap(
        F.greatest(size, other_size), min_jaccard
    )
    positional_filter = F.least("rest", "other_rest") >= required_overlap
    joined = probes.join(
        index.toDF("token", "other", "other_size", "other_rest"), "token"
    )
    candidates = joined.where(
        (F.col("other") < F.col("line")) & length_filter & positional_filter
    )
    pairs = candidates.select(
        "line", "other", required_overlap.alias("overlap")
    ).distinct()
    tokens = token_sets.select("line", "tokens")
    pairs_with_tokens = pairs.join(tokens, "line").join(
        tokens.toDF("other", "other_tokens"), "other"
    )
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens"))
    return (
        pairs_with_tokens.where(intersection_size >= F.col("overlap"))
        .select("line")
        .distinct()
    )
