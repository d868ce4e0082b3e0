"""Exact substring deduplication using a suffix array partitioned into buckets.

A corpus-wide suffix array cannot be built on one machine, but only suffixes with a common prefix
need to be compared. Texts are therefore split into segments and bucketed by anchor (``segments``):

1. A segment that is alone in its bucket contains no repeat. This rules out most of a corpus.
2. Identical segments are deduplicated by a 128-bit digest. All their occurrences are repeats.
3. If a bucket still has several distinct segments, their bytes are fetched and their suffixes are
   sorted (``suffix_sort``). A suffix that matches an adjacent one for the full window length starts
   a repeat.

Skewed buckets are split using progressively longer anchors until all are small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm import segments
from stayline.llm.columns import indices, hash_bucket
from stayline.llm.suffix_sort import sort_suffixes
from stayline.llm.tables import (
    select_corpus_columns,
    keeps_only_its_result,
    deduplicate_by_id,
    store,
)
from stayline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    slice_by_weight,
    concat_ranges,
    rows_of,
    find_run_boundaries,
    rows_to_columns,
)

SEGMENTS_PER_BUCKET = 4000
_SUFFIXES_PER_BATCH = 1 << 16
_DOCUMENTS_PER_BATCH = 500
_SPAN_SCHEMA = "doc_id long, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    Texts are processed in full, as UTF-8. A byte is removed if it is in a substring of ``length``
    bytes that also occurs elsewhere, in the same or another document, overlapping or not. All
    occurrences are removed, so no tie-break is needed. Spans are the maximal removed ranges, with
    exclusive ends. They may split a multibyte character, so ``kept`` holds the remaining bytes as
    binary; ``make_valid_utf8`` converts it back to text.

    Null text is treated as empty. Rows with a null id are kept intact and excluded from matching.
    Rows that share an id are deduplicated with ``deduplicate_by_id``. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = deduplicate_by_id(select_corpus_columns(docs), "doc_id").select(
        "doc_id", text_bytes
    )
    eligible_texts = texts.dropna().where(F.octet_length("text") >= length)
    texts_with_spans = texts.join(
        _find_repeated_spans(eligible_texts, length), "doc_id", "left"
    )
    return map_batches(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


@keeps_only_its_result
def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each document that has any."""
    all_segments = store(
        map_batches(texts, partial(segments.cut_into_segments, length), segments.SCHEMA)
    )
    shared_buckets = store(
        all_segments.groupBy("bucket")
        .count()
        .where(F.col("count") > 1)
        .select("bucket")
    )
    candidates = store(all_segments.join(shared_buckets, "bucket"))
    representative = F.min(
        F.struct("doc_id", "start", "windows", "lead", "bucket")
    ).alias("example")
    digest_counts = candidates.groupBy("digest").agg(
        F.count("*").alias("copies"), representative
    )
    distinct = store(digest_counts.select("digest", "copies", "example.*"))

    # Find duplicates by anti-joining the singletons. Unlike a digest, a position is never a hot key.
    join_keys = ["doc_id", "start"]
    singletons = distinct.where(F.col("copies") == 1).select(*join_keys)
    end = F.col("start") + F.col("windows") + (length - 1)
    full_spans = candidates.join(singletons, join_keys, "left_anti").select(
        *join_keys, end
    )

    bucket_stats = distinct.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("copies").alias("fewest")
    )
    unresolved_buckets = store(
        bucket_stats.where("n > 1 AND fewest = 1").select("bucket")
    )
    with_bytes = _fetch_segment_bytes(
        distinct.join(unresolved_buckets, "bucket"), texts, length
    )
    rebucketed = _split_skewed_buckets(with_bytes, length).select(
        "bucket", "doc_id", "start", "bytes"
    )
    partial_spans = map_groups(
        rebucketed, ["bucket"], partial(_find_repeats_in_buckets, length), _SPAN_SCHEMA
    )
    return _merge_spans(partial_spans.union(full_spans))


def _fetch_segment_bytes(
    segments_df: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Fetch each segment's bytes, joining each document once regardless of its segment count."""
    segment = F.struct("bucket", "start", "windows", "lead")
    segments_by_doc = segments_df.groupBy("doc_id").agg(
        F.collect_list(segment).alias("wanted")
    )
    joined = texts.join(segments_by_doc, "doc_id")
    segment_bytes = F.substring(
        "text", F.col("start") + 1, F.col("windows") + (length - 1)
    )
    with_bytes = joined.select("doc_id", "text", F.inline("wanted")).withColumn(
        "bytes", segment_bytes
    )
    return store(with_bytes.drop("text"))


def _split_skewed_buckets(rows: DataFrame, length: int) -> DataFrame:
    """Split oversized buckets, keeping identical windows together.

    At stride 1 the bucket key is a hash of the whole window, so a bucket holds only duplicates.
    Each needs just one other copy in its bucket to be detected, so these buckets are salted.
    """
    result, stride = rows.limit(0), length // 2 + 1
    while True:
        bucket_sizes = rows.groupBy("bucket").count()
        skewed_buckets = store(bucket_sizes.where(F.col("count") > SEGMENTS_PER_BUCKET))
        if skewed_buckets.isEmpty():
            return result.unionByName(rows)
        result = result.unionByName(rows.join(skewed_buckets, "bucket", "left_anti"))
        rows = rows.join(skewed_buckets, "bucket")
        if stride == 1:
            return result.unionByName(_salt_duplicate_windows(rows))
        stride = (stride + 4) // 5
        rows = store(_extend_anchors(rows, length, stride))


def _extend_anchors(rows: DataFrame, length: int, stride: int) -> DataFrame:
    """Split segments every ``stride`` windows, counting from the anchor, and rebucket them.

    All windows of a subsegment contain the same ``length - stride + 1`` bytes around the anchor,
    as does any identical window. Those bytes are hashed into the new bucket key.
    """
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - F.col("windows") + 1
    bands = F.sequence(
        last_lead - last_lead % stride, lead - lead % stride, F.lit(stride)
    )
    new_lead = F.least(lead, band + (stride - 1))
    window_count = new_lead - F.greatest(last_lead, band) + 1
    extended_anchor = F.substring("bytes", lead - band + 1, length - stride + 1)
    return rows.withColumn("band", F.explode(bands)).select(
        "doc_id",
        F.xxhash64(band, extended_anchor).alias("bucket"),
        (F.col("start") + lead - new_lead).alias("start"),
        window_count.alias("windows"),
        new_lead.alias("lead"),
        F.substring("bytes", lead - new_lead + 1, window_count + (length - 1)).alias(
            "bytes"
        ),
    )


def _salt_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Salt each window's duplicates into small buckets, replicating the first occurrence to all."""
    position = F.struct("doc_id", "start")
    first_occurrences = store(
        windows.groupBy("bytes").agg(F.min(position).alias("first"))
    )
    num_buckets = F.ceil(F.col("count") / SEGMENTS_PER_BUCKET)
    row_salt = F.array(hash_bucket(num_buckets, "doc_id", "start"))
    salt = F.explode(
        F.when(position == F.col("first"), indices(num_buckets)).otherwise(row_salt)
    )
    salted = windows.join(first_occurrences, "bytes").withColumn("turn", salt)
    return salted.withColumn("bucket", F.xxhash64("bucket", "turn")).drop(
        "count", "first", "turn"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.sum("opens").over(window)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = runs.groupBy("doc_id", "run").agg(span.alias("span"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _find_repeats_in_buckets(
    length: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Yield the span from the first to the last repeated window of each segment with a repeat.

    All windows of a segment overlap, so every byte of that span is covered by a repeated window.
    """
    all_window_counts = (
        pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64) - length + 1
    )
    bucket_sizes = np.add.reduceat(all_window_counts, bounds[:-1])
    for buckets in slice_by_weight(bucket_sizes, _SUFFIXES_PER_BATCH):
        rows = slice(bounds[buckets.start], bounds[buckets.stop])
        window_counts = all_window_counts[rows]
        text = b"".join(batch["bytes"][rows].to_pylist())
        segment_offsets = np.r_[0, np.cumsum(window_counts + length - 1)[:-1]]
        suffixes = concat_ranges(segment_offsets, window_counts)
        suffix_array, is_repeat = sort_suffixes(
            text, suffixes, bucket_sizes[buckets], length
        )
        starts = np.sort(suffix_array[is_repeat | np.r_[is_repeat[1:], False]])
        if len(starts):
            segment_indices = np.searchsorted(segment_offsets, starts, side="right") - 1
            run_bounds = find_run_boundaries(segment_indices)
            segment_indices = segment_indices[run_bounds[:-1]]
            shift = (
                batch["start"][rows].to_numpy()[segment_indices]
                - segment_offsets[segment_indices]
            )
            doc_ids = batch["doc_id"][rows].to_numpy()[segment_indices]
            yield doc_ids, starts[run_bounds[:-1]] + shift, starts[
                run_bounds[1:] - 1
            ] + shift + length


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    def build_row(doc_id: int | None, text: bytes, spans: list[dict] | None) -> tuple:
        bounds = [
            0,
            *(offset for span in spans or () for offset in span.values()),
            len(text),
        ]
        remaining_bytes = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return doc_id, len(text), spans or [], remaining_bytes

    for batch in batches:
        for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            yield rows_to_columns(
                starmap(build_row, rows_of(batch.slice(start, _DOCUMENTS_PER_BATCH)))
            )
