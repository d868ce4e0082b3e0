"""Sequence packing for tokenized documents, splitting only those that exceed the capacity.

The plan (``packing_plan``) is computed from a histogram of chunk lengths, whose size is bounded by
the capacity. Each chunk is then assigned a slot by its rank among chunks of the same length. Ranks
are computed in salted groups to avoid skew, even if a third of all chunks have the same length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.columns import hash_bucket
from stayline.llm.packing_plan import SequenceLayout, plan_sequences
from stayline.llm.tables import select_corpus_columns, store
from stayline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    slice_by_weight,
    concat_ranges,
)
from stayline.llm.tokenizing import encoder_for
from stayline.sources import files
from stayline.sources.small import collect_at_most, create_small_dataframe

NUM_SALTS = 1024
PORTION_BYTES = 1 << 22
_ID_TYPE = np.dtype("<u4")
_UNHASHABLE = re.compile("map<|variant")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return the chunks from ``split_into_chunks``, each with its ``sequence_id`` and ``offset``."""
    return assign_chunks_to_sequences(
        split_into_chunks(docs, tokenizer_path, capacity, end_id), capacity
    )


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 token ids). A null or empty text yields only
    ``end_id``. Every row is a document, even with a null or duplicate id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    if not (tokenizer_config := files.read_bytes(spark, tokenizer_path).decode()):
        raise FileNotFoundError(f"The tokenizer is absent: {tokenizer_path}")
    texts = select_corpus_columns(docs).select(
        "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    )
    chunk_batches = partial(
        _tokenize_and_chunk,
        spark.sparkContext.broadcast(tokenizer_config),
        capacity,
        end_id,
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to every row based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties between chunks of equal
    length are broken by a row hash, so the result does not depend on input partitioning. Other
    columns are preserved unless they have the same name as an added column.
    """
    nested = chunks.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    hashable_cols = (
        F.col("row")[name]
        for name, dtype in chunks.dtypes
        if not _UNHASHABLE.search(dtype)
    )
    hashed_chunks = store(nested.withColumn("draw", F.xxhash64(*hashable_cols)))
    length_counts = dict(
        collect_at_most(hashed_chunks.groupBy("length").count(), capacity)
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    schema = "length long, first_rank long, ranks long, each long, first_sequence long, at long"
    slots = create_small_dataframe(
        chunks.sparkSession,
        _iter_slots(plan_sequences(length_counts, capacity)),
        schema,
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    joined = _rank_within_length(hashed_chunks).join(F.broadcast(slots), "length")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("each")
    )
    offset = F.col("at") + relative_rank % F.col("each") * F.col("length")
    output_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    matched = joined.where((relative_rank >= 0) & (relative_rank < F.col("ranks")))
    return matched.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    chunk = F.struct("offset", "doc_id", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("all")
    )
    token_ids = F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
    )


def _tokenize_and_chunk(
    tokenizer_config: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    for doc_ids, texts in (batch.columns for batch in batches):
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), PORTION_BYTES
        ):
            token_ids, token_counts = encoder_for(tokenizer_config.value).encode(
                texts[batch_slice]
            )
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                _ID_TYPE, copy=False
            )
            chunk_counts = token_counts // capacity + 1
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
            )
            byte_offsets = pa.array(
                np.r_[0, np.cumsum(lengths)] * _ID_TYPE.itemsize, pa.int32()
            )
            buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)]
            chunk_bytes = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield doc_ids[batch_slice].take(
                doc_indices
            ), chunk_indices, chunk_indices * capacity, lengths, chunk_bytes


def _iter_slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and start offset for each length in each layout."""
    next_rank, sequence_id = Counter(), 0
    for chunks, num_sequences in layouts:
        offset = 0
        for length, per_sequence in sorted(chunks.items(), reverse=True):
            yield length, next_rank[
                length
            ], per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` among rows of the same length."""
    group_keys = ["length", "salt"]
    salted = chunks.withColumn("salt", hash_bucket(NUM_SALTS, "draw"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy(*group_keys)
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("draw")) - 1
    )
    ranked = salted.withColumn("within", local_rank).join(group_offsets, group_keys)
    return ranked.select(
        "length", "row", (F.col("before") + F.col("within")).alias("rank")
    )
