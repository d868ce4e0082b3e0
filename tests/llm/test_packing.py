from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayline.llm import queries, tokenizing
from stayline.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_documents,
    assign_chunks_to_sequences,
)
from stayline.llm.packing_plan import ChunkPool, best_fit_decreasing, plan_sequences
from tests.llm.support import (
    DOCS_SCHEMA,
    make_random_text,
    read_sample_column,
    with_conflicting_columns,
)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def count_sequences(rows, capacity):
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(40))
def test_plan_assigns_every_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 500])
    counts = {
        rng.randint(1, capacity): rng.choice([1, 1, 2, 3, 50])
        for _ in range(rng.randint(1, 60))
    }
    assigned_counts = Counter()
    for layout, num_sequences in plan_sequences(counts, capacity):
        assert 0 < sum(layout.elements()) <= capacity and num_sequences > 0
        assigned_counts.update(
            {length: count * num_sequences for length, count in layout.items()}
        )
    assert assigned_counts == counts
    best_fit_count = sum(
        num_sequences for _, num_sequences in best_fit_decreasing(counts, capacity)
    )
    assert best_fit_count == reference_best_fit(Counter(counts).elements(), capacity)


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(num_sequences for _, num_sequences in plan_sequences(counts, 100)) == 9
    assert (
        sum(num_sequences for _, num_sequences in best_fit_decreasing(counts, 100))
        == 11
    )


def test_plan_stays_compact_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 50) for length in range(1, 513)}
    layouts = plan_sequences(counts, 512)
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    assert (
        len(layouts) < 2_000
        and sum(num_sequences for _, num_sequences in layouts) < 1.0001 * lower_bound
    )


def test_removing_chunks_updates_subset_sum_index():
    pool = ChunkPool({2: 1, 3: 2, 5: 1, 9: 4}, 20)
    pool.remove(Counter({3: 2, 9: 1}), 1)
    np.testing.assert_array_equal(pool.ways, ChunkPool({2: 1, 5: 1, 9: 3}, 20).ways)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 2_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizing.encoder_for(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    assert isinstance(encoder, tokenizing.CachedWordEncoder) == (
        name == queries.TOKENIZER_FILE
    )
    parts = [" ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\u00a0", "\u0301", "\0"]
    parts += [
        "'s",
        "'",
        "ΑΣ",
        "İ",
        "e",
        "Hello",
        "12",
        "!?",
        "日本",
        "😀",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(50)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_edge_case_rows_round_trip_through_packing(table, like_a_cluster):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 15),
        (4, "a " * 16),
        *[(5, "twice")] * 2,
    ]
    rows += [
        (6, make_random_text(random.Random(10), 20_000)),
        *((10 + n, "the same") for n in range(200)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(table(DOCS_SCHEMA, *rows)),
        queries.get_default_tokenizer_path(),
        16,
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(reference_chunks(rows, 16))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(actual, 16) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_assignment_preserves_extra_columns_and_rejects_oversized_chunks(table):
    chunks_df = with_conflicting_columns(
        table("length int, offset string, rank int", (3, "old", 7), (5, "old", 8))
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, 8).select(
        "rank", "sequence_id", "offset"
    )
    assert sorted(map(tuple, assigned_df.collect())) == [(7, 0, 5), (8, 0, 0)]
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_chunks_to_sequences(chunks_df, 4)


def test_handles_empty_input_and_raises_on_missing_tokenizer(table, tmp_path):
    assert pack_documents(
        table(DOCS_SCHEMA), queries.get_default_tokenizer_path()
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        split_into_chunks(table(DOCS_SCHEMA), str(tmp_path / "absent.json"))


def test_sample_documents_are_packed_near_optimally(spark, larger_folder):
    texts = read_sample_column(larger_folder, "documents", "doc_id", "text")
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(texts.items(), 4096)
    ]
    actual = queries.packed_chunks(spark, larger_folder).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        count_sequences(actual, 4096)
        <= math.ceil(sum(row.length for row in actual) / 4096) + 1
    )
