"""Synthetic text generators, test helpers and reference implementations for the LLM operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id long, text string"
# Column names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "gone",
    "hits",
    "count",
    "digest",
    "tokens",
    "Kept",
    "line_no",
    "a.b",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"map('of', '{name}') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghéñ", k=rng.randint(3, 8))) for _ in range(count)
    ]


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = make_random_text(rng, 1)
    return " ".join(tokens)


def read_sample_column(
    folder: str, table_name: str, key_column: str, value_column: str
) -> dict:
    arrow_table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect a mapping from the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def make_shingles(tokens: list[str], width: int = 5) -> frozenset[tuple[str, ...]]:
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_similar_pairs(sets: Mapping, threshold_percent: int = 75) -> set[tuple]:
    """Return all key pairs (smaller key first) whose sets meet the Jaccard similarity threshold."""
    inverted_index = defaultdict(list)
    for key in sorted(sets):
        for element in sets[key]:
            inverted_index[element].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    return {
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(sets[left]) + len(sets[right]) - overlap)
    }
