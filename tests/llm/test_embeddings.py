from __future__ import annotations

import math

import numpy as np
import pytest

from stayline.llm import embeddings, queries
from stayline.llm.embeddings import PivotIndex, cluster_embeddings
from tests.llm.support import (
    collect_by_id,
    read_sample_column,
    find_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, label string, embedding array<double>"


def reference_clusters(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {
        node: (adjacency[node].sum() - 1, root, root == node)
        for node, root in roots.items()
    }


def make_vectors_df(table, matrix, labels):
    return table(
        VECTORS_SCHEMA, *zip(range(len(matrix)), map(str, labels), matrix.tolist())
    )


def test_recall_of_pairs_just_above_the_threshold(table):
    rng = np.random.default_rng(6)
    originals, noise = rng.normal(size=(2, 1_500, 64))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    noise -= originals * (noise * originals).sum(axis=1, keepdims=True)
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosines = np.repeat([0.9801, 0.9799], [1_200, 300])[:, None]
    matrix = np.r_[originals, cosines * originals + np.sqrt(1 - cosines**2) * noise]
    labels = np.zeros(len(matrix), int)
    actual = collect_by_id(cluster_embeddings(make_vectors_df(table, matrix, labels)))
    expected = reference_clusters(matrix, labels)
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert sum(degree for degree, _, _ in actual.values()) >= 0.99 * 2 * 1_200


@pytest.mark.parametrize("per_slice", [embeddings.VECTORS_PER_SLICE, 25])
def test_neighbor_counts_are_exact_for_skewed_cluster_with_duplicates(
    table, monkeypatch, like_a_cluster, per_slice
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_SLICE", per_slice)
    rng = np.random.default_rng(7)
    cluster = rng.normal(size=32) + 0.13 * rng.normal(size=(150, 32))
    matrix = rng.permutation(
        np.r_[cluster, cluster[[0] * 60], 3 * cluster[:5], rng.normal(size=(200, 32))]
    )
    labels = (rng.random(len(matrix)) < 0.2).astype(int)
    result_df = cluster_embeddings(make_vectors_df(table, matrix, labels))
    assert collect_by_id(result_df) == reference_clusters(matrix, labels)


def test_invalid_or_incomparable_vectors_form_singleton_clusters(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, "a", vector) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, None, [1.0, 2.0]), (21, None, [1.0, 2.0]), (22, "b", [1.0, 2.0])]
    rows += [(23, "a", [1.0, 2.0, 0.0]), (24, "a", [1.0] * 5_000)]
    singletons = {row[0]: (0, row[0], True) for row in rows}
    rows += [(30, "a", [1.0, 2.0]), (30, "a", [1.0, 2.0]), (None, "a", [1.0, 2.0])]
    rows += [(31, "a", [1e300, 2e300]), (32, "a", [1e-300, 2e-300])]
    actual = collect_by_id(
        cluster_embeddings(with_conflicting_columns(table(VECTORS_SCHEMA, *rows)))
    )
    clustered = {30: (2, 30, True), 31: (2, 30, False), 32: (2, 30, False)}
    assert actual == {**singletons, **clustered, None: (0, None, True)}


def test_handles_single_pivot_and_empty_input(table):
    vectors_df = table(
        VECTORS_SCHEMA, (1, "a", [1.0, 0.0]), (2, "a", [1.0, 0.1]), (3, "a", [0.0, 1.0])
    )
    actual = collect_by_id(
        cluster_embeddings(vectors_df, index=PivotIndex(max_pivot_bytes=1))
    )
    assert actual == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}
    assert cluster_embeddings(table(VECTORS_SCHEMA)).isEmpty()


def test_sample_vectors_match_brute_force(spark, larger_folder):
    vectors, labels = (
        read_sample_column(larger_folder, "embeddings", "vec_id", c)
        for c in ("embedding", "label")
    )
    ids = sorted(vectors)
    clusters = reference_clusters(
        np.array([vectors[vec_id] for vec_id in ids]),
        [labels[vec_id] for vec_id in ids],
    )
    expected = {
        ids[node]: (degree, ids[root], is_root)
        for node, (degree, root, is_root) in clusters.items()
    }
    assert (
        collect_by_id(queries.near_duplicate_embeddings(spark, larger_folder))
        == expected
    )
