from __future__ import annotations

import random
import re

import pytest

from stayline.llm import near_duplicates, queries
from stayline.llm.chosen_path import ChosenPathForest
from stayline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm import support
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)


def reference_clusters(texts):
    shingles = {
        doc_id: support.make_shingles(
            re.findall(r"[^ \t-\r]+", support.ascii_lower(text))
        )
        for doc_id, text in texts.items()
    }
    roots = support.find_connected_components(
        shingles, support.find_similar_pairs(shingles)
    )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def test_sample_documents_match_brute_force(spark, larger_folder):
    texts = support.read_sample_column(larger_folder, "documents", "doc_id", "text")
    assert collect_by_id(
        queries.near_duplicate_documents(spark, larger_folder)
    ) == reference_clusters(texts)


def test_large_and_transitive_clusters_match_brute_force(
    table, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TILE", 40)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 1_500)
    rng = random.Random(2)
    base = make_random_text(rng, 100)
    passage = make_random_text(rng, 60)
    chain = [make_random_text(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
        + chain
        + [chain[9]] * 40
    )
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(5, 60))}" for _ in range(80)
    ]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, *docs.items()), ChosenPathForest(leaf_size=12)
    )
    assert collect_by_id(result_df) == reference_clusters(docs)


def test_handles_edge_cases_and_similarity_at_threshold(table):
    long_text = make_random_text(random.Random(3), 60_000)
    docs = {
        1: None,
        2: "",
        3: " \t\n",
        4: " \t\n",
        5: "One two",
        6: "one\x0bTWO ",
        7: "É two",
        8: "é two",
        9: "a b c d e f g",
        10: "a b c d e f g h",
        11: "a b c d e f",
        12: long_text,
        13: f"changed {long_text}",
        14: long_text[: len(long_text) // 2],
        15: "one two",
    }
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *docs.items(), (5, docs[5]), (None, docs[5]))
    )
    expected = reference_clusters(docs)
    assert [expected[doc_id][1] for doc_id in (4, 6, 8, 10, 11, 13, 14)] == [
        4,
        5,
        8,
        9,
        11,
        12,
        14,
    ]
    assert collect_by_id(cluster_near_duplicates(docs_df)) == {
        **expected,
        None: (1, None, True),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        collect_by_id(deduplicated_df)
    ) == {None, *docs} - {6, 10, 13}


def test_handles_empty_input(table):
    assert cluster_near_duplicates(table(DOCS_SCHEMA)).isEmpty()


def test_higher_recall_requires_more_trees():
    assert (
        1
        < ChosenPathForest(recall=0.9).trees
        < ChosenPathForest().trees
        < ChosenPathForest(recall=0.9999).trees
    )
    assert ChosenPathForest(threshold=1).trees == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest(recall=1)
