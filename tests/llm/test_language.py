from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import language, queries
from stayline.llm.code_table import code_table
from stayline.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import DOCS_SCHEMA, read_sample_column, with_conflicting_columns
from tests.support import assert_same_rows

LABELLED_TEXTS = [
    ("en", "the cat sat on the mat with the other cats"),
    ("en", "then there were three of them"),
    ("de", "die größte Katze sitzt über der Straße"),
    ("de", "dann waren es drei"),
    ("de", ""),
    ("de", None),
    (None, "ceci n'a pas de langue"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    )


@pytest.fixture(scope="module")
def stored_model(spark):
    labelled_df = spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    return train_language_model(labelled_df, max_grams=60)


def reference_code_length(examples, text, order=3):
    counts_by_context = defaultdict(Counter)
    for example in examples:
        padded = b"\xff" * order + example.encode()
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts_by_context[padded[pos - length : pos]][padded[pos]] += 1
    padded = b"\xff" * order + text.encode()
    bits = 0.0
    for pos in range(order, len(padded)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := counts_by_context.get(padded[pos - length : pos]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits += math.log2(total / counts.get(padded[pos], len(counts)))
                if padded[pos] in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("portion_bytes", [language.PORTION_BYTES, 7])
def test_code_lengths_match_reference(model, monkeypatch, portion_bytes):
    monkeypatch.setattr(language, "PORTION_BYTES", portion_bytes)
    texts = ["the mat", "t", "", "größere Straßen", "日本語 \0 zzz", "there " * 30]
    training_sets = [
        [text for label, text in LABELLED_TEXTS if label == lang and text]
        for lang in model.trees
    ]
    expected = [
        [reference_code_length(examples, text) for examples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts).cast(pa.binary())), expected
    )


def test_probabilities_sum_to_one(model):
    assert model.languages == ["de", "en"]
    for tree in model.trees.values():
        for context in (b" th", b"xhe", b"qqq", b"\xff\xff\xff"):
            ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_code_lengths_from_stored_counts_match_context_trees(
    table, model, stored_model
):
    assert stored_model.counts.count() == sum(
        len(tree.keys) for tree in model.trees.values()
    )
    contexts = (b" th", b"xhe", b"qqe", b"qqq", b"\0\0\0", b"\xff\xff\xff")
    ngrams = np.concatenate(
        [int.from_bytes(context, "big") * 256 + np.arange(256) for context in contexts]
    )
    ngrams_df = table("gram long", *ngrams.tolist())
    code_lengths = dict(
        code_table(ngrams_df, stored_model.counts, stored_model.languages, 3).collect()
    )
    expected = np.transpose(
        [tree.code_lengths(ngrams) for tree in model.trees.values()]
    )
    np.testing.assert_allclose([code_lengths[ngram] for ngram in ngrams], expected)


def test_stored_model_scores_match_broadcast_model(table, model, stored_model):
    texts = [
        None,
        "",
        "12 + 3",
        "the cats",
        "the cats",
        "日本語",
        "größere Straßen " * 150_000,
    ]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *zip([1, 2, 3, 4, 4, None, 5], texts))
    )
    result_df, expected_df = (
        identify_language(docs_df, lang_model) for lang_model in (stored_model, model)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df.drop("text"), expected_df.drop("text").collect())
    assert filter_by_language(table(DOCS_SCHEMA), stored_model).isEmpty()


def test_every_edge_case_row_gets_a_prediction(table, model):
    long_text = "the cat " * 1_000 + "die Katze " * 300_000
    texts = [None, "", "12 + 3 = 15 😀", "the cats", "the cats", "die Katze", long_text]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *zip([1, 2, 3, 4, 4, None, 5], texts))
    )
    rows = identify_language(docs_df.selectExpr("*", "'old' AS score"), model).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "de",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert all(0.5 < row.score <= 1 for row in rows[3:])
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[3:]
    assert filter_by_language(docs_df, model, ["en"]).count() == 2


def test_filters_out_unseen_script(table, model):
    assert filter_by_language(
        table(DOCS_SCHEMA, (1, "これは日本語の文章です")), model
    ).isEmpty()


def test_breaks_ties_alphabetically(table):
    tied_model = train_language_model(
        table("lang string, text string", ("b", "same"), ("a", "same"))
    )
    assert identify_language(table(DOCS_SCHEMA, (1, "same")), tied_model).first()[
        2:4
    ] == ("a", 0.5)


def test_handles_empty_inputs(table, model):
    empty_model = train_language_model(table("lang string, text string"))
    assert (
        identify_language(table(DOCS_SCHEMA, (1, "the cat")), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert filter_by_language(table(DOCS_SCHEMA, (1, "the cat")), empty_model).isEmpty()
    assert identify_language(table(DOCS_SCHEMA), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, larger_folder):
    labels = read_sample_column(larger_folder, "documents", "doc_id", "lang")
    rows = queries.language_predictions(spark, larger_folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
