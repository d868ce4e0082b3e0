from __future__ import annotations

import json
import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.models import text_classifier, token_weights
from stayline.models.text_classifier import (
    train_scorer,
    filter_valid_ratings,
    with_text_split,
)
from stayline.models.transformer import (
    MODEL_FILES,
    OnnxClassifier,
    classifier_scorer,
    onnx_scorer,
)
from stayline.operators.sentiment import with_keyword_score
from stayline.plans.learning import train_text_classifier
from stayline.plans.scoring import (
    load_transformer_with_fallback,
    load_token_scorer_with_fallback,
)
from stayline.plans.texts import (
    COMPARED_COLUMNS,
    compare_scorers,
    score_with_transformer,
)
from stayline.queries import common, sentiment, sql
from stayline.sources import files
from stayline.sources.inputs import read_table
from stayline.sources.schemas import RATED_TEXTS
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, assert_same_table, run_sql

# All texts, ratings and models in this file are synthetic.
TINY_MODEL = Path(__file__).parent / "tiny_classifier"


@pytest.mark.usefixtures("every_key_hot")
def test_scores_are_unchanged_when_vocabulary_exceeds_inline_limit(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(token_weights, "MAX_INLINE_TOKENS", 2)
    expected = run_sql(odd_folder, sql.load_statement("model_sentiment"))
    assert_same_table(sentiment.model_sentiment(spark, odd_folder), expected)


def test_token_scorer_truncation_can_be_disabled(table):
    weights_df = table("token string, weight int", ("awful", -1_000))
    texts_df = table("text string", "so " * 511 + "awful awful")
    truncated_score, full_score = (
        token_weights.token_weight_scorer(weights_df, max_tokens)
        .score(texts_df)
        .first()
        .sentiment_score
        for max_tokens in (512, None)
    )
    assert (truncated_score, full_score) == pytest.approx(
        (-1 / (1 + math.exp(-1)), -1 / (1 + math.exp(-2)))
    )


@pytest.mark.parametrize("fault", ["absent", "empty", "corrupt"])
def test_run_falls_back_to_keywords_without_valid_weights(
    spark, odd_folder, tmp_path, fault
):
    tables = make_edge_case_tables()
    weights = tables.pop("sentiment_weights")
    if fault == "empty":
        tables["sentiment_weights"] = weights.slice(0, 0)
    if fault == "corrupt":
        (tmp_path / "sentiment_weights.parquet").write_text("not a table")

    actual_df = sentiment.customer_sentiment_by_model(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(actual_df.select("engine").distinct(), [("keyword_fallback",)])
    expected = run_sql(odd_folder, sql.load_statement("customer_sentiment"))
    assert_same_table(actual_df.drop("engine"), expected)


def test_trained_classifier_outperforms_keywords_on_test_split(
    spark, larger_folder, store
):
    ratings_df = read_table(spark, larger_folder, RATED_TEXTS)
    texts_df = common.texts(spark, larger_folder)
    predictions_df = train_text_classifier(ratings_df, texts_df, store)
    keyword_df = with_keyword_score(ratings_df).select(
        "rating_id",
        "text",
        (F.col("sentiment_score") >= 0).alias("keyword_is_positive"),
    )
    results_pdf = predictions_df.join(keyword_df, "rating_id").toPandas()
    test_pdf = results_pdf.query("split == 'test'")

    assert (
        len(results_pdf)
        == filter_valid_ratings(ratings_df).count()
        < ratings_df.count()
    )
    assert 0.15 <= len(test_pdf) / len(results_pdf) <= 0.25
    assert (results_pdf.groupby("text")["split"].nunique() == 1).all()
    keyword_accuracy = (
        test_pdf["keyword_is_positive"] == (test_pdf["label"] == "POSITIVE")
    ).mean()
    assert (test_pdf["predicted_label"] == test_pdf["label"]).mean() > keyword_accuracy
    assert results_pdf["sentiment_score"].abs().between(0.5, 1).all()
    assert (
        (results_pdf["sentiment_score"] > 0)
        == (results_pdf["predicted_label"] == "POSITIVE")
    ).all()
    assert (
        store.read("scored_texts").dropna(subset="sentiment_score").count()
        == texts_df.count()
    )


def test_trained_classifier_handles_negation_and_ignores_case(table):
    labels = dict.fromkeys(["great", "not bad"], "POSITIVE")
    labels |= dict.fromkeys(["not great", "bad"], "NEGATIVE")
    scorer = train_scorer(
        table("text string, label string", *list(labels.items()) * 30)
    )
    scored_rows = scorer.score(
        table("text string", *labels, "NOT Great", None)
    ).collect()
    predictions = {row.text: row for row in scored_rows}
    assert {text: predictions[text].predicted_label for text in labels} == labels
    assert (
        predictions["NOT Great"].sentiment_score
        == predictions["not great"].sentiment_score
    )


def test_text_classifier_training_converges(spark, larger_folder, monkeypatch):
    losses = []

    def fit_and_record_losses(stages, df):
        model = Pipeline(stages=stages).fit(df)
        losses.extend(model.stages[-1].summary.objectiveHistory)
        return model

    monkeypatch.setattr(text_classifier, "fit_pipeline", fit_and_record_losses)
    train_scorer(filter_valid_ratings(read_table(spark, larger_folder, RATED_TEXTS)))
    assert losses[-1] == pytest.approx(losses[-2], rel=text_classifier.TOLERANCE)


@pytest.mark.parametrize(
    "text", ["if(id % 3 = 0, 0, id)", "id % 10", "if(id < 200, id, id % 12)"]
)
def test_split_ratio_is_preserved_with_duplicate_texts(spark, text):
    split_pdf = with_text_split(
        spark.range(3_000).selectExpr(f"string({text}) AS text")
    ).toPandas()
    assert 0.15 <= (split_pdf["split"] == "test").mean() <= 0.25
    assert (split_pdf.groupby("text")["split"].nunique() == 1).all()


def test_classifier_scorer_returns_signed_clamped_scores(table):
    predictions = {
        "a": ("positive", 0.9),
        "b": ("NEG", 0.7),
        "c": ("LABEL_POS", 1.2),
        "": ("no", 0.5),
    }
    scorer = classifier_scorer(
        lambda: lambda texts: tuple(zip(*map(predictions.get, texts)))
    )
    texts_df = table("text string", "a", "b", "c", None)
    scored_df = scorer.score(texts_df).select("text", "sentiment_score")
    assert_same_rows(scored_df, [("a", 0.9), ("b", -0.7), ("c", 1), (None, -0.5)])


def test_classifier_inference_error_fails_job(table):
    scorer = classifier_scorer(lambda: lambda texts: 1 / 0)
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        scorer.score(table("text string", "a")).collect()


def test_transformer_load_failure_falls_back_to_keywords(spark, tmp_path):
    assert (
        load_transformer_with_fallback(spark, str(tmp_path)).engine
        == "keyword_fallback"
    )
    for name in MODEL_FILES:
        (tmp_path / name).write_text("not a model")
    assert (
        load_transformer_with_fallback(spark, str(tmp_path)).engine
        == "keyword_fallback"
    )


def test_transformer_does_not_truncate_long_texts(tmp_path, monkeypatch):
    tokenizers, onnxruntime = map(pytest.importorskip, ("tokenizers", "onnxruntime"))
    vocabulary = {"?": 0, "bad": 1, "good": 2}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    config = {"id2label": {0: "NEGATIVE", 1: "POSITIVE"}, "max_position_embeddings": 4}
    (tmp_path / "config.json").write_text(json.dumps(config))

    def count_tokens(output_names, inputs):
        token_ids = inputs["input_ids"]
        assert token_ids.shape[1] <= 4
        return [
            np.column_stack(
                [(token_ids == 1).sum(axis=1), (token_ids == 2).sum(axis=1)]
            )
        ]

    input_specs = [SimpleNamespace(name="input_ids")]
    fake_session = SimpleNamespace(get_inputs=lambda: input_specs, run=count_tokens)
    monkeypatch.setattr(
        onnxruntime, "InferenceSession", lambda *args, **kwargs: fake_session
    )
    classifier = OnnxClassifier(str(tmp_path), batch_windows=2)
    labels, confidences = classifier(
        ["good so so so so so so so bad bad bad bad", "good", ""]
    )

    assert labels[:2] == ["NEGATIVE", "POSITIVE"]
    assert confidences == pytest.approx([1 / (1 + math.exp(-1))] * 2 + [0.5])


def reference_tiny_model_score(text):
    """Compute the score per the tiny classifier's README: windowed attention, then a weighted mean."""
    weights = [
        {"great": 3, "thanks": 1, "bad": -3}.get(word, 0)
        for word in text.lower().split()
    ]
    offsets = range(0, max(len(weights), 1), 510)
    windows = [np.array([0, *weights[offset : offset + 510], 0]) for offset in offsets]
    window_scores = [
        np.average(window, weights=np.exp(np.abs(window))) for window in windows
    ]
    margin = 2 * np.average(window_scores, weights=[len(window) for window in windows])
    return (1 if margin > 0 else -1) / (1 + math.exp(-abs(margin)))


@pytest.mark.parametrize("is_remote", [False, True])
def test_onnx_runtime_scores_all_texts_without_truncation(
    table, store, monkeypatch, is_remote
):
    if is_remote:
        monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    texts = [
        "Great thanks",
        "so bad",
        "",
        None,
        "thanks " * 600 + "so " * 500 + "bad " * 900,
    ]
    df = table("text string", *texts).selectExpr(
        "'a' customer_id", "current_date date", "text"
    )
    store.write_all({"support_tickets": df, "social_mentions": df})
    scored_rows = score_with_transformer(store.folder, str(TINY_MODEL), store).collect()
    assert len(scored_rows) == 10 and reference_tiny_model_score(texts[-1]) < 0
    expected = [reference_tiny_model_score(row.text or "") for row in scored_rows]
    assert [row.sentiment_score for row in scored_rows] == pytest.approx(
        expected, rel=1e-4
    )


def test_generic_labels_require_explicit_positive_label(spark, table, tmp_path):
    folder = shutil.copytree(TINY_MODEL, tmp_path / "generic")
    (folder / "config.json").write_text(
        json.dumps({"id2label": {0: "LABEL_0", 1: "LABEL_1"}})
    )
    for positive_label in (None, "POSITIVE"):
        with pytest.raises(InvalidInputError, match="positive_label.*LABEL_0"):
            onnx_scorer(spark, str(folder), positive_label)
    assert (
        load_transformer_with_fallback(spark, str(folder)).engine == "keyword_fallback"
    )
    scored_df = onnx_scorer(spark, str(folder), "LABEL_1").score(
        table("text string", "great", "bad")
    )
    assert_same_rows(
        scored_df.select("text", F.signum("sentiment_score")),
        [("great", 1), ("bad", -1)],
    )


def test_compare_scorers_computes_actions_for_each_scorer(spark, odd_folder, store):
    model_scorer = load_token_scorer_with_fallback(spark, odd_folder)
    feeds, risks_df = common.load_feeds_and_risk_scores(spark, odd_folder)
    impact_df = compare_scorers(
        feeds, risks_df, model_scorer, common.REFERENCE_DATE, store
    )

    keyword_sql = sql.load_statement("customer_actions")
    sentiment_subquery = f"({sql.load_statement('customer_sentiment_by_model')})"
    model_sql = keyword_sql.replace(
        "JOIN customer_sentiment", f"JOIN {sentiment_subquery}"
    )
    for prefix, statement in (("keyword", keyword_sql), ("model", model_sql)):
        expected = run_sql(odd_folder, statement)
        assert_same_table(store.read(f"{prefix}_actions").drop("churned"), expected)
        columns = ["customer_id", *COMPARED_COLUMNS[1:]]
        actual_df = impact_df.select(
            "customer_id", *(f"{prefix}_{name}" for name in columns[1:])
        )
        assert_same_table(actual_df.toDF(*columns), expected.select(columns))
    shifts_df = store.read("action_shifts").where(
        "keyword_next_best_action != model_next_best_action"
    )
    changed_count = impact_df.where("action_changed").count()
    assert sum(row.customers for row in shifts_df.collect()) == changed_count > 0
