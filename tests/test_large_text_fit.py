"""Tests for the large-table text classifier. All texts and ratings are synthetic."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from stayline.models import term_regression, text_classifier
from stayline.models.text_classifier import train_scorer

PHRASES = {
    "really great": 0.9,
    "not great at all": 0.2,
    "not bad": 0.7,
    "bad bad": 0.1,
    "?": 0.6,
}


@pytest.mark.parametrize("common_terms", [12, 200])
def test_converges_to_mllib_solution_in_few_passes(table, monkeypatch, common_terms):
    rng = random.Random(1)
    rows = [
        (
            f"{topic} {phrase}",
            "POSITIVE" if rng.random() < positive_rate else "NEGATIVE",
        )
        for phrase, positive_rate in PHRASES.items()
        for topic in rng.choices(["the app is", "support was", "it looks", ""], k=100)
    ]
    ratings = table("text string, label string", *rows).coalesce(1)
    expected = [
        row.sentiment_score for row in train_scorer(ratings).score(ratings).collect()
    ]

    monkeypatch.setattr(text_classifier, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(term_regression, "BLOCK_ROWS", 200)
    monkeypatch.setattr(term_regression, "COMMON_TERMS", common_terms)
    loss_spy = Mock(wraps=term_regression._loss_and_slope)
    monkeypatch.setattr(term_regression, "_loss_and_slope", loss_spy)
    scores = [
        row.sentiment_score for row in train_scorer(ratings).score(ratings).collect()
    ]
    assert scores == pytest.approx(expected, abs=1e-4)
    assert 0 < loss_spy.call_count < 40


def test_large_table_fit_on_single_class_predicts_that_class(table, monkeypatch):
    monkeypatch.setattr(text_classifier, "MAX_MLLIB_ROWS", 0)
    ratings = table(
        "text string, label string", ("good", "POSITIVE"), ("fine", "POSITIVE")
    )
    assert (
        train_scorer(ratings).score(table("text string", "bad")).first().sentiment_score
        == 1
    )
