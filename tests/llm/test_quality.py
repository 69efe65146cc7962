"""The quality classifier learns to reject low-quality text without labelled negatives."""

from __future__ import annotations

import numpy as np
import pytest

from clickcast.llm.quality import fit_quality_model, risk_gradient
from clickcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    random_words,
)

# Synthetic text corruptions used to generate low-quality documents.
JUNK_TEXT_GENERATORS = [
    lambda n: " ~~ ".join(random_words(n, 80)),
    lambda n: random_text(n, 80).upper(),
    lambda n: f"{random_text(n, 3)} " * 30,
    lambda n: " ".join(str(n * k) for k in range(80)),
]
HIGH_QUALITY_ROWS = [
    (n, f"{random_text(n, 30 + n % 90).capitalize()}.") for n in range(600)
]
LOW_QUALITY_ROWS = [(n, JUNK_TEXT_GENERATORS[n % 4](n)) for n in range(600, 800)]


def test_classifies_unlabelled_documents_by_quality(spark):
    docs_df = make_documents_df(
        spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
    )
    trusted_df = create_small_df(
        spark, zip([*range(300), 1, 1, None, 5000]), "doc_id long"
    )
    model = fit_quality_model(docs_df, trusted_df, max_trusted=250)
    rows = docs_df.select("doc_id", model.score("text")).collect()
    scores = dict(rows)
    assert model.prior == pytest.approx(0.75, abs=0.06)
    assert np.mean([scores[n] >= 0.5 for n in range(300, 600)]) >= 0.98
    assert np.mean([scores[n] < 0.5 for n in range(600, 800)]) >= 0.98
    assert [scores[n] for n in (901, 902, 903)] == [0, 0, 0]
    assert all(0 <= score <= 1 for _, score in rows)


def test_empty_trusted_set_accepts_all_non_blank_documents(spark):
    docs_df = make_documents_df(spark, LOW_QUALITY_ROWS[:4])
    model = fit_quality_model(docs_df, create_small_df(spark, [], "doc_id long"))
    assert {score for (score,) in docs_df.select(model.score()).collect()} == {0.5}


@pytest.mark.parametrize(("shift", "overfits"), [(0, False), (2, True)])
def test_non_negative_pu_risk_gradient_matches_finite_differences(shift, overfits):
    unlabelled, trusted = np.random.default_rng(0).normal(size=(2, 50, 3))
    trusted, weights, prior = trusted + shift, np.ones(3), 0.7

    def objective(w: np.ndarray) -> float:
        trusted_mean, unlabelled_mean = (
            (1 / (1 + np.exp(-x @ w))).mean() for x in (trusted, unlabelled)
        )
        negative_class_risk = unlabelled_mean - prior * trusted_mean
        assert (negative_class_risk < 0) == overfits
        return (
            -negative_class_risk
            if overfits
            else prior * (1 - trusted_mean) + negative_class_risk
        )

    numerical_gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in np.eye(3) * 1e-6
    ]
    assert risk_gradient(weights, trusted, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-7
    )
