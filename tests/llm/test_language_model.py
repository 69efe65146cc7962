"""Tests for the attention model (causality, normalisation, training) and the unigram baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import token_classes
from clickcast.llm.attention import ModelConfig, AttentionNetwork
from clickcast.llm.language_model import LanguageModel, train_language_model
from clickcast.llm.storage import stored
from clickcast.llm.subwords import END_TOKEN_ID, SubwordTokenizer
from clickcast.llm.unigrams import count_unigrams, with_unigram_scores
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text


def random_model(vocab_size: int, exact_exp: bool = False) -> LanguageModel:
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 9, vocab_size)
    cells = np.arange(vocab_size) % 9
    network = AttentionNetwork(ModelConfig(4, 6, 3, 10, exact_exp), counts, cells)
    weights = rng.normal(0, 0.7, len(network.initial_weights(0)))
    return LanguageModel(network, weights if exact_exp else weights.astype(np.float32))


def test_gradient_matches_finite_differences():
    model = random_model(20, exact_exp=True)
    windows, targets = np.random.default_rng(1).integers(0, 20, (2, 3, 6))

    def loss(delta: np.ndarray) -> float:
        log_probs = model.network.log_probabilities(
            model.weights + delta, windows, targets
        )
        return -log_probs.ravel()[:16].mean()

    numerical_gradient = [
        (loss(h) - loss(-h)) / 2e-6 for h in np.eye(len(model.weights)) * 1e-6
    ]
    gradient = model.network.gradient(model.weights, windows, targets.ravel()[:16])
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_probabilities_are_normalised_and_causal():
    model = random_model(20)
    targets = np.repeat(np.arange(20), 6).reshape(20, 6)
    original, perturbed = (
        model.network.log_probabilities(
            model.weights, np.tile(window, (20, 1)), targets
        )
        for window in ([1, 2, 3, 4, 5, 6], [1, 2, 3, 9, 5, 6])
    )
    assert np.exp(original).sum(axis=0) == pytest.approx(1, abs=1e-5)
    assert original[:, :3] == pytest.approx(perturbed[:, :3], abs=1e-4)
    assert np.abs(original[:, 5] - perturbed[:, 5]).max() > 1e-3


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_overlapping_windows_score_each_token_once(overlap):
    model = random_model(END_TOKEN_ID + 1, True)
    rng = np.random.default_rng(2)
    stride = 6 - overlap
    texts = [
        rng.integers(0, END_TOKEN_ID, n).astype(np.uint16) for n in (1, 4, 5, 6, 7, 23)
    ]

    def reference_score(ids: np.ndarray) -> float:
        padded = np.array([END_TOKEN_ID] * (overlap + 1) + ids.tolist() + [0] * 6)
        total = 0.0
        for pos, token in enumerate(ids):
            window = padded[None, pos - pos % stride :][:, :6]
            log_probs = model.network.log_probabilities(
                model.weights, window, np.full((1, 6), token)
            )
            total += log_probs[0, overlap + pos % stride] / math.log(10)
        return total

    assert model.score_texts(texts, overlap) == pytest.approx(
        list(map(reference_score, texts))
    )


def cells_by_id(ids: np.ndarray, n_groups: int) -> np.ndarray:
    ranks = token_classes.rank_by_frequency(np.bincount(ids, minlength=100))
    table_size = token_classes.N_TOKENS * token_classes.N_CONTEXTS
    table = np.bincount(token_classes.places_in_table(ids, ranks), minlength=table_size)
    return token_classes.assign_cells(table.astype(float), n_groups)[ranks]


def test_tokens_with_same_preceding_context_share_a_cell():
    """The sequence cycles through three classes of ten tokens, each with one frequent token."""
    offsets = np.random.default_rng(3).choice(10, 6000, p=[0.55] + [0.05] * 9)
    cells = cells_by_id(np.arange(6000) % 3 * 10 + offsets, n_groups=2)
    cells_by_class = [set(cells[start : start + 10]) for start in (0, 10, 20)] + [
        set(cells[30:])
    ]
    assert sorted(map(sorted, cells_by_class)) == [[0], [1], [2], [3]]


def test_clusters_are_balanced_even_for_identical_cells():
    groups = token_classes.cluster_balanced(np.ones((16, 5)), 4)
    assert np.bincount(groups).tolist() == [4, 4, 4, 4]


def test_model_trained_on_empty_corpus_is_near_uniform(spark):
    model = train_language_model(spark.createDataFrame([], "ids binary"))
    scores = model.score_texts(
        [np.array([n], np.uint16) for n in (0, 500, END_TOKEN_ID)], overlap=4
    )
    assert scores == pytest.approx(-math.log10(END_TOKEN_ID + 1), abs=0.01)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = ["the red cat sat", "a blue dog ran", "one old man came home"]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(61)]
    shuffled = " ".join(rng.sample(texts[60].split(), len(texts[60].split())))
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (61, shuffled), *EDGE_CASE_ROWS]
    )
    encoded_df = stored(docs_df.withColumn("ids", SubwordTokenizer().ids("text")))
    model = train_language_model(encoded_df.filter("doc_id < 60"))
    scores = dict(encoded_df.select("doc_id", model.score(F.col("ids"))).collect())
    assert scores[60] > scores[61] / 3
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[901] == pytest.approx(scores[903], abs=1e-4)


@pytest.mark.parametrize(("n_training", "max_frequent"), [(30, 20), (0, 1000)])
def test_unigram_scores_match_smoothed_word_counts(spark, n_training, max_frequent):
    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b" end"]

    input_rows = [
        *[(n, f"The {random_text(n % 25, 2 * n)} THE") for n in range(40)],
        *EDGE_CASE_ROWS,
    ]
    counts = Counter(
        token for _, text in input_rows[:n_training] for token in tokenize(text)
    )
    tokenizer = SubwordTokenizer()
    total = counts.total() + 0.5 * (len(counts) + 1)
    encoded_df = stored(
        make_documents_df(spark, input_rows).withColumn("ids", tokenizer.ids("text"))
    )
    model = count_unigrams(
        encoded_df.filter(F.col("doc_id") < n_training), tokenizer, max_frequent
    )
    rows = with_unigram_scores(encoded_df, model).collect()
    assert (model.n_tokens, len(rows)) == (counts.total(), len(input_rows))
    assert len(model.frequent) <= max_frequent
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = sum(math.log10((n + 0.5) / total) for n in token_counts)
        assert row.base_score == pytest.approx(
            expected, rel=1e-9, abs=1e-12 * len(token_counts)
        )
    corpus.assert_extra_columns_preserved(rows)
