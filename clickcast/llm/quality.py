"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

Trusted texts are the positives, and the corpus is an unlabelled mix of positives and negatives.
Given the class prior (the fraction of positives), the loss on negatives is the corpus loss minus
the prior times the loss on trusted text. Training minimises this unbiased risk estimate with a
non-negativity correction (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import SMALL_CHUNK_BYTES, map_chunks
from clickcast.llm.documents import to_utf8_bytes
from clickcast.llm.hashing import HashedWords
from clickcast.llm.optimizer import Adam, train_and_average
from clickcast.llm.storage import stored

MAX_TRUSTED = 20_000
TEXTS_PER_TASK = 50_000
EPOCHS = 3
STEPS_PER_BATCH = 100
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
# Standard deviation floor for statistics that are nearly constant across trusted texts.
MIN_SPREAD = 0.01

# Byte classes whose frequencies are used as features. Non-ASCII bytes count as lowercase letters.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
N_STATISTICS = len(BYTE_CLASSES) + 4

_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)


def _count_text_features(text: bytes, words: np.ndarray) -> list[float]:
    """Count bytes per class and repeats of adjacent words, trigrams, the top word and lines."""
    trigrams = np.sort(words[:-2] * 9 + words[1:-1] * 3 + words[2:])
    sorted_words = np.sort(words)
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return [
        *_BYTE_CLASS_MASKS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
        (np.arange(len(words)) - sorted_words.searchsorted(sorted_words)).max(
            initial=0
        ),
        len(lines) - len(set(lines)),
    ]


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row per text: byte-class ratios, repetition ratios, then length in bytes."""
    words = HashedWords.of(texts)
    n_bytes = [len(text) for text in texts]
    n_lines = [text.count(b"\n") + 1 for text in texts]
    totals = np.transpose(
        [n_bytes] * len(BYTE_CLASSES) + [words.counts] * 3 + [n_lines]
    )
    ratios = np.array(
        list(map(_count_text_features, texts, words.by_text()))
    ) / np.maximum(totals, 1)
    return np.column_stack([ratios, n_bytes]).astype(np.float32)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS + 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Norms:
    """The centre and scale of each statistic over trusted texts, used for standardisation."""

    centre: np.ndarray
    spread: np.ndarray

    @staticmethod
    def _offsets(statistics: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Return deviations from ``centre``, shrunk for short texts, whose ratios are noisy."""
        ratios = statistics[:, :-1]
        length = statistics[:, -1:]
        return (ratios - centre) * np.sqrt(length / (length + 100))

    @classmethod
    def of(cls, trusted_stats: np.ndarray) -> Norms:
        """Fit the centre and scale to the :func:`text_statistics` of trusted texts."""
        centre = np.median(trusted_stats[:, :-1], axis=0).astype(float)
        return cls(
            centre,
            np.maximum(cls._offsets(trusted_stats, centre).std(axis=0), MIN_SPREAD),
        )

    def strangeness(self, statistics: np.ndarray) -> np.ndarray:
        """Return each text's anomaly score: the largest absolute z-score among its statistics."""
        return np.abs(self._offsets(statistics, self.centre) / self.spread).max(axis=1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return log-scaled positive and negative z-scores for each statistic, plus a bias term."""
        z_scores = self._offsets(statistics, self.centre) / self.spread
        log_deviations = np.log(np.maximum(np.hstack([z_scores, -z_scores]), 1))
        return np.hstack([log_deviations, np.ones((len(z_scores), 1))])


def risk_gradient(
    weights: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk for a linear model with sigmoid loss.

    If the estimated negative-class risk falls below zero, the model is overfitting, so that term's
    gradient is reversed to correct it.
    """

    def compute_score_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    trusted_score, trusted_grad = compute_score_and_gradient(trusted)
    corpus_score, corpus_grad = compute_score_and_gradient(unlabelled)
    negative_class_grad = corpus_grad - prior * trusted_grad
    if corpus_score < prior * trusted_score:
        return -negative_class_grad
    return negative_class_grad - prior * trusted_grad


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over a text's deviations from ``norms``, with its training class prior."""

    norms: Norms
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1, where 0.5 or more indicates high quality.

        The score depends only on the row's full text. Null or blank text scores 0.
        """

        def score_chunk(chunk: pa.Array) -> pa.Array:
            texts = chunk.to_pylist()
            scores = _sigmoid(
                self.norms.features(text_statistics(texts)) @ self.weights
            )
            return pa.array(scores * [bool(text.strip()) for text in texts])

        return map_chunks(score_chunk, to_utf8_bytes(text), "double", SMALL_CHUNK_BYTES)


def _estimate_prior(
    corpus: DataFrame, n_texts: int, reference: Norms, trusted_stats: np.ndarray
) -> float:
    """Estimate the fraction of high-quality text by best-bin estimation (Garg et al., 2021).

    Very few negatives have anomaly scores as low as the most typical trusted texts. The prior is
    therefore the corpus fraction below a threshold divided by the trusted fraction below it, using
    the threshold that minimises the upper confidence bound.
    """
    anomaly_scores = reference.strangeness(trusted_stats)
    thresholds = np.quantile(anomaly_scores, np.linspace(0.5, 0.95, 10))

    def count_inliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_inlier = (
                reference.strangeness(_to_feature_matrix(batch["statistics"]))[:, None]
                <= thresholds
            )
            yield pa.record_batch(
                {"cut": np.arange(len(thresholds)), "n": is_inlier.sum(axis=0)}
            )

    totals = (
        corpus.mapInArrow(count_inliers, "cut long, n long")
        .groupBy("cut")
        .sum("n")
        .collect()
    )
    corpus_cdf = np.array([n for _, n in sorted(totals)]) / n_texts
    trusted_cdf = (anomaly_scores[:, None] <= thresholds).mean(axis=0)
    error_margin = 2 * (len(trusted_stats) ** -0.5 + n_texts**-0.5)
    best_bin = np.argmin((corpus_cdf + error_margin) / trusted_cdf)
    return min(1.0, float(corpus_cdf[best_bin] / trusted_cdf[best_bin]))


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    max_trusted: int = MAX_TRUSTED,
) -> QualityModel:
    """Fit on all ``docs`` as unlabelled data, with each ``doc_id`` in ``trusted_ids`` as a positive.

    Up to ``max_trusted`` trusted texts are randomly sampled; every task holds them in memory while
    training on its partition. The ``prior`` is estimated unless given. Null texts are treated as
    empty, rows are not deduplicated, rows with a null id are unlabelled, and other columns are
    ignored. With no trusted texts, training is skipped and every non-blank text scores 0.5.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts.to_pylist())))

    statistics = map_chunks(
        compute_statistics, to_utf8_bytes(), "array<float>", SMALL_CHUNK_BYTES
    ).alias("statistics")
    corpus = stored(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("lot"), statistics)
    )
    trusted_docs = corpus.join(
        trusted_ids.select("doc_id"), "doc_id", "left_semi"
    ).orderBy("lot")
    trusted_stats = _to_feature_matrix(
        trusted_docs.limit(max_trusted).toArrow()["statistics"].combine_chunks()
    )
    weights = np.zeros(2 * N_STATISTICS + 1)
    if not len(trusted_stats):
        return QualityModel(
            Norms(np.zeros(N_STATISTICS), np.ones(N_STATISTICS)), weights, 1.0
        )

    n_texts = corpus.count()
    reference = Norms.of(trusted_stats)
    if prior is None:
        prior = _estimate_prior(
            corpus.select("statistics"), n_texts, reference, trusted_stats
        )
    trusted_features = reference.features(trusted_stats)
    decay = np.append(np.full(2 * N_STATISTICS, WEIGHT_DECAY), 0)

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        optimizer = Adam(weights, LEARNING_RATE)
        n_examples = 0
        for batch in batches:
            unlabelled_features = reference.features(
                _to_feature_matrix(batch["statistics"])
            )
            for _ in range(STEPS_PER_BATCH):
                gradient = risk_gradient(
                    weights, trusted_features, unlabelled_features, prior
                )
                optimizer.step(gradient + decay * weights)
            n_examples += len(batch)
        return n_examples

    # Shuffle so that each batch is a representative sample of the corpus and the prior applies.
    n_partitions = max(2, math.ceil(n_texts / TEXTS_PER_TASK))
    shuffled = (
        corpus.repartition(n_partitions)
        .sortWithinPartitions("lot")
        .select("statistics")
    )
    weights[:-1], weights[-1] = -0.5, 2.0
    for _ in range(EPOCHS):
        weights = train_and_average(shuffled, weights, train_partition)
    return QualityModel(reference, weights, prior)
