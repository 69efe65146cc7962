"""Score texts with a causal self-attention language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.attention import ModelConfig, AttentionNetwork
from clickcast.llm.batches import SMALL_CHUNK_BYTES, lengths_to_offsets, map_chunks
from clickcast.llm.optimizer import Adam, train_and_average
from clickcast.llm.subwords import END_TOKEN_ID, TOKEN_ID_DTYPE, unpack_token_ids
from clickcast.llm.token_classes import (
    N_CONTEXTS,
    N_TOKENS,
    assign_cells,
    places_in_table,
    rank_by_frequency,
)

BATCH_TOKENS = 8192
# Training runs for one epoch, in rounds of (cumulative corpus fraction, learning rate). Early
# rounds are short so that the per-task model replicas are averaged before they diverge too far.
LEARNING_RATE_SCHEDULE = ((1 / 16, 0.06), (1 / 4, 0.03), (1.0, 0.01))
# A task with fewer batches than this replays them to reach the minimum number of steps.
MIN_STEPS = 50


def _compute_token_histogram(
    texts: DataFrame, bin_fn: Callable[[np.ndarray], np.ndarray], n_bins: int
) -> np.ndarray:
    """Count the token ids of all texts into a fixed number of bins."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for ids in unpack_token_ids(batches):
            np.add.at(counts, bin_fn(ids), 1)
        yield pa.record_batch({"bin": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_partition, "bin long, n long")
        .groupBy("bin")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_bins).astype(float)


def _train_partition(
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    network: AttentionNetwork,
    learning_rate: float,
) -> int:
    """Train on every token of a partition, one step per batch, and return the token count."""
    optimizer = Adam(weights, learning_rate)
    window = network.sizes.window
    n_tokens, replay_batches = 0, []
    for ids in unpack_token_ids(batches):
        inputs = np.pad(ids, (1, window), constant_values=END_TOKEN_ID)
        for start in range(0, len(ids), BATCH_TOKENS):
            targets = ids[start : start + BATCH_TOKENS]
            end = start + math.ceil(len(targets) / window) * window
            windows = inputs[start:end].reshape(-1, window)
            optimizer.step(network.gradient(weights, windows, targets))
            if len(replay_batches) < MIN_STEPS:
                replay_batches.append((windows, targets))
        n_tokens += len(ids)
    for windows, targets in islice(
        cycle(replay_batches), MIN_STEPS - len(replay_batches)
    ):
        optimizer.step(network.gradient(weights, windows, targets))
    return n_tokens


@dataclass(frozen=True)
class LanguageModel:
    """An attention network and its trained weights."""

    network: AttentionNetwork
    weights: np.ndarray

    def score_texts(self, texts: list[np.ndarray], overlap: int) -> np.ndarray:
        """Return the log10 probability of each array of token ids. Arrays must be non-empty.

        The sliding window's stride is its length minus ``overlap``, and each window scores only new
        positions. Every token is therefore scored once, with context from its own text only.
        """
        window = self.network.sizes.window
        stride, left_pad = window - overlap, overlap + 1
        lengths = np.array([len(ids) for ids in texts])
        n_windows = -(-lengths // stride)
        offsets = lengths_to_offsets(left_pad + n_windows * stride)
        padded = np.full(offsets[-1], END_TOKEN_ID, TOKEN_ID_DTYPE)
        for ids, start in zip(texts, offsets + left_pad):
            padded[start : start + len(ids)] = ids

        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = np.arange(len(text_idx)) * stride + text_idx * left_pad
        n_remaining = (offsets[:-1] + lengths)[text_idx] - starts
        windows = sliding_window_view(padded, window + 1)
        window_scores = np.empty(len(starts))
        batch_size = max(1, BATCH_TOKENS // stride)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            tokens = windows[starts[batch]]
            log_probs = self.network.log_probabilities(
                self.weights, tokens[:, :-1], tokens[:, left_pad:]
            )
            window_scores[batch] = np.einsum(
                "wt,wt->w", log_probs, np.arange(stride) < n_remaining[batch, None]
            )
        return np.bincount(text_idx, window_scores) / math.log(10)

    def score(self, ids: Column, overlap: int | None = None) -> Column:
        """Return the log10 probability of packed subword ``ids``, including the end token.

        Consecutive windows share ``overlap`` tokens, by default a quarter of a window.
        """
        window = self.network.sizes.window
        overlap = window // 4 if overlap is None else overlap
        if not 0 <= overlap < window:
            raise ValueError(f"Windows of {window} tokens cannot overlap by {overlap}")

        def score_chunk(packed: pa.Array) -> pa.Array:
            texts = [np.frombuffer(text, TOKEN_ID_DTYPE) for text in packed.to_pylist()]
            return pa.array(self.score_texts(texts, overlap))

        return map_chunks(score_chunk, ids, "double", SMALL_CHUNK_BYTES)


def train_language_model(
    texts: DataFrame, config: ModelConfig = ModelConfig(), seed: int = 0
) -> LanguageModel:
    """Train a model on every token of the packed subword ``ids`` in a materialised DataFrame.

    Corpus-wide counts assign tokens to cells and initialise the model. Each task then trains a
    replica on its partition, and replicas are averaged after each ``LEARNING_RATE_SCHEDULE`` round,
    so the weights depend slightly on the partitioning. Duplicate rows count each time, other
    columns are ignored, and empty input gives a roughly uniform distribution over token ids.
    """
    texts = texts.select("ids")
    token_counts = _compute_token_histogram(texts, np.asarray, END_TOKEN_ID + 1)
    ranks = rank_by_frequency(token_counts)
    pair_counts = _compute_token_histogram(
        texts, partial(places_in_table, ranks=ranks), N_TOKENS * N_CONTEXTS
    )

    network = AttentionNetwork(
        config, token_counts, assign_cells(pair_counts, config.groups)[ranks]
    )
    weights = network.initial_weights(seed)
    lower = 0.0
    split_key = F.pmod(F.xxhash64("ids", F.lit(seed)), 1024) / 1024
    for upper, learning_rate in LEARNING_RATE_SCHEDULE:
        train_fn = partial(
            _train_partition, network=network, learning_rate=learning_rate
        )
        weights = train_and_average(
            texts.filter((split_key >= lower) & (split_key < upper)), weights, train_fn
        )
        lower = upper
    return LanguageModel(network, weights)
