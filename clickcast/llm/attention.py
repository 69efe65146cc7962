"""Single-layer causal self-attention in NumPy, run on executors over windows of tokens.

Each position attends to itself and earlier positions, using content scores and a relative position
bias. The next token is predicted hierarchically to avoid a full-vocabulary softmax: first its
group, then its cell within the group, and finally the token within the cell, from corpus counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Clip logits to this magnitude so that their exponentials stay finite in float32.
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. The defaults are small enough to train on a full corpus with CPUs.

    ``window`` is the context length in tokens. The output has ``groups`` groups of ``groups`` cells
    each. The embedding table has ``embeddings`` rows of dimension ``width``, and rare tokens share
    rows. Unless ``exact_exp`` is set, softmax uses a piecewise linear approximation of ``exp``.
    """

    width: int = 8
    window: int = 16
    groups: int = 16
    embeddings: int = 1024
    exact_exp: bool = False


class Weights(NamedTuple):
    """Named views into a flat weight or gradient vector."""

    embedding: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


class _AttentionCache(NamedTuple):
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    state: np.ndarray


def _slots(counts: np.ndarray, n_slots: int) -> np.ndarray:
    """Assign frequent tokens dedicated slots; the rest share the last eighth round-robin."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    n_shared = max(1, n_slots // 8)
    n_dedicated = n_slots - n_shared
    return np.where(
        ranks < n_dedicated, ranks, n_dedicated + (ranks - n_dedicated) % n_shared
    )


def _exp(logits: np.ndarray, is_exact: bool) -> np.ndarray:
    """Compute ``exp`` exactly, or approximate it linearly between powers of two.

    The approximation (Schraudolph, 1999) writes the logit into the exponent bits of a float, at a
    quarter of the cost. Results are normalised by their sum, so both give valid probabilities.
    """
    if max(logits.max(), -logits.min()) > MAX_LOGIT:
        np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits)
    if is_exact:
        return np.exp(logits, out=logits)
    logits *= 2**23 / math.log(2)
    logits += 127 * 2**23
    return logits.astype(np.int32).view(np.float32)


def _to_augmented_columns(state: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Arrange hidden states as columns in ``order`` and append a row of ones for the bias."""
    columns = np.ones((state.shape[1] + 1, len(order)), state.dtype)
    columns[:-1] = state.take(order, axis=0).T
    return columns


class AttentionNetwork:
    """Model architecture, built from each token ID's count and cell. Weights are passed in."""

    def __init__(self, sizes: ModelConfig, counts: np.ndarray, cells: np.ndarray):
        self.sizes = sizes
        smoothed_counts = counts + 0.5
        self._cell_mass = np.bincount(cells, smoothed_counts, sizes.groups**2)
        self._log_share_of_cell = np.log(smoothed_counts / self._cell_mass[cells])
        self._group, self._cell = np.array(np.divmod(cells, sizes.groups), np.uint16)
        self._embedding_row = _slots(counts, sizes.embeddings)
        self._distance = np.subtract.outer(
            np.arange(sizes.window), np.arange(sizes.window)
        )
        # Each group has an output layer over its cells, and the last layer predicts the group.
        # The last column of each layer is its bias.
        self._shapes = [
            (sizes.embeddings, sizes.width),
            (sizes.width, sizes.width),
            (sizes.width, sizes.width),
            (sizes.window,),
            (sizes.groups + 1, sizes.groups, sizes.width + 1),
        ]
        self._ends = np.cumsum([np.prod(shape) for shape in self._shapes])

    def named(self, vector: np.ndarray) -> Weights:
        """Split a flat weight or gradient vector into named views."""
        return Weights(
            *map(np.reshape, np.split(vector, self._ends[:-1]), self._shapes)
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialise weights to predict unigram frequencies and attend mostly to nearby tokens."""
        flat_weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._ends[-1])
            .astype(np.float32)
        )
        weights = self.named(flat_weights)
        mass = np.maximum(self._cell_mass, 1e-3).reshape(self.sizes.groups, -1)
        mass = np.vstack([mass, mass.sum(axis=1)])
        weights.output[..., -1] = np.log(mass / mass.sum(axis=1, keepdims=True))
        weights.distance_bias[:] = -np.log1p(np.arange(self.sizes.window))
        return flat_weights

    def log_probabilities(
        self, flat_weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target token.

        ``targets`` holds the next token for each of the last positions of every window.
        """
        weights = self.named(flat_weights)
        tokens = targets.ravel()
        state = self._attend(weights, windows, targets.shape[1]).state
        order, layers = self._by_group(tokens)
        exp_logits = self._odds(weights, _to_augmented_columns(state, order), layers)
        target_probs = exp_logits.take(self._choices(tokens[order])) / exp_logits.sum(
            axis=1
        )
        log_probs = self._log_share_of_cell.take(tokens)
        log_probs[order] += np.log(target_probs).sum(axis=0)
        return log_probs.reshape(targets.shape)

    def gradient(
        self, flat_weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean next-token negative log-likelihood.

        ``targets`` is flat and may end before the last window does.
        """
        weights = self.named(flat_weights)
        flat_grads = np.zeros_like(flat_weights)
        grads = self.named(flat_grads)
        cache = self._attend(weights, windows, self.sizes.window)
        order, layers = self._by_group(targets)
        state = _to_augmented_columns(cache.state, order)
        d_logits = self._odds(weights, state, layers)
        d_logits *= 1 / d_logits.sum(axis=1, keepdims=True)
        d_logits.ravel()[self._choices(targets[order])] -= 1

        d_sorted_state = np.zeros((2, *cache.state.shape), flat_weights.dtype)
        for level, layer, rows in layers:
            d_layer_logits = d_logits[level, :, rows]
            np.matmul(d_layer_logits, state[:, rows].T, out=grads.output[layer])
            np.matmul(
                d_layer_logits.T,
                weights.output[layer, :, :-1],
                out=d_sorted_state[level, rows],
            )
        inverse_order = np.arange(len(cache.state))
        inverse_order[order] = np.arange(len(order))
        d_state = np.add(*d_sorted_state).take(inverse_order, axis=0)
        self._attend_backwards(weights, grads, windows, cache, d_state)
        return flat_grads / len(targets)

    def _attend(
        self, weights: Weights, windows: np.ndarray, n_queries: int
    ) -> _AttentionCache:
        """Apply causal attention over each window for its last ``n_queries`` positions."""
        width = self.sizes.width
        distance = self._distance[-n_queries:]
        keys = weights.embedding.take(self._embedding_row.take(windows), axis=0)
        query_inputs = keys[:, -n_queries:].reshape(-1, width)
        queries = (query_inputs @ weights.query_key).reshape(-1, n_queries, width)
        attention = _exp(queries @ keys.mT, self.sizes.exact_exp)
        attention *= np.exp(weights.distance_bias)[distance] * (distance >= 0)
        attention *= 1 / np.einsum("wqk->wq", attention)[..., None]
        context = (attention @ keys).reshape(-1, width)
        return _AttentionCache(
            keys, queries, attention, context, query_inputs + context @ weights.value
        )

    def _attend_backwards(
        self,
        weights: Weights,
        grads: Weights,
        windows: np.ndarray,
        cache: _AttentionCache,
        d_state: np.ndarray,
    ) -> None:
        keys, queries, attention, context, _ = cache
        grads.value[:] = context.T @ d_state
        d_context = (d_state @ weights.value.T).reshape(keys.shape)
        d_logits = d_context @ keys.mT
        d_logits -= np.einsum("wqk,wqk->wq", d_logits, attention)[..., None]
        d_logits *= attention
        d_pair_bias = d_logits.sum(axis=0).ravel()
        grads.distance_bias[:] = np.bincount(
            np.abs(self._distance).ravel(), d_pair_bias
        )
        d_queries = (d_logits @ keys).reshape(d_state.shape)
        grads.query_key[:] = keys.reshape(d_state.shape).T @ d_queries
        d_keys = (attention.mT @ d_context + d_logits.mT @ queries).reshape(
            d_state.shape
        )
        d_keys += d_state + d_queries @ weights.query_key.T
        rows = self._embedding_row.take(windows).ravel()
        for column, values in enumerate(d_keys.T):
            grads.embedding[:, column] = np.bincount(
                rows, values, self.sizes.embeddings
            )

    def _by_group(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, int, slice]]]:
        """Return indices that sort tokens by group, and ``(level, layer, rows)`` for each layer."""
        groups = self._group.take(tokens)
        bounds = pairwise([0, *np.cumsum(np.bincount(groups)).tolist()])
        layers = [(1, group, slice(*rows)) for group, rows in enumerate(bounds)]
        return np.argsort(groups, kind="stable"), [(0, -1, slice(len(tokens))), *layers]

    def _odds(
        self, weights: Weights, state: np.ndarray, layers: list[tuple[int, int, slice]]
    ) -> np.ndarray:
        """Return unnormalised probabilities indexed by softmax level, class and token."""
        logits = np.empty((2, self.sizes.groups, state.shape[1]), state.dtype)
        for level, layer, rows in layers:
            np.matmul(weights.output[layer], state[:, rows], out=logits[level, :, rows])
        return _exp(logits, self.sizes.exact_exp)

    def _choices(self, tokens: np.ndarray) -> np.ndarray:
        """Return the flat indices of each token's group and cell in the output of :meth:`_odds`."""
        class_ids = np.array(
            [self._group.take(tokens), self._cell.take(tokens) + self.sizes.groups]
        )
        return class_ids.astype(np.intp) * len(tokens) + np.arange(len(tokens))
