"""Clustering of tokens by their preceding context, for a class-based softmax.

The model cannot use context to distinguish tokens within a class, so it loses the least accuracy
when those tokens have similar context distributions (Goodman, 2001). Clustering runs on a single
bigram count table whose size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

# Shape of the bigram count table: rows are tokens and columns are the preceding tokens.
N_TOKENS, N_CONTEXTS = 2048, 512
ITERATIONS = 8
# Total pseudocount added to each class, in proportion to the corpus-wide context distribution.
SMOOTHING = 1.0


def rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Map tokens to table rows by descending count. Rare and unseen tokens share the last row."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.where(counts > 0, np.minimum(ranks, N_TOKENS - 1), N_TOKENS - 1).astype(
        np.int32
    )


def places_in_table(ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of each bigram in the flattened count table."""
    rows = ranks.take(ids)
    return rows[1:] * N_CONTEXTS + np.minimum(rows[:-1], N_CONTEXTS - 1)


def _sum_by_class(
    contexts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    return (np.arange(n_classes)[:, None] == classes) @ contexts


def _log_likelihoods(
    contexts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the log-likelihood of each row under each class. Class -1 means unassigned."""
    prior = contexts.sum(axis=0) + 1
    totals = (
        _sum_by_class(contexts, classes, n_classes) + SMOOTHING * prior / prior.sum()
    )
    return contexts @ np.log(totals / totals.sum(axis=1, keepdims=True)).T


def _init_clusters(contexts: np.ndarray, n_classes: int) -> np.ndarray:
    classes = np.full(len(contexts), -1)
    most_frequent = np.argsort(-contexts.sum(axis=1), kind="stable")[:n_classes]
    classes[most_frequent] = np.arange(len(most_frequent))
    return classes


def cluster_contexts(contexts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each row of context counts, using k-means with KL divergence."""
    classes = _init_clusters(contexts, n_classes)
    for _ in range(ITERATIONS):
        classes = _log_likelihoods(contexts, classes, n_classes).argmax(axis=1)
    return classes


def cluster_balanced(contexts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster like :func:`cluster_contexts`, but into classes of equal size.

    Rows with the largest gap between their best and median log-likelihood are assigned first.
    """
    classes = _init_clusters(contexts, n_classes)
    for _ in range(ITERATIONS):
        scores = _log_likelihoods(contexts, classes, n_classes)
        capacity = np.full(n_classes, len(contexts) // n_classes)
        for row in np.argsort(
            np.median(scores, axis=1) - scores.max(axis=1), kind="stable"
        ):
            classes[row] = np.where(capacity > 0, scores[row], -np.inf).argmax()
            capacity[classes[row]] -= 1
    return classes


def assign_cells(bigram_counts: np.ndarray, n_groups: int) -> np.ndarray:
    """Assign each row of the flattened count table to one of ``n_groups**2`` cells.

    Each group has ``n_groups`` consecutively numbered cells. The last row, which holds the rare
    tokens, gets a dedicated cell.
    """
    contexts = bigram_counts.reshape(N_TOKENS, N_CONTEXTS)
    n_cells = n_groups**2
    classes = np.append(cluster_contexts(contexts[:-1], n_cells - 1), n_cells - 1)
    groups = cluster_balanced(_sum_by_class(contexts, classes, n_cells), n_groups)
    return np.argsort(np.argsort(groups, kind="stable"))[classes]
