"""Per-partition gradient descent with distributed parameter averaging."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trains on one partition, updating the weights in place, and returns the number of examples used.
LocalTraining = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat weight vector in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one descent step using ``gradient``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self.learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def train_and_average(
    examples: DataFrame, weights: np.ndarray, train_fn: LocalTraining
) -> np.ndarray:
    """Run one round of local SGD: train a copy of ``weights`` per partition, then average them.

    The average is weighted by example count; with no examples, the weights are returned unchanged.
    Only the average, one row per weight, is collected to the driver.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights.copy()
        if n_examples := train_fn(local_weights, batches):
            columns = (
                np.arange(len(local_weights)),
                local_weights.astype(float),
                np.full(len(local_weights), n_examples),
            )
            yield pa.record_batch(list(columns), ["place", "weight", "n_examples"])

    partition_weights = examples.mapInArrow(
        train_partition, "place long, weight double, n_examples long"
    )
    weighted_mean = F.expr("sum(weight * n_examples) / sum(n_examples) AS weight")
    averaged = (
        partition_weights.groupBy("place")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("place")["weight"]
    )
    return averaged.to_numpy().astype(weights.dtype) if len(averaged) else weights
