"""Vectorised NumPy operations on Arrow batches, for very wide tables.

This module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def _to_numpy_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Convert a batch to NumPy arrays keyed by column name. Nulls become NaN."""
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }


class FeatureCross(NamedTuple):
    """A feature derived by applying a binary operation to two columns."""

    left: str
    operation: np.ufunc
    right: str

    def of(self, columns: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the cross and return its values with a mask of the finite ones."""
        with np.errstate(all="ignore"):
            values = self.operation(
                columns[self.left], columns[self.right], dtype=float
            )
        return values, np.isfinite(values)


def select_columns(
    batches: Batches, names: Sequence[str], crosses: Mapping[str, FeatureCross]
) -> Batches:
    """Select the named columns from each batch, computing those defined in ``crosses``."""
    for batch in batches:
        columns, arrays = _to_numpy_columns(batch), []
        for name in names:
            if name in crosses:
                values, is_finite = crosses[name].of(columns)
                arrays.append(pa.array(values, mask=~is_finite))
            else:
                arrays.append(batch[name])
        yield pa.record_batch(arrays, names)


CROSS_MOMENTS_SCHEMA = (
    "feature_name string, n long, lowest double, highest double, mean double, squares double,"
    " n_buyers long, buyer_deviations double"
)


def compute_cross_moments(
    batches: Batches, crosses: Mapping[str, FeatureCross]
) -> Batches:
    """Yield a ``CROSS_MOMENTS_SCHEMA`` row per batch and cross, centred on the batch mean."""
    for batch in batches:
        columns, rows = _to_numpy_columns(batch), []
        is_buyer = columns["flag"] == 1
        for name, cross in crosses.items():
            raw_values, is_finite = cross.of(columns)
            values = raw_values[is_finite]
            buyer_values = raw_values[is_finite & is_buyer]
            if values.size:
                mean = values.mean()
                rows.append(
                    {
                        "feature_name": name,
                        "n": values.size,
                        "lowest": values.min(),
                        "highest": values.max(),
                        "mean": mean,
                        "squares": np.square(values - mean).sum(),
                        "n_buyers": buyer_values.size,
                        "buyer_deviations": (buyer_values - mean).sum(),
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def apply_step_functions(batches: Batches, step_functions: Broadcast) -> Batches:
    """Evaluate each column's step function and append the result as ``<name>_height``.

    ``step_functions`` maps a column name to ascending bin ``edges`` and ``heights``, the value of
    the bin that starts at each edge.
    """
    for batch in batches:
        columns = _to_numpy_columns(batch)
        for name, (edges, heights) in step_functions.value.items():
            bin_indices = np.searchsorted(edges, columns[name], side="right")
            values = pa.array(
                np.insert(heights, 0, 0)[bin_indices], mask=np.isnan(columns[name])
            )
            batch = batch.append_column(f"{name}_height", values)
        yield batch


def cumulative_log_odds(
    leaf_indices: np.ndarray, trees: Sequence[Sequence[float]]
) -> Iterable[np.ndarray]:
    """Yield the users' cumulative log-odds after each tree, given their leaf indices."""
    log_odds = np.zeros(len(leaf_indices))
    for tree_index, leaf_values in enumerate(trees):
        log_odds = log_odds + np.take(
            leaf_values, leaf_indices[:, tree_index].astype(int)
        )
        yield log_odds


ROUND_COUNTS_SCHEMA = "round_no int, range_no int, scores array<double>, positives array<int>, negatives array<int>"


def tally_rounds(
    batches: Batches, trees: Sequence[Sequence[float]], pivots: np.ndarray
) -> Batches:
    """Count the positive and negative users at each log-odds score after every boosting round.

    Yields a ``ROUND_COUNTS_SCHEMA`` row per batch, round and score range. ``pivots`` holds the leaf
    indices of a small sample of users, whose log-odds define the range boundaries in each round.
    """
    for batch in filter(len, batches):
        leaf_indices = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1)
        labels = batch["flag"].to_numpy(zero_copy_only=False)
        class_masks = {"positives": labels == 1, "negatives": labels == 0}
        rounds = zip(
            cumulative_log_odds(leaf_indices, trees),
            cumulative_log_odds(pivots, trees),
            strict=True,
        )
        for round_no, (log_odds, edges) in enumerate(rounds, 1):
            scores, score_indices = np.unique(log_odds, return_inverse=True)
            range_ids, starts = np.unique(
                np.searchsorted(np.sort(edges), scores), return_index=True
            )
            offsets = pa.array(np.append(starts, len(scores)), pa.int32())
            columns = {
                "round_no": np.full(len(range_ids), round_no, np.int32),
                "range_no": range_ids.astype(np.int32),
                "scores": pa.ListArray.from_arrays(offsets, scores),
            }
            for name, mask in class_masks.items():
                counts = np.bincount(score_indices[mask], minlength=len(scores))
                columns[name] = pa.ListArray.from_arrays(
                    offsets, counts.astype(np.int32)
                )
            yield pa.record_batch(columns)


RANGE_CONCORDANCE_SCHEMA = (
    "round_no int, range_no int, positives long, negatives long, wins double"
)


def count_wins(tallies: pa.Table) -> pa.Table:
    """Count concordant positive-negative pairs in one round and score range. Ties count as half.

    Merges ``ROUND_COUNTS_SCHEMA`` rows into a single ``RANGE_CONCORDANCE_SCHEMA`` row.
    """

    def flatten_column(name: str) -> np.ndarray:
        return tallies[name].combine_chunks().flatten().to_numpy()

    _, score_indices = np.unique(flatten_column("scores"), return_inverse=True)
    positives = np.bincount(score_indices, flatten_column("positives"))
    negatives = np.bincount(score_indices, flatten_column("negatives"))
    return pa.table(
        {
            "round_no": tallies["round_no"][:1],
            "range_no": tallies["range_no"][:1],
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [(positives * (negatives.cumsum() - negatives / 2)).sum()],
        }
    )
