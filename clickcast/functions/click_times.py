"""Vectorised NumPy aggregation of click timestamps in bounded-size chunks.

Spark's list aggregates and higher-order functions cost microseconds per click. These functions
compute the same aggregates on Arrow batches, leaving shuffles and sorts to Spark. They are pickled
by value and shipped with each task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from clickcast.functions.clock import SECONDS_PER_HOUR

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Approximate number of click timestamps held in memory at once.
PIECE_SIZE = 250_000

HOURLY_SCHEMA = "usrid bigint, hour_no int, n_events bigint, seconds array<smallint>"
DAILY_SCHEMA = (
    "usrid bigint, click_date date, n_events bigint, gap_sum bigint, gap_squares bigint,"
    " gap_min bigint, gap_max bigint, gap_days int, run_days int, median_events double"
)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch


def _run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.r_[True, key_changed, True])


def _run_ids(edges: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def _rebatch_clicks(batches: Batches) -> Batches:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= PIECE_SIZE:
            yield _concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _concat_batches(buffer)


def _split_hourly_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        for start, end in pairwise(
            _run_offsets(batch["seconds"].offsets.to_numpy()[:-1] // PIECE_SIZE)
        ):
            yield batch[start:end]


def _rebatch_by_user(batches: Batches) -> Batches:
    carryover = []
    for chunk in _split_hourly_batches(batches):
        batch = _concat_batches([*carryover, chunk])
        if last_user_start := _run_offsets(batch["usrid"].to_numpy())[-2]:
            yield batch[:last_user_start]
        carryover = [batch[last_user_start:]]
    yield from carryover


def _distinct_seconds(
    lists: pa.ListArray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the seconds in each run of lists, returning ``(offsets, seconds)``."""
    run_ids = np.repeat(_run_ids(edges), lists.value_lengths())
    keys = np.sort(
        run_ids * SECONDS_PER_HOUR + lists.flatten().to_numpy(), kind="stable"
    )
    run_ids, seconds = np.divmod(keys[_run_offsets(keys)[:-1]], SECONDS_PER_HOUR)
    return _run_offsets(run_ids), seconds


def _to_list_array(edges: np.ndarray, seconds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(edges.astype(np.int32), seconds.astype(np.int16))


def partial_hours(batches: Batches, start: date) -> Batches:
    """Pre-aggregate each chunk of unsorted clicks by user and hour.

    Yields ``HOURLY_SCHEMA`` rows, with hours numbered from ``start``.
    """
    for clicks in _rebatch_clicks(batches):
        user_ids = clicks["usrid"].to_numpy()
        times = (clicks["occ_tim"].to_numpy() - np.datetime64(start)) // np.timedelta64(
            1, "s"
        )
        order = np.lexsort((times, user_ids))
        user_ids, times = user_ids[order], times[order]
        hour_offsets = _run_offsets(user_ids, times // SECONDS_PER_HOUR)
        time_offsets = _run_offsets(user_ids, times)
        seconds = times[time_offsets[:-1]] % SECONDS_PER_HOUR
        yield pa.record_batch(
            {
                "usrid": user_ids[hour_offsets[:-1]],
                "hour_no": (times[hour_offsets[:-1]] // SECONDS_PER_HOUR).astype(
                    np.int32
                ),
                "n_events": np.diff(hour_offsets),
                "seconds": _to_list_array(
                    np.searchsorted(time_offsets, hour_offsets), seconds
                ),
            }
        )


def whole_hours(batches: Batches) -> Batches:
    """Merge the output of :func:`partial_hours` into one row per user and hour.

    The input must be sorted by user and hour.
    """
    carryover = []
    for chunk in _split_hourly_batches(batches):
        batch = _concat_batches([*carryover, chunk])
        keys = batch["usrid"].to_numpy(), batch["hour_no"].to_numpy()
        hour_offsets = _run_offsets(*keys)
        n_events = np.add.reduceat(batch["n_events"].to_numpy(), hour_offsets[:-1])
        seconds = _to_list_array(*_distinct_seconds(batch["seconds"], hour_offsets))
        columns = [*(key[hour_offsets[:-1]] for key in keys), n_events, seconds]
        merged = pa.record_batch(columns, schema=batch.schema)
        if len(merged) > 1:
            yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _compute_daily_gap_stats(
    batch: pa.RecordBatch, dates: np.ndarray, users: np.ndarray, days: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute click counts and inter-click gap statistics for each user and day.

    ``users`` and ``days`` are run offsets into the hourly rows of ``batch``.
    """
    hour_offsets, seconds = _distinct_seconds(
        batch["seconds"], np.arange(len(batch) + 1)
    )
    hour_starts = (
        dates.astype(np.int64) * 24 + batch["hour"].to_numpy()
    ) * SECONDS_PER_HOUR
    gaps = np.diff(np.repeat(hour_starts, np.diff(hour_offsets)) + seconds, prepend=0)
    gaps[hour_offsets[users[:-1]]] = 0
    day_start_indices = hour_offsets[days[:-1]]
    n_events = np.add.reduceat(batch["n_events"].to_numpy(), days[:-1])
    has_duplicates = n_events > np.diff(hour_offsets[days])
    min_gaps = np.minimum.reduceat(
        np.where(gaps > 0, gaps, gaps.max()), day_start_indices
    )
    max_gaps = np.maximum.reduceat(gaps, day_start_indices)
    no_gap = (max_gaps == 0) & ~has_duplicates
    return {
        "n_events": n_events,
        "gap_sum": np.add.reduceat(gaps, day_start_indices),
        "gap_squares": np.add.reduceat(gaps * gaps, day_start_indices),
        "gap_min": pa.array(np.where(has_duplicates, 0, min_gaps), mask=no_gap),
        "gap_max": pa.array(max_gaps, mask=no_gap),
    }


def _compute_cross_day_features(
    dates: np.ndarray, n_events: np.ndarray, users: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each user's gaps between active days, streak lengths and median daily click count.

    ``users`` holds run offsets into the daily arrays.
    """
    gaps = np.diff(dates, prepend=dates[0])
    user_indices = _run_ids(users)
    gaps[users[:-1]] = 0
    row_indices = np.arange(len(dates), dtype=np.int32)
    sorted_counts = n_events[np.lexsort((n_events, user_indices))]
    offset_sums = users[:-1] + users[1:]
    return {
        "gap_days": pa.array(gaps, mask=gaps == 0),
        "run_days": row_indices
        - np.maximum.accumulate(np.where(gaps == 1, 0, row_indices))
        + 1,
        "median_events": (
            (sorted_counts[(offset_sums - 1) // 2] + sorted_counts[offset_sums // 2])
            / 2
        )[user_indices],
    }


def days_of_hours(batches: Batches) -> Batches:
    """Roll up hourly rows into ``DAILY_SCHEMA`` rows.

    The input must have one row per user, date and hour, sorted by those keys.
    """
    for batch in _rebatch_by_user(batches):
        user_ids = batch["usrid"].to_numpy()
        dates = batch["click_date"].cast(pa.int32()).to_numpy()
        day_offsets = _run_offsets(user_ids, dates)
        daily_stats = _compute_daily_gap_stats(
            batch, dates, _run_offsets(user_ids), day_offsets
        )
        user_ids = user_ids[day_offsets[:-1]]
        dates = dates[day_offsets[:-1]]
        cross_day_features = _compute_cross_day_features(
            dates, daily_stats["n_events"], _run_offsets(user_ids)
        )
        keys = {"usrid": user_ids, "click_date": pa.array(dates, pa.date32())}
        yield pa.record_batch(keys | daily_stats | cross_day_features)
