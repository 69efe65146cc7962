"""Executor-side distance computations on one block of a nearest-neighbour graph."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa

from clickcast.llm.batches import list_lengths, lengths_to_offsets, positions_in_runs

# Maximum number of candidates proposed to each member of a point's neighbourhood.
CANDIDATES_PER_LOCAL_JOIN = 6
HUBS_PER_STEP = 64

CANDIDATE_SCHEMA = (
    "id long, neighbours array<long>, distances array<double>, is_known boolean"
)
GRAPH_SCHEMA = (
    "id long, neighbours array<long>, distances array<double>, is_new array<boolean>"
)
QUERY_DISTANCE_SCHEMA = "query_id long, id long, distance double"


class _PointLookup:
    """An index for looking up rows by id in a table with ``id`` and ``vector`` columns."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.vectors = _flatten_to_numpy(table["vector"]).reshape(
            len(table), -1 if len(table) else 0
        )
        self._order = np.argsort(self.ids)
        self._sorted_ids = self.ids[self._order]

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        return self._order[np.searchsorted(self._sorted_ids, ids)]


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _run_lengths(sorted_ids: np.ndarray) -> np.ndarray:
    return np.unique(sorted_ids, return_counts=True)[1]


def _build_neighbour_lists(
    ids: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    degree: int,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Collect the ``degree`` nearest neighbours per id, keeping the first of any duplicate pairs."""
    src_idx = np.unique(ids, return_inverse=True)[1]
    dst_idx = np.unique(neighbours, return_inverse=True)[1]
    rows = np.unique(src_idx * len(ids) + dst_idx, return_index=True)[1]
    rows = rows[np.lexsort((distances[rows], src_idx[rows]))]
    rows = rows[positions_in_runs(_run_lengths(src_idx[rows])) < degree]
    offsets = lengths_to_offsets(_run_lengths(src_idx[rows]))
    columns = {"neighbours": neighbours, "distances": distances, **extra_columns}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[rows])
        for name, values in columns.items()
    }
    return pa.table({"id": ids[rows[offsets[:-1]]], **list_columns})


def local_join(neighbourhoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Compare the members of each neighbourhood pairwise and return their nearest candidates.

    ``neighbourhoods`` has lists of ``members`` and ``is_new`` flags; pairs of old members were
    already compared and are skipped. ``members`` has their vectors and ``radius``, the distance
    threshold for candidates.
    """
    points = _PointLookup(members)
    radii = members["radius"].to_numpy()
    sizes = list_lengths(neighbourhoods["members"])
    width = max(sizes.max(initial=0), CANDIDATES_PER_LOCAL_JOIN)
    is_present = np.arange(width) < sizes[:, None]
    rows = np.zeros(is_present.shape, np.intp)
    is_new = np.zeros_like(is_present)
    rows[is_present] = points.rows_of(_flatten_to_numpy(neighbourhoods["members"]))
    is_new[is_present] = _flatten_to_numpy(neighbourhoods["is_new"])

    edges = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(rows), HUBS_PER_STEP):
        batch = slice(start, start + HUBS_PER_STEP)
        batch_rows = rows[batch]
        batch_present = is_present[batch]
        batch_new = is_new[batch]
        # Centre the vectors on one member to avoid losing precision within tight clusters.
        vectors = points.vectors[batch_rows] - points.vectors[batch_rows[:, :1]].astype(
            float
        )
        sq_norms = np.where(
            batch_present, np.einsum("cmd,cmd->cm", vectors, vectors), np.inf
        )
        sq_distances = (
            -2 * vectors @ vectors.mT + sq_norms[:, :, None] + sq_norms[:, None, :]
        )
        sq_distances[
            ~(batch_new[:, :, None] | batch_new[:, None, :]) | np.eye(width, dtype=bool)
        ] = np.inf
        thresholds = np.minimum(
            radii[batch_rows], np.sort(sq_distances)[..., CANDIDATES_PER_LOCAL_JOIN - 1]
        )
        hub, src, dst = np.nonzero(sq_distances <= np.nan_to_num(thresholds)[..., None])
        edges.append(
            (batch_rows[hub, src], batch_rows[hub, dst], sq_distances[hub, src, dst])
        )

    src_rows, dst_rows, sq_distances = map(np.concatenate, zip(*edges, strict=True))
    candidates = _build_neighbour_lists(
        points.ids[src_rows], points.ids[dst_rows], sq_distances, degree
    )
    return candidates.append_column(
        "is_known", pa.array(np.zeros(len(candidates), bool))
    )


def merge_neighbour_candidates(candidates: pa.Table, degree: int) -> pa.Table:
    """Merge each point's candidates into its known neighbours and flag the new ones."""
    candidates = candidates.sort_by([("is_known", "descending")])
    sizes = list_lengths(candidates["neighbours"])
    ids, is_known = (
        np.repeat(candidates[name].to_numpy(), sizes) for name in ("id", "is_known")
    )
    neighbours = _flatten_to_numpy(candidates["neighbours"])
    distances = _flatten_to_numpy(candidates["distances"])
    return _build_neighbour_lists(ids, neighbours, distances, degree, is_new=~is_known)


def _search_points(
    requests: pa.Table, points: _PointLookup, candidate_rows: Iterable, beam: int
) -> pa.Table:
    """Return each query's ``beam`` nearest points among ``candidate_rows`` within its ``radius``."""
    queries = _PointLookup(requests)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    radii = requests["radius"].to_numpy()
    for query_id, vector, radius, rows in zip(
        queries.ids, queries.vectors, radii, candidate_rows
    ):
        distances = np.sqrt(
            np.square(points.vectors[rows] - vector.astype(float)).sum(axis=1)
        )
        nearest = np.flatnonzero(distances <= radius)
        nearest = nearest[
            np.lexsort((points.ids[rows[nearest]], distances[nearest]))[:beam]
        ]
        results.append(
            (
                np.full(len(nearest), query_id),
                points.ids[rows[nearest]],
                distances[nearest],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "distance"]
    )


def search_candidates(requests: pa.Table, block: pa.Table, beam: int) -> pa.Table:
    """Return each query's ``beam`` nearest ``candidates`` in a block, within its ``radius``."""
    points = _PointLookup(block)
    sizes = list_lengths(requests["candidates"])
    candidate_rows = np.split(
        points.rows_of(_flatten_to_numpy(requests["candidates"])),
        lengths_to_offsets(sizes)[1:-1],
    )
    return _search_points(requests, points, candidate_rows, beam)


def search_block(requests: pa.Table, block: pa.Table, n: int) -> pa.Table:
    """Brute-force search a block for each query's ``n`` nearest points within its ``radius``."""
    requests = requests if len(block) else requests.slice(0, 0)
    return _search_points(
        requests, _PointLookup(block), repeat(np.arange(len(block))), n
    )
