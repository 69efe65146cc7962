"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import rebatch_by_key
from clickcast.llm.lookups import join_salted, row_count
from clickcast.llm.storage import stored

EDGE_SCHEMA = "id long, root long"


class UnionFind:
    """Disjoint sets over the ids in a single task, addressed by their index in ``ids``."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._slots = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def are_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose elements are in different sets."""
        return self._roots[self._slots[left]] != self._roots[self._slots[right]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the two sets of each pair."""
        while (unmerged := self.are_apart(left, right)).any():
            left, right = left[unmerged], right[unmerged]
            roots = self._roots[self._slots[left]], self._roots[self._slots[right]]
            np.minimum.at(self._roots, np.maximum(*roots), np.minimum(*roots))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each id to the smallest id in its set, excluding self-loops."""
        roots = self._ids[self._roots]
        is_child = roots != self._ids
        return pa.record_batch({"id": self._ids[is_child], "root": roots[is_child]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "id"):
        union_find = UnionFind(np.concatenate([edges["id"], edges["root"]]))
        union_find.unite(*np.arange(2 * len(edges)).reshape(2, -1))
        yield union_find.links()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its component.

    Each edge points from an ``id`` to a smaller ``root``. Tasks contract their local edges into
    stars, then a join redirects each edge to its root's root, repeating until convergence. Edges
    are never grouped by root, so a component may be as large as the graph.
    """
    root_bounds = F.min("root").alias("low"), F.max("root").alias("high")
    while True:
        partitioned = edges.repartition("id").sortWithinPartitions("id")
        edges = stored(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        candidate_roots = edges.select(
            F.explode(F.array("id", "root")).alias("id"), "root"
        )
        ranges = candidate_roots.groupBy("id").agg(*root_bounds, row_count())
        root_updates = stored(
            ranges.filter("low < high").selectExpr("id AS root", "low", "n_rows")
        )
        if root_updates.isEmpty():
            return edges
        joined = join_salted(edges, root_updates, ["root"], "left")
        edges = joined.selectExpr("id", "coalesce(low, root) AS root")
