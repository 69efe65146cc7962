"""Cluster near-duplicate fingerprints by bucketing them on pigeonhole keys.

The self-join on the key runs in tiles of bounded size. Each task compares the rows in a tile and
emits a spanning forest instead of all matching pairs. Skewed buckets are split into several tiles;
a second pass then compares the rows outside the bucket's largest component with the rest of the
bucket. This preserves connectivity and keeps the cost linear for a bucket full of near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.batches import rebatch_by_key
from clickcast.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from clickcast.llm.lookups import join_salted, join_lookup, row_count
from clickcast.llm.storage import stored
from clickcast.operators.joins import broadcast_if_small

TILE_ROWS = 16_384

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Matcher:
    """The matching rule that decides whether two rows share an edge.

    ``near`` takes the XORs of fingerprint pairs and returns the indices of the matches. It must
    only match pairs that are equal under at least one of the ``key_masks``.
    """

    key_masks: Sequence[int]
    near: Callable[[np.ndarray], np.ndarray]

    def _near_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index pairs within each tile, comparing rows at increasing offsets."""
        _, tiles, sizes = np.unique(
            batch["tile"], return_inverse=True, return_counts=True
        )
        order = np.argsort(sizes[tiles], kind="stable")
        tiles = tiles[order]
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)[order]
        lags = np.arange(1, sizes.max())
        for lag, start in zip(
            lags, np.searchsorted(sizes[tiles], lags, "right"), strict=True
        ):
            left = start + self.near(
                fingerprints[start:-lag] ^ fingerprints[start + lag :]
            )
            if len(left):
                left = left[tiles[left] == tiles[left + lag]]
                yield order[left], order[left + lag]

    def link(self, batches: Batches) -> Batches:
        """Yield the edges of a spanning forest over the matching pairs within each tile."""
        for batch in rebatch_by_key(batches, "tile"):
            union_find = UnionFind(batch["id"].to_numpy())
            for left, right in self._near_pairs(batch):
                is_new = union_find.are_apart(left, right)
                union_find.unite(left[is_new], right[is_new])
            yield union_find.links()


def _assign_buckets(
    df: DataFrame, matcher: Matcher, tile_rows: int
) -> tuple[DataFrame, bool]:
    """Explode each row by key mask and assign its ``bucket`` and ``tile``.

    Also return whether any bucket exceeds ``tile_rows``. ``n_tiles`` is null for all other buckets.
    """
    keys = [
        F.xxhash64(F.lit(mask), F.expr(f"fingerprint & {mask}L"))
        for mask in matcher.key_masks
    ]
    members = df.withColumn("bucket", F.explode(F.array(*keys)))
    n_tiles = F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    skewed = stored(
        members.groupBy("bucket").agg(n_tiles, row_count()).filter("n_tiles > 1")
    )
    members = join_lookup(members, skewed, ["bucket"], "left")
    tile = F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "n_tiles"))
    return members.withColumn("tile", tile), not skewed.isEmpty()


def by_tile(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        members.select("tile", *columns)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def pairs_of_blocks(members: DataFrame, groups: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair the rows outside a bucket's largest component with the whole bucket.

    Those rows are hashed into the first blocks and the largest component into the remaining ones.
    Each tile holds two blocks. ``id`` is replaced with the component's root, so that matches within
    a component are ignored.
    """
    members = members.join(groups, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    members = stored(members)
    layout = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("n_outer"),
            F.ceil(F.max("count") / tile_rows).alias("n_inner"),
            F.sum("count").alias("n_rows"),
        )
    )
    inner = "n_outer + pmod(xxhash64(id), n_inner)"
    outer = "pmod(xxhash64(id), n_outer)"
    paired_blocks = "sequence(0, n_outer - 1 + IF(root = largest, 0, n_inner))"
    tile = "xxhash64(bucket, least(block, partner), greatest(block, partner))"
    return (
        join_lookup(members, stored(layout.filter("n_outer > 0")), ["bucket"])
        .withColumn("block", F.expr(f"IF(root = largest, {inner}, {outer})"))
        .withColumn("partner", F.explode(F.expr(paired_blocks)))
        .withColumns({"id": F.col("root"), "tile": F.expr(tile)})
    )


def cluster_by_fingerprint(
    df: DataFrame, matcher: Matcher, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster rows of ``id`` and ``fingerprint`` into :func:`connected_components` of matches."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return by_tile(tiles, df.columns).mapInArrow(matcher.link, EDGE_SCHEMA)

    members, has_skew = _assign_buckets(df, matcher, tile_rows)
    groups = connected_components(find_edges(members))
    if not has_skew:
        return groups
    tiles = pairs_of_blocks(members.filter("n_tiles IS NOT NULL"), groups, tile_rows)
    return connected_components(groups.union(find_edges(tiles)))


def aggregate_occurrences(occurrences: DataFrame, position: Column) -> DataFrame:
    """Return one row per ``id`` with its ``fingerprint``, ``first`` position and ``n_rows``."""
    aggregates = F.min(position).alias("first"), row_count()
    return stored(occurrences.groupBy("id", "fingerprint").agg(*aggregates))


def select_representatives(id_stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``leader`` (its cluster's first position) per duplicated ``id``."""
    roots = groups.selectExpr("root AS id", "root").distinct()
    clustered = stored(
        id_stats.join(broadcast_if_small(stored(groups.union(roots))), "id")
    )
    leaders = stored(
        clustered.groupBy("root").agg(F.min("first").alias("leader"), row_count())
    )
    near_duplicates = join_salted(clustered, leaders, ["root"]).filter(
        "first != leader"
    )
    exact_duplicates = id_stats.filter("n_rows > 1").selectExpr(
        "id", "n_rows", "first AS leader"
    )
    duplicates = near_duplicates.select(exact_duplicates.columns).union(
        exact_duplicates
    )
    return stored(
        duplicates.groupBy("id", "n_rows").agg(F.min("leader").alias("leader"))
    )
