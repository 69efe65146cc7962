"""Merge-on-read Parquet tables with atomic multi-table commits, one directory per commit.

A commit is written to a staging directory and published with a single rename, so a failure at any
point leaves every table consistent. It contains only the changed rows (a delta), which are merged
with the existing rows on read. Keyed tables are bucketed and sorted by their first key column, so
an update reads and compacts only the affected buckets::

    <root>/00000000-initial/profiles/bucket=0/
    <root>/00000000-initial/profiles/bucket=1/
    <root>/00000001-load-1/profiles/bucket=1/
    <root>/00000001-load-1/rejected/
    <root>/00000017-load-17/profiles.whole/bucket=1/

A store supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcast.operators.joins import is_broadcastable, deduplicate_keep_last
from clickcast.runtime import parallel_map, create_small_df
from clickcast.sources import folders
from clickcast.sources.documents import read_json, write_json

# A bucket is compacted once a read would have to merge more than this many deltas.
MAX_CHANGE_SETS = 16
# Each partition is salted across this many writers, which adaptive execution splits or coalesces.
WRITERS_PER_PARTITION = 16
# Bounds on the rows merged per task. The rows compress so well that tasks sized by bytes would
# each sort and group many millions of them.
MIN_MERGED_ROWS = 10_000
MAX_MERGED_ROWS = 500_000
# Config key for a new store's bucket count. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.clickcast.storeBuckets"


@dataclass(frozen=True)
class Table:
    """A table definition. Rows with the same ``key`` are merged; unkeyed tables are append-only."""

    schema: str
    key: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct
    partition_by: Sequence[str] = ()


def upsert_table(
    schema: str,
    key: Sequence[str],
    order_by: Sequence[str],
    lasting: Sequence[str] = (),
) -> Table:
    """Define an upsert table that keeps the last row per key, ordered by ``order_by``."""
    return Table(
        schema, key, lambda df: deduplicate_keep_last(df, key, order_by, lasting)
    )


class Snapshot:
    """A view of the tables as of a given sequence of commits."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Table],
        commits: Sequence[str],
        n_buckets: int,
    ):
        self.spark = spark
        self.tables = tables
        self.commits = list(commits)
        self.n_buckets = n_buckets

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, filtered by ``keys_df`` on the first key column if given."""
        table = self.tables[name]
        if not table.key:
            paths = [f"{commit}/{name}" for commit in self.commits]
            return self._scan(
                table, [[path] for path in paths if folders.exists(self.spark, path)]
            )
        buckets = self._parts(name)
        if keys_df is not None and buckets:
            return self._read_some(table, buckets, keys_df)
        df = self._scan(table, [paths for paths in buckets.values() if len(paths) == 1])
        if changed_buckets := [paths for paths in buckets.values() if len(paths) > 1]:
            df = df.unionByName(self._read_changed(table, changed_buckets))
        return df

    def _read_changed(
        self, table: Table, buckets: Sequence[Sequence[str]]
    ) -> DataFrame:
        base_df = self._scan(table, [paths[:1] for paths in buckets])
        delta_df = self._scan(table, [paths[1:] for paths in buckets])
        key = list(table.key)
        if not is_broadcastable(delta_df):
            return table.merge(base_df.unionByName(delta_df))
        # A second scan costs less than shuffling the unchanged rows.
        changed_keys = F.broadcast(delta_df.select(key))
        merged_df = table.merge(
            base_df.join(changed_keys, key, "left_semi").unionByName(delta_df)
        )
        return base_df.join(changed_keys, key, "left_anti").unionByName(merged_df)

    def _read_some(
        self, table: Table, buckets: dict[int, list[str]], keys_df: DataFrame
    ) -> DataFrame:
        key_col = table.key[0]
        bounds = (
            keys_df.groupBy(self._bucket(table))
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        df = self._scan(table, [buckets.get(bucket, []) for bucket, _, _ in bounds])
        parallelism = self.spark.sparkContext.defaultParallelism
        n_rows = df.count()
        min_partitions = min(parallelism, math.ceil(n_rows / MIN_MERGED_ROWS))
        n_partitions = max(1, min_partitions, math.ceil(n_rows / MAX_MERGED_ROWS))
        if bounds:
            _, min_keys, max_keys = zip(*bounds, strict=True)
            df = df.filter(F.col(key_col).between(min(min_keys), max(max_keys)))
        # Spark pushes a broadcast join down to the scan; a shuffle join reuses this partitioning.
        return table.merge(df.repartition(n_partitions, key_col)).join(
            keys_df, key_col, "left_semi"
        )

    def _bucket(self, table: Table) -> Column:
        return F.pmod(F.hash(table.key[0]), self.n_buckets).alias("bucket")

    def _buckets_in(self, folder: str) -> dict[int, str]:
        names = folders.list_dir(self.spark, folder)
        return {int(name.removeprefix("bucket=")): f"{folder}/{name}" for name in names}

    def _parts(self, name: str) -> dict[int, list[str]]:
        """Map each bucket to its latest base directory followed by its delta directories."""
        buckets: dict[int, list[str]] = {}
        for commit in self.commits:
            for bucket, path in self._buckets_in(f"{commit}/{name}").items():
                buckets.setdefault(bucket, []).append(path)
            for bucket, path in self._buckets_in(f"{commit}/{name}.whole").items():
                buckets[bucket] = [path]
        return buckets

    def _scan(self, table: Table, path_groups: Iterable[Sequence[str]]) -> DataFrame:
        if not (paths := list(chain.from_iterable(path_groups))):
            return create_small_df(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths)


class PendingCommit(Snapshot):
    """An open transaction whose reads include its own uncommitted writes."""

    @property
    def version(self) -> int:
        """The commit's sequence number, higher than that of any earlier commit."""
        return len(self.commits) - 1

    def write(self, **changes: DataFrame) -> None:
        """Write rows to the named tables. Rows for a keyed table must be unique by key."""
        parallel_map(self.spark, lambda name: self._write(name, changes[name]), changes)

    def _write(self, name: str, df: DataFrame) -> None:
        table = self.tables[name]
        schema = StructType.fromDDL(table.schema)
        df = df.selectExpr(
            *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema]
        )
        folder = f"{self.commits[-1]}/{name}"
        if table.key:
            self._write_buckets(table, df, folder)
            self._compact(name)
            return
        if table.partition_by:
            salted_df = df.withColumn(
                "writer", F.spark_partition_id() % WRITERS_PER_PARTITION
            )
            df = salted_df.hint("rebalance", *table.partition_by, "writer").drop(
                "writer"
            )
        df.write.partitionBy(*table.partition_by).parquet(folder)

    def _write_buckets(self, table: Table, df: DataFrame, folder: str) -> None:
        bucketed_df = df.select("*", self._bucket(table)).hint("rebalance", "bucket")
        bucketed_df.sortWithinPartitions("bucket", *table.key).write.partitionBy(
            "bucket"
        ).parquet(folder)

    def _compact(self, name: str) -> None:
        """Compact each bucket with more than ``MAX_CHANGE_SETS`` deltas into a new base."""
        if self.version <= MAX_CHANGE_SETS:
            return
        table = self.tables[name]
        buckets = self._parts(name).values()
        if buckets_to_compact := [
            paths for paths in buckets if len(paths) > MAX_CHANGE_SETS + 1
        ]:
            merged_df = table.merge(self._scan(table, buckets_to_compact))
            self._write_buckets(table, merged_df, f"{self.commits[-1]}/{name}.whole")


def _bucket_count(spark: SparkSession, root: str) -> int:
    """Return the store's bucket count, persisting the configured value on first use."""

    def write_layout(path: str) -> None:
        n_buckets = spark.conf.get(
            BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        write_json(spark, {"buckets": int(n_buckets)}, path)

    layout_path = folders.write_atomic_if_absent(
        spark, f"{root}/_layout.json", write_layout
    )
    return read_json(spark, layout_path)["buckets"]


class Store(Snapshot):
    """The tables under ``root``, opened at the latest published commit."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table]):
        commit_dirs = folders.list_dir(spark, root)
        commits = [f"{root}/{folder}" for folder in commit_dirs]
        super().__init__(spark, tables, commits, _bucket_count(spark, root))
        self.root = root
        self._names = {folder.partition("-")[2] for folder in commit_dirs}

    def has_commit(self, name: str) -> bool:
        """Return whether a commit with this name has been published."""
        return name in self._names

    def commit(self, name: str, write_changes: Callable[[PendingCommit], None]) -> None:
        """Atomically commit what ``write_changes`` writes, unless ``name`` is already committed."""
        if self.has_commit(name):
            return

        def stage_commit(folder: str) -> None:
            write_changes(
                PendingCommit(
                    self.spark, self.tables, [*self.commits, folder], self.n_buckets
                )
            )

        path = f"{self.root}/{len(self.commits):08d}-{name}"
        self.commits.append(
            folders.write_atomic_if_absent(self.spark, path, stage_commit)
        )
        self._names.add(name)
