"""Click, profile and label stores that are incrementally loaded from delivered files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import deliveries
from clickcast.operators.cleaning import clean_profiles
from clickcast.operators.joins import broadcast_if_small
from clickcast.runtime import checkpoint, run_concurrently
from clickcast.schemas import ATTRIBUTES
from clickcast.sources.folders import staged
from clickcast.stores.commits import PendingCommit, Store, Table, upsert_table

LINEAGE_COLUMNS = ("file_id", "line_no")
LINEAGE_SCHEMA = "file_id bigint, line_no bigint"
NULL_LINEAGE_EXPRS = ("bigint(NULL) AS file_id", "bigint(NULL) AS line_no")


def _merge_manifest_records(records: DataFrame) -> DataFrame:
    agg_exprs = F.bit_or("loaded").alias("loaded"), F.max("header").alias("header")
    return records.groupBy("file_id", "part").agg(*agg_exprs)


# Tracks each file's header and loaded lines, with one bitmap per 64-line part.
FILE_MANIFEST = Table(
    "file_id bigint, part bigint, loaded bigint, header string",
    ["file_id", "part"],
    _merge_manifest_records,
)
LINE_BITMAP_EXPRS = (
    "shiftright(line_no, 6) AS part",
    "shiftleft(1L, int(line_no & 63)) AS line_bit",
)


class DeliveryStore(Store, ABC):
    """Base class for stores that ingest each line of a file exactly once, even if redelivered.

    A file may arrive in chunks, which are parsed using the first header received. Lines that arrive
    before their header are rejected. The ``files`` manifest and the ``rejected`` lines are written
    in the same commit as the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Table],
        parse: Callable[[DataFrame], DataFrame],
    ):
        audit_tables = {
            "files": FILE_MANIFEST,
            "rejected": Table(f"{LINEAGE_SCHEMA}, reason string, line string"),
        }
        super().__init__(spark, root, {**tables, **audit_tables})
        self._parse = parse

    def load(self, lines: DataFrame, commit_name: str | None = None) -> None:
        """Ingest ``lines`` in a single commit, skipping any that are already loaded."""

        def write_changes(pending_commit: PendingCommit) -> None:
            new_lines = self._not_loaded(lines)
            header_expr = "IF(line_no = 1, line, NULL) AS header"
            line_bits = new_lines.selectExpr("file_id", *LINE_BITMAP_EXPRS, header_expr)
            manifest = _merge_manifest_records(
                line_bits.withColumnRenamed("line_bit", "loaded")
            )
            with staged(self._parse(new_lines), "reason") as parsed:
                run_concurrently(
                    self.spark,
                    lambda: self._apply(
                        pending_commit, deliveries.get_accepted_rows(parsed)
                    ),
                    lambda: pending_commit.write(
                        files=manifest, rejected=deliveries.get_rejected_lines(parsed)
                    ),
                )

        self.commit(commit_name or f"load-{len(self.commits)}", write_changes)

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        """Return the lines not yet loaded, plus the stored headers of previously seen files."""
        if not self._parts("files"):
            return lines
        manifest = checkpoint(self.read("files", lines.select("file_id").distinct()))
        loaded_bitmaps = broadcast_if_small(manifest.drop("header"))
        joined = lines.selectExpr("*", *LINE_BITMAP_EXPRS).join(
            loaded_bitmaps, ["file_id", "part"], "left"
        )
        new_lines = joined.filter("coalesce(loaded, 0) & line_bit = 0").select(
            lines.columns
        )
        headers = manifest.dropna().selectExpr(
            "file_id", "1L AS line_no", "header AS line"
        )
        return new_lines.unionByName(headers)

    @abstractmethod
    def _apply(self, pending_commit: PendingCommit, accepted: DataFrame) -> None:
        """Write the changes from the accepted rows to the pending commit."""


class ClickStore(DeliveryStore):
    """Date-partitioned click log that stores each delivered line exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        columns = "usrid bigint, evt_lbl string, occ_tim timestamp_ntz, tch_typ string"
        clicks = Table(
            f"{columns}, {LINEAGE_SCHEMA}, click_date date", partition_by=["click_date"]
        )
        super().__init__(spark, root, {"clicks": clicks}, deliveries.parse_click_lines)

    def start(self, log: DataFrame) -> None:
        """Run the initial load if needed, dropping ``log`` rows with a null user or timestamp."""
        clicks = log.dropna(subset=["usrid", "occ_tim"]).selectExpr(
            "*", *NULL_LINEAGE_EXPRS
        )
        self.commit(
            "initial", lambda pending_commit: self._apply(pending_commit, clicks)
        )

    def _apply(self, pending_commit: PendingCommit, accepted: DataFrame) -> None:
        pending_commit.write(
            clicks=accepted.withColumn("click_date", F.col("occ_tim").cast("date"))
        )


class ProfileStore(DeliveryStore):
    """Profiles upserted by user, keeping the highest ``(file_id, line_no)`` regardless of load order."""

    def __init__(self, spark: SparkSession, root: str):
        attributes = ", ".join(f"{name} double" for name in ATTRIBUTES)
        schema = f"usrid bigint, {attributes}, {LINEAGE_SCHEMA}, is_initial boolean"
        profiles = upsert_table(
            schema, ["usrid"], LINEAGE_COLUMNS, lasting=["is_initial"]
        )
        super().__init__(
            spark, root, {"profiles": profiles}, deliveries.parse_profile_lines
        )

    def start(self, profiles: DataFrame) -> None:
        """Run the initial load from ``profiles``, unless the store is already initialised."""
        rows = clean_profiles(profiles).selectExpr(
            "*", *NULL_LINEAGE_EXPRS, "true AS is_initial"
        )
        self.commit(
            "initial", lambda pending_commit: pending_commit.write(profiles=rows)
        )

    def _apply(self, pending_commit: PendingCommit, accepted: DataFrame) -> None:
        changes = accepted.selectExpr("*", "false AS is_initial").drop("n_bad")
        pending_commit.write(profiles=self.tables["profiles"].merge(changes))


class LabelStore(DeliveryStore):
    """Labels upserted by user in ``(file_id, line_no)`` order; ``old_flag`` keeps the initial label."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"usrid bigint, flag int, old_flag int, {LINEAGE_SCHEMA}"
        labels = upsert_table(schema, ["usrid"], LINEAGE_COLUMNS, lasting=["old_flag"])
        super().__init__(spark, root, {"labels": labels}, deliveries.parse_label_lines)

    def start(self, labels: DataFrame) -> None:
        """Run the initial load from ``labels``, unless the store is already initialised."""
        rows = labels.selectExpr("*", "flag AS old_flag", *NULL_LINEAGE_EXPRS)
        self.commit("initial", lambda pending_commit: pending_commit.write(labels=rows))

    def _apply(self, pending_commit: PendingCommit, accepted: DataFrame) -> None:
        changes = accepted.selectExpr("*", "int(NULL) AS old_flag")
        pending_commit.write(labels=self.tables["labels"].merge(changes))
