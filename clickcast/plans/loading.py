"""Jobs that incrementally load delivered files into stored tables.

When rerun with the same ``out_dir``, a job resumes where it stopped and loads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.features import ACTIVITY_FEATURES
from clickcast.operators.joins import union_with_tag
from clickcast.period import MARCH_2018, Period
from clickcast.runtime import parallel_map_names, resolve_output_dir
from clickcast.schemas import ATTRIBUTES, TABLES
from clickcast.sources.folders import list_dir, write_atomic_if_absent
from clickcast.sources.tables import read_table, read_tables
from clickcast.stores.activity import FeatureStore
from clickcast.stores.deliveries import ClickStore, LabelStore, ProfileStore

# Maps each training table to (source table of delivered lines, store class, table name in the store).
DELIVERY_SOURCES = {
    "train_log": ("log_lines", ClickStore, "clicks"),
    "train_agg": ("agg_lines", ProfileStore, "profiles"),
    "train_flg": ("flg_lines", LabelStore, "labels"),
}


def upsert_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and new profiles into the store, keeping each user's latest delivery."""
    profiles, lines = read_tables(spark, data_dir, "train_agg", "agg_lines")
    store = ProfileStore(spark, resolve_output_dir(spark, out_dir))
    store.start(profiles)
    store.load(lines)
    outcome_expr = (
        "IF(file_id IS NULL, 'kept', IF(is_initial, 'updated', 'inserted')) AS outcome"
    )
    return store.read("profiles").selectExpr(
        "usrid", *ATTRIBUTES, outcome_expr, "file_id"
    )


def upsert_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected labels into the store and report which ones changed."""
    labels, lines = read_tables(spark, data_dir, "train_flg", "flg_lines")
    store = LabelStore(spark, resolve_output_dir(spark, out_dir))
    store.start(labels)
    store.load(lines)
    outcome_expr = "IF(old_flag IS NULL, 'inserted', IF(flag = old_flag, 'kept', 'changed')) AS outcome"
    return store.read("labels").selectExpr(
        "usrid", "flag", "old_flag", outcome_expr, "file_id"
    )


def load_log_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_share: float = 0.5,
) -> DataFrame:
    """Append delivered click files to a date-partitioned log and return counts per date.

    Files are loaded in two batches. The first covers ``first_share`` of the file id range. The
    second reopens the store and receives every file, so it relies only on the persisted load state
    to avoid losing or duplicating clicks.
    """
    log, lines = read_tables(spark, data_dir, "train_log", "log_lines")
    output_root = resolve_output_dir(spark, out_dir)
    store = ClickStore(spark, output_root)
    store.start(log)
    min_id, max_id = lines.agg(F.min("file_id"), F.max("file_id")).fillna(0).first()
    store.load(
        lines.filter(
            F.col("file_id") < min_id + round(first_share * (max_id - min_id + 1))
        )
    )

    reopened_store = ClickStore(spark, output_root)
    reopened_store.load(lines)
    return (
        reopened_store.read("clicks")
        .groupBy("click_date")
        .agg(
            F.expr("count_if(file_id IS NULL) AS n_initial"),
            F.expr("count(file_id) AS n_appended"),
            F.expr("count(DISTINCT usrid) AS n_users"),
            F.expr("count(DISTINCT file_id) AS n_files"),
        )
    )


def refresh_features_with_late_clicks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
) -> DataFrame:
    """Refresh stored activity features, recomputing only the users with late-arriving clicks."""
    log, lines = read_tables(spark, data_dir, "train_log", "log_lines")
    store = FeatureStore(spark, resolve_output_dir(spark, out_dir), period)
    store.add_clicks("initial", log)
    store.load(lines)
    return store.read("features").selectExpr(
        "usrid",
        *ACTIVITY_FEATURES,
        "n_events - n_initial AS n_late",
        "IF(n_initial = 0, 'inserted', IF(n_events = n_initial, 'kept', 'updated')) AS outcome",
    )


def refresh_training_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all delivered files and export a snapshot of the training tables for retraining.

    Each run writes a new version: ``tables/1``, ``tables/2`` and so on. All three tables are
    published atomically, and the snapshot can be the ``data_dir`` of any job that reads only those.
    """
    output_root = resolve_output_dir(spark, out_dir)

    def refresh_table(name: str) -> DataFrame:
        lines_table, store_cls, store_table = DELIVERY_SOURCES[name]
        store = store_cls(spark, f"{output_root}/stores/{store_table}")
        store.start(read_table(spark, data_dir, name))
        store.load(read_table(spark, data_dir, lines_table))
        return store.read(store_table)

    refreshed_tables = parallel_map_names(spark, refresh_table, DELIVERY_SOURCES)

    def write_snapshot(path: str) -> None:
        for name, df in refreshed_tables.items():
            df.selectExpr(*TABLES[name].names).write.parquet(f"{path}/{name}.parquet")

    next_version = (
        max(map(int, list_dir(spark, f"{output_root}/tables")), default=0) + 1
    )
    write_atomic_if_absent(
        spark, f"{output_root}/tables/{next_version}", write_snapshot
    )
    count_exprs = "count(*) AS n_rows", "count(file_id) AS n_delivered"
    return union_with_tag(
        {name: df.selectExpr(*count_exprs) for name, df in refreshed_tables.items()},
        "table_name",
    )
