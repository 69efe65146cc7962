"""Streaming jobs for click events.

Each job starts a query that checkpoints under its folder and resumes from that checkpoint. No
watermark is set, so late clicks always count and clock skew cannot cause events to be dropped. The
queries keep no state in Spark: each micro-batch is aggregated independently and merged into a store.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcast.operators.activity import daily_counts, merge_daily_counts
from clickcast.operators.cleaning import clean_log
from clickcast.period import Period
from clickcast.schemas import CLEAN_LOG
from clickcast.sources.documents import require_settings
from clickcast.stores.activity import FeatureStore, ScoreStore
from clickcast.stores.commits import Store, Table
from clickcast.streaming.sinks import write_stream_to_store


def append_clean_log(log: DataFrame, folder: str) -> StreamingQuery:
    """Clean each row and append it exactly once to ``status=clean`` or ``status=quarantined``."""
    status = F.expr("IF(usrid IS NULL OR occ_tim IS NULL, 'quarantined', 'clean')")
    return (
        clean_log(log)
        .withColumn("status", status)
        .writeStream.partitionBy("status")
        .start(f"{folder}/rows", "parquet", checkpointLocation=f"{folder}/_progress")
    )


def read_clean_log(
    spark: SparkSession, folder: str, status: str = "clean"
) -> DataFrame:
    """Read one ``status`` partition from the batches committed by :func:`append_clean_log`."""
    df = spark.read.schema(f"{CLEAN_LOG.toDDL()}, status string").parquet(
        f"{folder}/rows"
    )
    return df.filter(F.col("status") == status).drop("status")


def daily_count_store(spark: SparkSession, root: str) -> Store:
    """Return a store whose ``days`` table holds click counts per user and date."""
    schema = (
        "usrid bigint, click_date date, n_events bigint,"
        " first_tim timestamp_ntz, last_tim timestamp_ntz"
    )
    return Store(
        spark,
        root,
        {"days": Table(schema, ["usrid", "click_date"], merge_daily_counts)},
    )


def follow_daily_counts(log: DataFrame, store: Store, period: Period) -> StreamingQuery:
    """Count each micro-batch's clicks per user and day, and merge them into the stored counts."""
    require_settings(store.spark, store.root, **asdict(period))

    def upsert(commit_name: str, batch: DataFrame) -> None:
        store.commit(
            commit_name,
            lambda pending_commit: pending_commit.write(
                days=daily_counts(batch, period)
            ),
        )

    return write_stream_to_store(log, store, upsert)


def start_click_stream(
    log: DataFrame, store: FeatureStore | ScoreStore
) -> StreamingQuery:
    """Start a query that refreshes the features or scores of the users in each micro-batch."""
    return write_stream_to_store(log, store, store.add_clicks)
