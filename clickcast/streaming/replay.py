"""Replay a stored table through a streaming job to backfill it or test checkpoint recovery."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickcast.operators.deliveries import join_by_file
from clickcast.operators.ordering import cumulative_counts
from clickcast.runtime import checkpoint
from clickcast.sources import folders

# A failed batch is retried in full, so large tables are replayed in batches of about this many rows.
BATCH_ROWS = 100_000_000
MIN_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, reading up to ``max_files`` per trigger."""
    rate_limits = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **rate_limits
    )
    return reader.parquet(folder)


def _assign_batches(df: DataFrame, whole_files: bool, batch_rows: int) -> DataFrame:
    """Add a ``batch`` column, assigned by row hash, or round-robin by file if ``whole_files``."""
    n_batches = max(MIN_BATCHES, math.ceil(df.count() / batch_rows))
    if not whole_files:
        return df.withColumn("batch", F.pmod(F.xxhash64(*df.columns), n_batches))
    ranked_files = cumulative_counts(df.select("file_id").distinct(), [], "file_id")
    file_batches = ranked_files.selectExpr(
        "file_id", f"pmod(-n_so_far, {n_batches}) AS batch"
    )
    return join_by_file(df, checkpoint(file_batches), "inner")


def replay(
    df: DataFrame,
    folder: str,
    start: Callable[[DataFrame], StreamingQuery],
    batch_rows: int = BATCH_ROWS,
    whole_files: bool = False,
) -> None:
    """Replay all rows of ``df``, unchanged, through the streaming query created by ``start``.

    Rows arrive out of order. With ``whole_files``, rows with the same ``file_id`` share a batch. The
    query is stopped halfway and restarted from its checkpoint. An interrupted replay resumes with
    the pending batches.
    """

    def write_batches(path: str) -> None:
        _assign_batches(df, whole_files, batch_rows).write.partitionBy("batch").parquet(
            path
        )

    spark = df.sparkSession
    pending_dir = f"{folder}/waiting"
    source_dir = f"{folder}/arrived"
    folders.write_atomic_if_absent(spark, pending_dir, write_batches)
    folders.create(spark, source_dir)

    batches = folders.list_dir(spark, pending_dir)
    midpoint = (len(batches) + 1) // 2
    for run_batches in batches[:midpoint], batches[midpoint:]:
        query = start(read_parquet_stream(spark, source_dir, df.schema))
        try:
            query.processAllAvailable()
            for name in run_batches:
                folders.move(spark, f"{pending_dir}/{name}", f"{source_dir}/{name}")
                query.processAllAvailable()
        finally:
            query.stop()
