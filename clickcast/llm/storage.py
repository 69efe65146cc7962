"""Intermediate tables materialized in shared storage, so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickcast.runtime import resolve_output_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COALESCE_PARTITIONS_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under ``spark.checkpoint.dir`` and read it back.

    Unlike a checkpoint, the table is read by column and tells the planner its true size. Nothing
    needs the shuffles behind it again, so Spark is asked to release their files at once. If the
    session does not merge small partitions by itself, the rows are dealt into one file per core.
    """
    spark = df.sparkSession
    if any(
        spark.conf.get(conf_key) == "false" for conf_key in COALESCE_PARTITIONS_CONFS
    ):
        df = df.repartition(spark.sparkContext.defaultParallelism)
    path = resolve_output_dir(spark, None)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)
