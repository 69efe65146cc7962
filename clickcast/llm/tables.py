"""Schemas and validating readers for the Parquet tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcast.runtime import spread
from clickcast.sources.tables import require_schema

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Number of folds. One is held out from training to evaluate the quality classifier.
QUALITY_FOLDS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate it against its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_schema(df, StructType.fromDDL(SCHEMAS[name]), name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out(n_folds: int) -> Column:
    """Check if a row is in fold 1, by the CRC-32 of ``doc_id`` as a string; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of documents labelled as high quality, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_held_out(QUALITY_FOLDS)).select(
        "doc_id"
    )
