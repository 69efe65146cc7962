"""Readers for the app's raw TSV exports. Files of any size are read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickcast.operators.joins import broadcast_if_small
from clickcast.runtime import checkpoint
from clickcast.sources.tables import require_schema


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.options(sep="\t", quote="", header=True)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a TSV as ``schema``, matching columns by header name regardless of order or case.

    Intended for trusted exports: a line with too few fields or a mistyped value fails the job.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = require_schema(_read_text_columns(spark, path), string_schema, path)
    return raw_df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema]
    )


def read_label_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the first column as ``usrid`` and the last as ``flag``, ignoring the header names."""
    raw_df = _read_text_columns(spark, path)
    renamed_df = raw_df.toDF(
        *[f"field_{index}" for index, _ in enumerate(raw_df.columns)]
    )
    return renamed_df.selectExpr(
        "bigint(field_0) AS usrid", f"int({renamed_df.columns[-1]}) AS flag"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as ``file_id``, ``line_no`` and ``line`` for parsers that quarantine bad records.

    A file's id is the first number in its name, so ``17.tsv`` is a later delivery than ``9.tsv``.
    Lines are numbered within each file split, then offset by the line count of earlier splits.
    """
    lines = checkpoint(
        spark.read.text(folder, lineSep="\n").selectExpr(
            "_metadata.file_name AS name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )
    file_window = Window.partitionBy("name").orderBy("split")
    id_window = Window.partitionBy("file_id")
    has_valid_id = F.col("file_id").isNotNull() & (
        F.min("name").over(id_window) == F.col("name")
    )
    id_error = F.raise_error(
        F.concat(F.lit("No number of its own in the file name "), "name")
    )
    splits = (
        lines.groupBy("name", "split")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .withColumn("shift", F.sum("size").over(file_window) - F.col("last"))
        .withColumn(
            "file_id", F.regexp_substr("name", F.lit("[0-9]+")).try_cast("long")
        )
        .withColumn(
            "file_id", F.when(has_valid_id, F.col("file_id")).otherwise(id_error)
        )
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(checkpoint(splits)), ["name", "split"]
    )
    return lines_with_offsets.selectExpr(
        "file_id", "position + shift AS line_no", "line"
    )
