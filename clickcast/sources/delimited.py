"""Read and write CSV and TSV files with headers. Writers never overwrite an existing directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clickcast.runtime import parallel_map

CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# Spark writes null as an empty field and an empty string as "", but reads both as null unless
# nullValue is set. This sentinel is never written; setting it on read keeps the two distinct.
NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV, preserving whitespace, quotes, line breaks and null versus empty strings."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    writer = output_df.write.options(**CSV_DIALECT)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV, failing on a header or value that does not match ``schema``.

    Without a schema, types are inferred in an extra pass. Values containing line breaks require
    ``multi_line``, in which case each file is read by a single task.
    """
    reader = spark.read.options(**CSV_DIALECT, mode="FAILFAST", nullValue=NULL_SENTINEL)
    if schema is None:
        return reader.csv(path, inferSchema=True, multiLine=multi_line)
    return reader.csv(path, schema=schema, enforceSchema=False, multiLine=multi_line)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV with ``usrid`` as a long and every other column as a double."""
    names = spark.read.options(**CSV_DIALECT).csv(path).columns
    if "usrid" not in names:
        raise ValueError(f"The feature table at {path} has no column usrid")
    fields = [
        StructField(name, LongType() if name == "usrid" else DoubleType())
        for name in names
    ]
    return read_csv(spark, path, StructType(fields))


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back. The read is splittable unless a value spans lines."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema)
    observation = Observation()
    has_newline = F.concat_ws("", *string_cols).rlike(r"[\r\n]")
    write_csv(df.observe(observation, F.count_if(has_newline).alias("n_broken")), path)
    return read_csv(
        df.sparkSession, path, df.schema, multi_line=observation.get["n_broken"] > 0
    )


def write_populations(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each population's table as CSV in ``<folder>/<population>``."""
    spark = next(iter(tables.values())).sparkSession
    parallel_map(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )


def materialize_populations(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each population's table as CSV and read it back to avoid recomputation."""
    write_populations(tables, folder)
    return {
        name: read_csv(df.sparkSession, f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }


def write_scores(scores: DataFrame, path: str) -> None:
    """Write scores as TSV with the header ``USRID``, ``RST``."""
    scores.selectExpr("usrid AS USRID", "rst AS RST").write.csv(
        path, sep="\t", header=True
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a scores TSV as ``usrid`` and ``rst``."""
    return spark.read.csv(
        path, "usrid long, rst double", sep="\t", header=True, mode="FAILFAST"
    )


def materialize_scores(scores: DataFrame, path: str) -> DataFrame:
    """Write scores as TSV and read them back."""
    write_scores(scores, path)
    return read_scores(scores.sparkSession, path)
