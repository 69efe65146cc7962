"""Read the Parquet input tables and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickcast.runtime import parallel_map
from clickcast.schemas import POPULATIONS, TABLES
from clickcast.sources.delimited import read_csv
from clickcast.sources.folders import exists


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the columns of ``schema`` in order, or raise a ``SchemaError`` listing mismatches."""
    dtypes = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in dtypes:
            errors.append(f"column {field.name} is missing")
        elif dtypes[field.name] != field.dataType:
            actual = dtypes[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual} but must be {expected}")
    if errors:
        raise SchemaError(
            f"Table {name} does not match its schema: {'; '.join(errors)}"
        )
    return df.selectExpr(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate it against its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"Table {name} is missing: there is nothing at {path}")
    return require_schema(spark.read.parquet(path), TABLES[name], name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and schema validation concurrently."""
    return parallel_map(spark, lambda name: read_table(spark, data_dir, name), names)


def read_populations(
    spark: SparkSession, data_dir: str, kind: str
) -> dict[str, DataFrame]:
    """Read the train and test tables of one kind (``log`` or ``agg``), keyed by population."""
    names = [f"{population}_{kind}" for population in POPULATIONS]
    return dict(zip(POPULATIONS, read_tables(spark, data_dir, *names), strict=True))


def read_profiles_and_logs(
    spark: SparkSession, data_dir: str
) -> list[dict[str, DataFrame]]:
    """Read the profile and log tables, each keyed by population."""
    return parallel_map(
        spark, lambda kind: read_populations(spark, data_dir, kind), ["agg", "log"]
    )


def read_importance_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature importance CSV (``feature_name``, ``score``) saved with every model."""
    return read_csv(
        spark, path, StructType.fromDDL("feature_name string, score bigint")
    )


def read_importance(
    spark: SparkSession,
    data_dir: str,
    list_name: str,
    importance_file: str | None = None,
) -> DataFrame:
    """Read feature importance from ``importance_file`` if given, else from an external list."""
    if importance_file:
        return read_importance_file(spark, importance_file)
    importance_df = read_table(spark, data_dir, "outside_importance")
    return importance_df.filter(importance_df["list_name"] == list_name).drop(
        "list_name"
    )
