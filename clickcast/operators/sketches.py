"""Approximate column statistics that shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.numeric import doubles_sql
from clickcast.operators.profiling import QUARTILES, cells, for_every_column
from clickcast.runtime import create_small_df


def sketch_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute per-column quartiles (rank error ``1 / accuracy``) and exact count, min and max."""
    quartiles = f"percentile_approx(column_value, {doubles_sql(QUARTILES.values())}, {accuracy})"
    summary = (
        cells(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("count(column_value) AS n_values"),
            F.expr("min(column_value) AS min_value"),
            *[
                F.expr(f"{quartiles}[{index}] AS {name}")
                for index, name in enumerate(QUARTILES)
            ],
            F.expr("max(column_value) AS max_value"),
        )
    )
    return for_every_column(summary, columns)


def sketch_distinct(df: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Compute each column's exact ``n_values`` and a HyperLogLog estimate of ``n_distinct``.

    The default sketch size has a standard error of 0.6%. Values are hashed first so that columns of
    any type can be processed in one pass and empty strings count as values.
    """
    hashes = df.selectExpr(
        *[f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}" for c in df.columns]
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("column_value", log2_buckets))
    summary = (
        cells(hashes, df.columns)
        .groupBy("column_name")
        .agg(F.count("column_value").alias("n_values"), estimate.alias("n_distinct"))
    )
    return for_every_column(summary, df.columns)


def frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return values, as strings, making up at least ``min_support`` of a column's non-null values.

    The first pass finds at most ``2 / min_support`` candidates per column, with no false negatives.
    The second counts the candidates exactly and groups all other values into a single bucket.
    """
    string_df = df.selectExpr(*[f"string({name}) AS {name}" for name in df.columns])
    frequent_items = string_df.freqItems(string_df.columns, min_support / 2).first()
    candidates = create_small_df(
        df.sparkSession,
        [
            (name, value, True)
            for name, values in zip(string_df.columns, frequent_items)
            for value in values
        ],
        "column_name string, column_value string, is_candidate boolean",
    )
    return (
        cells(string_df, string_df.columns)
        .filter("column_value IS NOT NULL")
        .join(F.broadcast(candidates), ["column_name", "column_value"], "left")
        .groupBy(
            "column_name",
            F.expr("IF(is_candidate, column_value, NULL) AS column_value"),
        )
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("n_values", F.expr("sum(n_rows) OVER (PARTITION BY column_name)"))
        .filter(f"column_value IS NOT NULL AND n_rows / n_values >= {min_support}D")
        .select("column_name", "column_value", "n_values", "n_rows")
    )
