"""Exact ranks and running totals that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.numeric import doubles_sql
from clickcast.operators.joins import broadcast_if_small
from clickcast.runtime import checkpoint

# Ranges are hash-partitioned, so using several per partition balances the load.
RANGES_PER_PARTITION = 4
# Capped because the quantile sketch for the range boundaries grows with the number of ranges.
MAX_RANGES = 16_384


def assign_ranges(df: DataFrame, *order_by: str) -> DataFrame:
    """Repartition into similar-sized ranges of ``order_by``, with the partition id as ``range_no``.

    Spark resamples the boundaries on each evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )


def assign_quantile_ranges(
    counts: DataFrame, value_col: str, count_sql: str
) -> DataFrame:
    """Bucket a numeric column into similar-sized ranges (``range_no``) without shuffling rows.

    ``counts`` is pre-aggregated, and ``count_sql`` is an expression over all of its totals giving
    the number of source rows per row. Only the boundaries are approximate: ``range_no`` never
    decreases as ``value_col`` increases.
    """
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = (min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES) - 1).bit_length()
    probabilities = doubles_sql(i / 2**depth for i in range(1, 2**depth))
    # Referencing the totals lets the sketch reuse the shuffle that computes them.
    sketch_sql = f"percentile_approx({value_col}, {probabilities}, {4 * 2**depth}) FILTER (WHERE {count_sql} > 0)"
    edges = counts.selectExpr(sketch_sql).scalar()
    bucketed = counts.withColumns({"edges": edges, "range_no": F.lit(0)})
    for step in (2**level for level in reversed(range(depth))):
        increment = f"IF(get(edges, range_no + {step - 1}) < {value_col}, {step}, 0)"
        bucketed = bucketed.withColumn("range_no", F.expr(f"range_no + {increment}"))
    return bucketed.drop("edges")


def running_totals(
    counts: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the running sum (``n_so_far``) and total (``n_total``) of ``n_rows`` within each group.

    ``counts`` must be unique on ``group_cols`` plus ``order_by``, with no nulls in ``group_cols``.
    Each range partition is summed independently, then offset by the totals of preceding ranges.
    """
    range_window = Window.partitionBy(*group_cols, "range_no").orderBy(*order_by)
    running_total = F.sum("n_rows").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = checkpoint(
        assign_ranges(counts, *group_cols, *order_by).withColumn(
            "n_in_range", running_total
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "range_no")
        .agg(F.sum("n_rows").alias("size"))
        .select(
            *group_cols,
            "range_no",
            (
                F.sum("size").over(group_window.orderBy("range_no")) - F.col("size")
            ).alias("n_before"),
            F.sum("size").over(group_window).alias("n_total"),
        )
    )
    with_offsets = partitioned.join(
        broadcast_if_small(checkpoint(offsets)), [*group_cols, "range_no"]
    )
    return with_offsets.selectExpr(
        *counts.columns, "n_before + n_in_range AS n_so_far", "n_total"
    )


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each non-null value of ``value_col`` per group, as ``n_rows``."""
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.expr("count(*) AS n_rows"))
    )


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute :func:`running_totals` over the output of :func:`count_values`."""
    return running_totals(
        count_values(df, group_cols, value_col), group_cols, [value_col]
    )


def rank_top_k(df: DataFrame, score: Column, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by score, then ``tiebreak_col``, ranked from 1 in ``place``."""
    top_k = df.withColumn("behind", -score).orderBy("behind", tiebreak_col).limit(k)
    entry = F.struct("behind", tiebreak_col, F.struct(*df.columns).alias("row"))
    return (
        top_k.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("position", "entry"))
        .select("entry.row.*", (F.col("position") + 1).alias("place"))
    )


def mark_best(
    trials: DataFrame, score_col: str, param_cols: Sequence[str]
) -> DataFrame:
    """Flag the highest-scoring trial as ``is_best``, breaking ties by lowest parameter values."""
    sort_key = f"named_struct('behind', -{score_col}, 'setting', struct({', '.join(param_cols)}))"
    return (
        trials.agg(
            F.collect_list(F.struct(*trials.columns)).alias("trials"),
            F.expr(f"min({sort_key}) FILTER (WHERE {score_col} IS NOT NULL) AS best"),
        )
        .select(F.inline("trials"), "best")
        .selectExpr(*trials.columns, f"{sort_key} <=> best AS is_best")
    )
