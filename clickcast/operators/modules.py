"""Per-user features derived from module clicks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.numeric import count_stat_columns, count_stats
from clickcast.functions.text import module_code, module_path
from clickcast.operators.cleaning import filter_clicks
from clickcast.period import Period

MODULE_KEY = ("usrid", "module_level", "code")
CATEGORY_STATS = count_stat_columns("category_events")


def module_counts(log: DataFrame, period: Period, levels: int = 2) -> DataFrame:
    """Count clicks per user, module level and code, regardless of the parent module."""
    path = module_path(F.col("evt_lbl"), levels)
    return (
        filter_clicks(log, period)
        .select("usrid", F.posexplode(path).alias("position", "code"))
        .filter("code != ''")
        .groupBy("usrid", F.expr("position + 1 AS module_level"), "code")
        .agg(F.expr("count(*) AS n_clicks"))
    )


def merge_module_counts(counts: DataFrame) -> DataFrame:
    """Re-aggregate a union of :func:`module_counts` results to one row per key."""
    return counts.groupBy(*MODULE_KEY).agg(F.expr("sum(n_clicks) AS n_clicks"))


def module_features(counts: DataFrame, column_to_code: Mapping[str, str]) -> DataFrame:
    """Count each user's distinct level-1 and level-2 codes and clicks on the given level-1 codes.

    ``counts`` comes from :func:`module_counts`; ``column_to_code`` maps output columns to codes.
    """
    codes = F.lit(list(column_to_code.values())).cast("array<string>")
    code_index = F.when(
        F.col("module_level") == 1, F.array_position(codes, F.col("code"))
    )
    click_aggs = [
        F.expr(f"sum(IF(slot = {index}, n_clicks, 0)) AS {name}")
        for index, name in enumerate(column_to_code, start=1)
    ]
    return (
        counts.withColumn("slot", code_index)
        .groupBy("usrid")
        .agg(
            F.expr("count_if(module_level = 1) AS n_distinct_l1"),
            F.expr("count_if(module_level = 2) AS n_distinct_l2"),
            *click_aggs,
        )
    )


def category_counts(log: DataFrame, period: Period) -> DataFrame:
    """Count clicks per user and level-1 code ``s1``, which is null for clicks without a code."""
    category = module_code(F.col("evt_lbl"), 1).alias("s1")
    return (
        filter_clicks(log, period)
        .groupBy("usrid", category)
        .agg(F.expr("count(*) AS n_clicks"))
    )


def category_stats(counts: DataFrame) -> DataFrame:
    """Compute statistics of :func:`category_counts` over the level-1 modules each user clicked."""
    stats = count_stats(
        "IF(s1 IS NULL, NULL, n_clicks)", "category_events", bounded=False
    )
    # Filter after aggregating so other features built on these counts can share the log scan.
    per_user = counts.groupBy("usrid").agg(F.expr("count(s1) AS n_categories"), *stats)
    return per_user.filter("n_categories > 0")


def top_k_categories(counts: DataFrame, k: int = 2) -> DataFrame:
    """Return each user's ``k`` most-clicked level-1 modules as ``top1``, ``top1_clicks``, etc.

    Ties are broken by ascending code. Users with fewer than ``k`` modules get nulls for the rest.
    """
    window = Window.partitionBy("usrid").orderBy(
        F.isnull("s1"), F.desc("n_clicks"), "s1"
    )
    rank_aggs = []
    for rank in range(1, k + 1):
        rank_filter = f"FILTER (WHERE place = {rank} AND s1 IS NOT NULL)"
        rank_aggs.append(F.expr(f"max(s1) {rank_filter} AS top{rank}"))
        rank_aggs.append(F.expr(f"max(n_clicks) {rank_filter} AS top{rank}_clicks"))
    return (
        counts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= k)
        .groupBy("usrid")
        .agg(*rank_aggs)
    )
