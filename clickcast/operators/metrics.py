"""Evaluation metrics for predicted scores (``rst``) against labels (``flag``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickcast.functions.numeric import doubles_sql
from clickcast.operators.ordering import assign_quantile_ranges, running_totals


def _negatives_below(window: WindowSpec) -> Column:
    running_total = F.sum("negatives").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - F.col("negatives")


def _class_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = F.expr("sum(flag) AS positives"), F.expr("sum(1 - flag) AS negatives")
    return predictions.groupBy(*group_cols, "rst").agg(*counts)


def aggregate_range_metrics(
    ranges: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_users``, ``n_positives``, exact ``auc`` and any extra aggregates per group.

    Each input row covers one score range (``range_no``) and holds its ``positives``, ``negatives``
    and ``wins``, the number of pairs in which the positive outranks the negative.
    """
    return (
        ranges.withColumn(
            "below",
            _negatives_below(Window.partitionBy(*group_cols).orderBy("range_no")),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives + negatives) AS n_users"),
            F.expr("sum(positives) AS n_positives"),
            F.expr(
                "try_divide(sum(wins + double(positives) * below),"
                " double(sum(positives)) * sum(negatives)) AS auc"
            ),
            *extra_aggs,
        )
    )


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_users``, ``n_positives``, exact ``auc``, ``rmse`` and ``mean_rst`` per group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. It is null unless both classes are present. Pairs are never materialized:
    users are counted per distinct score, concordant pairs are counted within each score range, and
    each range's positives are then credited with all negatives in lower ranges.
    """
    range_window = Window.partitionBy(*group_cols, "range_no").orderBy("rst")
    ranges = (
        assign_quantile_ranges(
            _class_counts(predictions, group_cols), "rst", "positives + negatives"
        )
        .withColumn("below", _negatives_below(range_window))
        .groupBy(*group_cols, "range_no")
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr("sum(positives * (below + negatives / 2)) AS wins"),
            F.expr(
                "sum(positives * (1 - rst) * (1 - rst) + negatives * rst * rst) AS squares"
            ),
            F.expr("sum((positives + negatives) * rst) AS total"),
        )
    )
    return aggregate_range_metrics(
        ranges,
        group_cols,
        F.expr("sqrt(sum(squares) / sum(positives + negatives)) AS rmse"),
        F.expr("sum(total) / sum(positives + negatives) AS mean_rst"),
    )


def estimate_auc(
    predictions: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Compute approximate ``auc`` and exact ``n_users`` and ``n_positives`` per group.

    Each class is reduced to a sketch of ``n_quantiles`` evenly spaced quantiles, and only sketches
    are shuffled. The AUC error is at most ``1.2 / n_quantiles``, even for tied or clustered scores,
    because quantiles adapt to the score distribution.
    """
    probabilities = doubles_sql((i + 0.5) / n_quantiles for i in range(n_quantiles))
    sketches = predictions.groupBy(*group_cols, "flag").agg(
        F.expr("count(*) AS class_size"),
        F.expr(
            f"percentile_approx(rst, {probabilities}, {10 * n_quantiles}) AS quantiles"
        ),
    )
    return (
        sketches.select(
            *group_cols, "flag", "class_size", F.explode("quantiles").alias("rst")
        )
        .groupBy(*group_cols, "rst")
        .agg(
            F.expr("sum(flag) AS positives"),
            F.expr("sum(1 - flag) AS negatives"),
            F.expr("max(class_size * flag) AS n_positives"),
            F.expr("max(class_size * (1 - flag)) AS n_negatives"),
        )
        .withColumn(
            "below", _negatives_below(Window.partitionBy(*group_cols).orderBy("rst"))
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(n_positives) + max(n_negatives) AS n_users"),
            F.expr("max(n_positives) AS n_positives"),
            F.expr(
                "try_divide(sum(positives * (below + negatives / 2)),"
                " sum(positives) * sum(negatives)) AS auc"
            ),
        )
    )


def lift_table(
    predictions: DataFrame, group_cols: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Build a lift table per group, with ``n_bands`` equal-sized bands by descending score.

    Users with tied scores are all assigned to the band of the first one. ``lift`` is the band's
    purchase rate divided by the group's, and ``buyers_reached`` is the cumulative share of buyers
    through this band. Compare ``mean_rst`` with ``purchase_rate`` to check calibration.
    """
    counts = _class_counts(predictions, group_cols).withColumns(
        {"n_rows": F.expr("positives + negatives"), "behind": -F.col("rst")}
    )
    window = Window.partitionBy(*group_cols)
    n_buyers = F.sum("n_positives")
    overall_rate = n_buyers.over(window) / F.sum("n_users").over(window)
    cumulative_gain = F.try_divide(
        n_buyers.over(window.orderBy("band")), n_buyers.over(window)
    )
    return (
        running_totals(counts, group_cols, ["behind"])
        .groupBy(
            *group_cols,
            F.expr(f"int((n_so_far - n_rows) * {n_bands} div n_total) + 1 AS band"),
        )
        .agg(
            F.expr("sum(n_rows) AS n_users"),
            F.expr("sum(positives) AS n_positives"),
            F.expr("min(rst) AS min_rst"),
            F.expr("sum(n_rows * rst) / sum(n_rows) AS mean_rst"),
            F.expr("sum(positives) / sum(n_rows) AS purchase_rate"),
        )
        .withColumn("lift", F.try_divide(F.col("purchase_rate"), overall_rate))
        .withColumn("buyers_reached", cumulative_gain)
    )
