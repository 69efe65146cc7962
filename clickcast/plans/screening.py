"""Univariate screening jobs that evaluate features against the purchase label before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.numeric import bucketize
from clickcast.operators import selection
from clickcast.operators.activity import (
    RECENCY_EDGES,
    TIER_EDGES,
    daily_counts,
    day_features,
)
from clickcast.operators.features import SCALAR_FEATURES, assemble_model_input
from clickcast.operators.joins import left_join_by_user, join_labels
from clickcast.operators.metrics import evaluate
from clickcast.operators.modules import category_counts
from clickcast.operators.profiling import comparable_cells, moments
from clickcast.period import MARCH_2018, Period
from clickcast.plans.sampling import labelled_users
from clickcast.runtime import checkpoint
from clickcast.sources.tables import read_table, read_tables


def _scalar_features(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    profiles, log, labels = read_tables(
        spark, data_dir, "train_agg", "train_log", "train_flg"
    )
    return join_labels(assemble_model_input(profiles, log, period), labels).selectExpr(
        "flag", *SCALAR_FEATURES
    )


def correlation_top_k(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018, k: int = 20
) -> DataFrame:
    """Return the ``k`` profile and activity features most correlated with the purchase label."""
    return selection.most_correlated(
        _scalar_features(spark, data_dir, period), SCALAR_FEATURES, k
    )


def single_feature_auc(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute the AUC of each feature used directly as a score, as a baseline for models."""
    features = checkpoint(_scalar_features(spark, data_dir, period))
    scores = comparable_cells(features, SCALAR_FEATURES, "flag").toDF(
        "flag", "column_name", "rst"
    )
    return (
        moments(features, SCALAR_FEATURES)
        .join(evaluate(scores, ["column_name"]), "column_name", "left")
        .selectExpr("column_name AS feature_name", "n_missing", "auc")
    )


def counts_versus_shares(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compare how click counts and shares correlate with the purchase label per level-1 module."""
    module_counts = category_counts(read_table(spark, data_dir, "train_log"), period)
    users = labelled_users(spark, data_dir)
    return selection.count_and_share_correlations(module_counts.join(users, "usrid"))


def purchase_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    recency_edges: Sequence[int] = RECENCY_EDGES,
    tier_edges: Sequence[int] = TIER_EDGES,
) -> DataFrame:
    """Compute purchase rate by recency bucket and activity tier (both 0 for users with no clicks)."""
    daily_clicks = daily_counts(read_table(spark, data_dir, "train_log"), period)
    return (
        left_join_by_user(
            labelled_users(spark, data_dir),
            day_features(daily_clicks, period, tier_edges),
        )
        .withColumn("recency_bucket", bucketize(F.col("recency_days"), recency_edges))
        .fillna(0, ["recency_bucket", "tier"])
        .groupBy("recency_bucket", "tier")
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr("sum(flag) AS n_positives"),
            F.expr("avg(flag) AS purchase_rate"),
        )
    )
