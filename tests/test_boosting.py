"""Test boosting on synthetic features: ``a`` is strong, ``b`` weaker, ``c`` and ``d`` irrelevant."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from clickcast.models.boosting import BoostedTrees, BoostingParams, fit
from clickcast.models.matrix import build_training_set, build_training_vectors
from clickcast.models.validation import learning_curve
from clickcast.plans.experiments import SUBSAMPLED
from clickcast.plans.training import LEAF_LIMITS, LEARNING_RATES
from clickcast.runtime import parallel_map, create_small_df
from tests.support import pairwise_auc, get_explain_plan, rows_of


@pytest.fixture(scope="module")
def users(spark):
    a, b, c, noise = np.random.default_rng(0).random((4, 1500))
    labels = (a + 0.5 * b + 0.5 * noise > 1.3).astype(int)
    rows = zip(
        range(1500),
        labels.tolist(),
        a,
        b,
        [None if v < 0.2 else v for v in c],
        strict=True,
    )
    df = create_small_df(
        spark, rows, "usrid long, flag int, a double, b double, c double"
    )
    labels_df = df.select("usrid", "flag")
    df = df.selectExpr("*", "1 AS d")
    return build_training_vectors(
        df, labels_df, ["a", "b", "c", "d"], "usrid < 300 AS held_out"
    )


def holdout_auc(trees: BoostedTrees, users) -> float:
    return pairwise_auc(
        *zip(*trees.score(users.filter("held_out")).select("rst", "flag").collect())
    )


def collect_scores(trees: BoostedTrees, users) -> list[tuple]:
    return rows_of(trees.score(users).select("usrid", "rst"))


def test_model_learns_synthetic_signal(users):
    trees = fit(users.filter("NOT held_out"), BoostingParams(), 8)
    assert holdout_auc(trees, users) > 0.92
    a, b, c, d = trees.gain_shares()
    assert a > b > c >= d == 0
    assert trees.split_counts().total() == (trees.ensemble.model.totalNumNodes - 8) / 2
    assert trees.split_counts()[3] == 0


def find_best_iteration(aucs: list[float], patience: int) -> int:
    best_index = 0
    for index, auc in enumerate(aucs):
        if index - best_index <= patience and auc > aucs[best_index]:
            best_index = index
    return best_index + 1


def test_leaf_counts_approach_but_never_exceed_max_leaves(users):
    def count_leaves(params: BoostingParams) -> list[int]:
        trees = fit(users, params, 2).ensemble.model.trees
        return [(tree.numNodes + 1) // 2 for tree in trees]

    users = users.selectExpr("features", "IF(usrid % 4 = 0, 1 - flag, flag) AS flag")
    grid = [
        BoostingParams(rate, n, min_leaf_users=1)
        for rate in LEARNING_RATES
        for n in LEAF_LIMITS
    ]
    grid += [BoostingParams(max_leaves=n, min_leaf_users=1) for n in (3, 24)]
    leaf_counts = parallel_map(users.sparkSession, count_leaves, grid)
    for params, counts in zip(grid, leaf_counts, strict=True):
        assert 0.6 * params.max_leaves < max(counts) <= params.max_leaves
    assert min(leaf_counts[LEAF_LIMITS.index(30)]) > 20


def test_class_weights_increase_mean_score(users):
    means = [
        fit(users, BoostingParams(balanced=balanced), 2)
        .score(users)
        .agg({"rst": "avg"})
        .first()[0]
        for balanced in (False, True)
    ]
    assert means[0] < means[1]


def test_training_loss_decreases_with_more_trees(users):
    ensemble = fit(users, BoostingParams(), 12).ensemble
    log_loss_expr = "-avg(ln(IF(flag = 1, rst, 1 - rst)))"
    models = [BoostedTrees(ensemble, n) for n in (4, 8, 12)]
    losses = [
        model.score(users).selectExpr(log_loss_expr).first()[0] for model in models
    ]
    assert losses[0] > losses[1] > losses[2]


def test_truncated_model_matches_model_trained_for_fewer_rounds(users):
    truncated = BoostedTrees(fit(users, BoostingParams(), 8).ensemble, 6)
    reference = fit(users, BoostingParams(), 6)
    scores_df = truncated.score(reference.score(users, "shorter"), "cut")
    assert scores_df.selectExpr("max(abs(cut - shorter))").first()[0] < 1e-12
    assert truncated.split_counts() == reference.split_counts()


def test_truncated_model_evaluates_udf_per_user_not_per_tree(users):
    truncated = BoostedTrees(fit(users, BoostingParams(), 3).ensemble, 2)
    arguments, lambdas = get_explain_plan(truncated.score(users).select("rst")).split(
        "lambdafunction", 1
    )
    assert "UDF" in arguments
    assert "UDF" not in lambdas


def test_single_class_training_data_yields_constant_score(users):
    trees = fit(users.filter("flag = 0"), BoostingParams(balanced=True), 2)
    ((score,),) = trees.score(users).select("rst").distinct().collect()
    assert 0 < score < 0.5


@pytest.mark.parametrize("share", ["row_share", "feature_share"])
def test_subsampling_changes_split_counts(users, share):
    assert getattr(SUBSAMPLED, share) == 0.8
    repeated_features = F.concat(*[vector_to_array("features")] * 3)
    wide_df = users.withColumn("features", array_to_vector(repeated_features))
    subsampled, baseline = (
        fit(wide_df, replace(SUBSAMPLED, **{share: x}), 3) for x in (0.8, 1.0)
    )
    assert subsampled.split_counts() != baseline.split_counts()


def test_fit_is_independent_of_input_partitioning(users):
    params = BoostingParams(row_share=0.8, feature_share=0.5)
    repartitioned_df = users.repartition(7, F.hash("usrid")).sortWithinPartitions(
        F.desc("usrid")
    )
    rebuilt_df = build_training_set(
        repartitioned_df.drop("flag"), repartitioned_df.select("usrid", "flag")
    )
    assert collect_scores(fit(users, params, 3), users) == collect_scores(
        fit(rebuilt_df, params, 3), users
    )
