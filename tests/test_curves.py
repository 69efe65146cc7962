"""Tests that AUC per boosting round is exact and avoids shuffling a row per user and tree."""

from __future__ import annotations

import pytest

from clickcast.models import boosting
from clickcast.models.boosting import BoostedTrees, BoostingParams, fit
from clickcast.models.matrix import build_training_vectors
from tests.support import pairwise_auc

N_USERS, ROUNDS = 2000, 6


@pytest.fixture(scope="module")
def users(spark):
    features_df = spark.range(N_USERS).selectExpr(
        "id AS usrid", "id % 37 AS a", "id * id % 53 AS b"
    )
    labels_df = features_df.selectExpr(
        "usrid", "int(a + b + pmod(hash(usrid), 60) > 90) AS flag"
    )
    return build_training_vectors(features_df, labels_df, ["a", "b"])


@pytest.fixture(scope="module")
def trees(users):
    return fit(users, BoostingParams(), ROUNDS)


def test_map_in_arrow_emits_far_fewer_rows_than_users(users, trees, monkeypatch):
    captured_dfs = []
    map_in_arrow = type(users).mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(users), "mapInArrow", spy_map_in_arrow)
    assert [point.n_users for point in trees.curve(users).values()] == [
        N_USERS
    ] * ROUNDS
    assert 0 < sum(df.count() for df in captured_dfs) < N_USERS / 10


@pytest.mark.parametrize("per_range", [1, 100, 10**9])
def test_curve_is_exact_with_tied_scores_across_batches_and_ranges(
    users, trees, setting, monkeypatch, per_range
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    monkeypatch.setattr(boosting, "USERS_PER_RANGE", per_range)
    curve = BoostedTrees(trees.ensemble, 3).curve(users)
    assert list(curve) == [1, 2, 3]
    for round_no, n_users, auc in curve.values():
        scored_df = (
            BoostedTrees(trees.ensemble, round_no).score(users).select("rst", "flag")
        )
        assert (n_users, auc) == (
            N_USERS,
            pairwise_auc(*zip(*scored_df.collect(), strict=True)),
        )


def test_score_range_skew_is_bounded(users, trees, monkeypatch):
    monkeypatch.setattr(boosting, "USERS_PER_RANGE", 50)
    ranges_df = trees.ensemble.wins_by_range(users, ROUNDS)
    assert ranges_df.selectExpr("max(positives + negatives)").first()[0] < N_USERS / 3


def test_curve_has_null_auc_for_single_class_and_no_points_for_empty_input(
    users, trees
):
    assert [point.auc for point in trees.curve(users.filter("flag = 0")).values()] == [
        None
    ] * ROUNDS
    assert trees.curve(users.filter("usrid < 0")) == {}
