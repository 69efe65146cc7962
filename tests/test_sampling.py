"""Tests that samples, holdouts and folds have exact sizes and do not depend on row order."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.operators import sampling
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_users(spark, n_positives: int, n_negatives: int):
    users_df = spark.range(n_positives + n_negatives)
    return users_df.selectExpr(
        "id * id - 9 AS usrid", f"int(id < {n_positives}) AS flag"
    )


@pytest.mark.parametrize(
    ("n_users", "held_out"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, n_users, held_out):
    assert (
        sampling.with_holdout(make_users(spark, 0, n_users)).filter("held_out").count()
        == held_out
    )


def test_unseeded_holdout_selects_lowest_ids(spark):
    users_df = sampling.with_holdout(make_users(spark, 1, 10), seed=None)
    assert rows_of(users_df.filter("held_out").select("usrid")) == [(-9,), (-8,), (-5,)]


@pytest.mark.parametrize(
    ("others", "kept"), [(0, 0), (1, 1), (2, 1), (4, 2), (101, 61)]
)
def test_negative_sampling_keeps_all_positives_and_rounded_fraction_of_negatives(
    spark, others, kept
):
    sample_df = sampling.with_negative_sample(make_users(spark, 3, others)).filter(
        "kept"
    )
    assert Counter(row.flag for row in sample_df.collect()) == Counter({1: 3, 0: kept})


def test_holdout_depends_on_seed_not_row_order(spark):
    users_df = make_users(spark, 20, 180)
    shuffled_df = users_df.repartition(5).sortWithinPartitions(F.desc("usrid"))
    baseline = rows_of(sampling.with_holdout(users_df))
    assert rows_of(sampling.with_holdout(shuffled_df)) == baseline
    assert rows_of(sampling.with_holdout(users_df, seed=1)) != baseline


@pytest.mark.parametrize("folds", [[0, 1, 2], [0, 0, 1, 1, 2, 3, 4]])
def test_assigns_remainder_rows_to_first_folds(spark, folds):
    users_df = sampling.with_folds(make_users(spark, 0, len(folds)))
    assert [fold for *_, fold in rows_of(users_df)] == folds


def test_stratified_folds_split_each_class_evenly(spark):
    users_df = sampling.with_folds(make_users(spark, 12, 51), seed=0, stratified=True)
    sizes = Counter((row.flag, row.fold) for row in users_df.collect())
    assert [sizes[1, fold] for fold in range(5)] == [3, 3, 2, 2, 2]
    assert [sizes[0, fold] for fold in range(5)] == [11, 10, 10, 10, 10]


@pytest.mark.parametrize(
    ("buyers", "others", "weights"),
    [
        (2, 8, {0: 1, 1: 4}),
        (6, 4, {0: 1.5, 1: 1}),
        (3, 3, {0: 1, 1: 1}),
        (0, 3, {0: 1}),
    ],
)
def test_class_weight_upweights_minority_class(spark, buyers, others, weights):
    users_df = make_users(spark, buyers, others)
    assert (
        dict(users_df.select("flag", sampling.class_weight(users_df)).collect())
        == weights
    )
