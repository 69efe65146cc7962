"""Tests for multi-partition ranking, AUC and skewed joins against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.operators import joins
from clickcast.operators.metrics import evaluate
from clickcast.operators.ordering import mark_best
from clickcast.plans.evaluation import greedy_blend
from clickcast.runtime import create_small_df
from tests.support import pairwise_auc, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_skewed_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    df = spark.range(8000).selectExpr("id", "IF(id < 4000, -1, id div 2) AS key")
    joined_df = joins.join_skewed(
        df, df.groupBy("key").count(), ["key"], "count", F.col("id")
    )
    rows = joined_df.select("key", "count", F.spark_partition_id()).collect()
    assert Counter(count for _, count, _ in rows) == {4000: 4000, 2: 4000}
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1300


def test_auc_counts_tied_pairs_as_half(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    assert (
        evaluate(create_small_df(spark, pairs, "rst double, flag int")).first().auc
        == 6.5 / 9
    )


def test_grouped_auc_matches_pairwise_auc(spark):
    rng = random.Random(2)
    groups = {
        "fine": [(rng.random(), rng.randrange(2)) for _ in range(700)],
        "coarse": [(rng.randrange(3) / 2, rng.randrange(2)) for _ in range(300)],
        "constant": [(0.5, flag) for flag in (0, 1, 1)],
        "one class": [(0.1, 1), (0.2, 1)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    auc_df = evaluate(
        create_small_df(spark, rows, "name string, rst double, flag int"), ["name"]
    )
    expected = {name: pairwise_auc(*zip(*pairs)) for name, pairs in groups.items()}
    assert dict(auc_df.select("name", "auc").collect()) == expected


def test_mark_best_breaks_ties_by_lowest_parameter_value(spark):
    trials_df = create_small_df(
        spark, [(1, None), (2, 0.7), (3, 0.7), (4, 0.6)], "size int, auc double"
    )
    rows = rows_of(mark_best(trials_df, "auc", ["size"]))
    assert [is_best for *_, is_best in rows] == [False, True, False, False]


def test_greedy_blend_returns_no_steps_for_empty_input(spark, empty_dir):
    assert greedy_blend(spark, empty_dir).isEmpty()
