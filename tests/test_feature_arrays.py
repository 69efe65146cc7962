"""Tests that non-finite values map to the sentinel and all-finite rows skip the transform."""

from __future__ import annotations

from math import inf, nan

from clickcast.models.matrix import feature_array
from clickcast.runtime import create_small_df
from clickcast.schemas import MISSING
from tests.support import get_explain_plan


def test_transform_runs_only_on_rows_with_nan_or_infinity(spark):
    users_df = spark.range(3).selectExpr("id / 2 AS a", "id AS b")
    guard, _ = get_explain_plan(users_df.select(feature_array(["a", "b"]))).split(
        "transform(", 1
    )
    assert "< Infinity" in guard


def test_replaces_null_and_non_finite_values_with_sentinel(spark):
    values = [None, nan, inf, -inf, 1.7e308, -1.7e308, 0.0]
    expected = 4 * [MISSING] + values[4:]
    users_df = create_small_df(
        spark, [(a, b) for a in values for b in values], "a double, `b.c` double"
    )
    actual = users_df.select(feature_array(["a", "b.c"]), feature_array([])).collect()
    assert actual == [([a, b], []) for a in expected for b in expected]
