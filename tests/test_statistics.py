"""Tests for statistics built from partial aggregates, against NumPy or hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest

from clickcast.functions.numeric import round_half_up
from clickcast.operators.metrics import lift_table
from clickcast.operators.populations import compare_distributions
from clickcast.runtime import create_small_df
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_rounds_half_away_from_zero_and_preserves_large_values(spark):
    expected = {-1e300: -1e300, -0.125: -0.13, 0.1 + 0.2: 0.3, 0.125: 0.13, None: None}
    values_df = create_small_df(spark, zip(expected), "value double")
    assert (
        dict(values_df.select("value", round_half_up("value", 2)).collect()) == expected
    )


def test_lift_table_assigns_tied_scores_to_same_band(spark):
    pairs = [
        (0.9, 1),
        (0.5, 1),
        (0.5, 0),
        (0.5, 0),
        (0.5, 0),
        (0.2, 0),
        (0.1, 0),
        (0.0, 0),
    ]
    lift_df = lift_table(
        create_small_df(spark, pairs, "rst double, flag int"), [], n_bands=4
    )
    actual = rows_of(lift_df.select("band", "n_users", "lift", "buyers_reached"))
    assert actual == [(1, 5, 1.6, 1), (3, 1, 0, 1), (4, 2, 0, 1)]


def test_detects_drift_from_shifted_values_and_increased_null_rate(spark):
    train_df = spark.range(2000).selectExpr(*[f"id % 100 AS {name}" for name in "abc"])
    test_df = spark.range(500).selectExpr(
        "id % 100 AS a", "id % 100 + 20 AS b", "IF(id < 200, NULL, id % 100) AS c"
    )
    names, distances, drift_flags = zip(
        *rows_of(compare_distributions(train_df, test_df, train_df.columns))
    )
    assert distances == pytest.approx((0, 0.2, 0.4))
    assert dict(zip(names, drift_flags)) == {"a": False, "b": True, "c": True}
