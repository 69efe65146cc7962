"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from clickcast.operators.metrics import estimate_auc, evaluate
from clickcast.operators.sketches import frequent_values, sketch_distinct
from clickcast.plans.evaluation_sql import EVALUATE_SCORES
from tests.support import rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimates_distinct_count_of_high_cardinality_column(spark):
    (row,) = sketch_distinct(spark.range(600_000, numPartitions=6)).collect()
    assert row.n_distinct == pytest.approx(600_000, rel=0.03)


def test_frequent_values_are_found_among_nulls_and_many_rare_values(spark):
    value_expr = "CASE WHEN id % 10 > 0 THEN NULL WHEN id % 1000 = 0 THEN -1 ELSE id END AS value"
    df = spark.range(200_000, numPartitions=7).selectExpr(value_expr)
    assert rows_of(frequent_values(df)) == [("value", "-1", 20_000, 200)]


@pytest.mark.parametrize("shape", ["pow({}, 60)", "round({})", "1 - {} * 1e-12"])
def test_auc_estimate_is_within_tolerance_for_clustered_or_tied_scores(spark, shape):
    users_df = spark.range(150_000, numPartitions=5).selectExpr(
        "id", "int(id % 11 = 0) AS flag"
    )
    score_expr = shape.format("(pmod(hash(id), 9973) / 9973 + flag / 4)")
    scored_df = users_df.selectExpr("1 AS model", "flag", f"{score_expr} AS rst")
    exact_auc = evaluate(scored_df, ["model"]).first().auc
    assert estimate_auc(scored_df, ["model"]).first().auc == pytest.approx(
        exact_auc, abs=0.0012
    )
