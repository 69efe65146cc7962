"""Tests that feature vectors are never broadcast, regardless of Spark's size estimate."""

from __future__ import annotations

import pytest

from clickcast.models import matrix
from clickcast.operators.joins import MAX_BROADCAST_ROWS
from tests.support import get_executed_plan


@pytest.mark.parametrize("n_labels", [50_000, MAX_BROADCAST_ROWS + 1])
def test_label_join_does_not_broadcast_vectors(spark, monkeypatch, n_labels):
    monkeypatch.setattr(matrix, "checkpoint", lambda df: df)
    users_df = spark.range(200).selectExpr(
        "id AS usrid", *[f"id * {n} AS c{n}" for n in range(20)]
    )
    labels_df = spark.range(n_labels).selectExpr("id AS usrid", "int(id % 4) AS flag")
    vectors_df = matrix.build_training_vectors(
        users_df, labels_df, users_df.columns[1:]
    )
    assert "BuildLeft" not in get_executed_plan(vectors_df)
    assert sorted(row.usrid for row in vectors_df.collect()) == [
        n for n in range(200) if n % 4 < 2
    ]
