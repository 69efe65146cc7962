"""Test graph-based approximate nearest neighbour search against brute-force distances."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from clickcast.llm.neighbours import build_index, search
from clickcast.runtime import create_small_df

SCHEMA = "vec_id long, embedding array<float>"


def test_search_has_high_recall_and_exact_distances(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 20, (5, 12))
    vectors = (rng.normal(size=(1530, 12)) + centres[rng.integers(0, 5, 1530)]).astype(
        np.float32
    )
    vectors[1000:1500] = vectors[0]
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA).selectExpr(
        "*", "1 AS id"
    )
    index = build_index(df.where("vec_id < 1500"), degree=10)
    queries_df = df.where("vec_id % 50 = 0 OR vec_id >= 1500")
    results = (
        search(index, queries_df, beam=40)
        .toPandas()
        .sort_values("rank")
        .groupby("query_id")
    )
    assert (index.points.count(), len(results)) == (1000, 60)

    recalls = {}
    for query_id, rows in results:
        distances = np.linalg.norm(
            vectors[:1500].astype(float) - vectors[query_id], axis=1
        )
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query_id][
            :10
        ]
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows.distance) == pytest.approx(
            sorted(distances[rows.vec_id]), rel=1e-12
        )
        recalls[query_id] = len(set(nearest) & set(rows.vec_id)) / 10
    assert np.mean([recalls[n] for n in range(0, 1000, 50)]) >= 0.9
    assert np.mean([recalls[n] for n in range(1500, 1530)]) >= 0.9
    assert list(results.get_group(1000).vec_id) == [0, *range(1001, 1010)]


def test_search_widens_until_target_recall_is_reached(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    expected = {
        (n, vec_id)
        for n in range(0, 1000, 50)
        for vec_id in np.argsort(
            np.linalg.norm(vectors.astype(float) - vectors[n], axis=1)
        )[1:11]
    }

    def compute_recall(index) -> float:
        rows = search(index, df.where("vec_id % 50 = 0"), beam=30).collect()
        return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(
            expected
        )

    # A sparse graph and a narrow beam reproduce the recall loss of the defaults on a large table.
    index = build_index(df, degree=5)
    assert compute_recall(index) > 0.9
    assert (
        compute_recall(
            replace(index, links=index.links.selectExpr("id", "array(id) AS targets"))
        )
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (4, [1, 0]),
        (4, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    ]
    df = create_small_df(
        spark,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, start=10)],
        SCHEMA,
    )
    result_df = search(build_index(df), df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]
