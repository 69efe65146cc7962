"""Tests that exact AUC is computed over score ranges without an extra shuffle."""

from __future__ import annotations

from collections import Counter

import pytest

from clickcast.operators.metrics import evaluate
from clickcast.operators.ordering import assign_quantile_ranges
from clickcast.plans import evaluation
from tests.support import get_executed_plan, pairwise_auc

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    "score", ["id / 6400", "0.5 + id * 1e-15", "IF(id % 2 = 0, 0D, -ln(id))"]
)
def test_ranges_stay_ordered_and_balanced_with_clustered_or_tied_scores(spark, score):
    counts_df = spark.range(6400).selectExpr(f"{score} AS rst").groupBy("rst").count()
    range_ids = [
        row.range_no
        for row in sorted(assign_quantile_ranges(counts_df, "rst", "count").collect())
    ]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) <= 2 * len(range_ids) / 32


@pytest.mark.parametrize("partitions", [1, 50])
def test_auc_is_independent_of_range_count(spark, setting, partitions):
    setting("spark.sql.shuffle.partitions", partitions)
    scored_df = spark.range(900).selectExpr(
        "id * id % 97 / 97 AS rst", "int(id % 7 < 2) AS flag"
    )
    scores, labels = zip(*scored_df.collect(), strict=True)
    assert evaluate(scored_df).first().auc == pytest.approx(
        pairwise_auc(scores, labels)
    )


@pytest.mark.parametrize(
    "job", [evaluation.evaluate_scores, evaluation.blend_weight_search]
)
def test_scores_and_labels_are_each_scanned_once(spark, tiny_dir, job):
    plan = get_executed_plan(job(spark, tiny_dir))
    shuffles = [node for node in plan.splitlines() if node.startswith("Exchange")]
    assert plan.count("FileScan") == 2
    assert sum("rst#" in node or "range_no#" in node for node in shuffles) == 2


def test_map_in_arrow_scores_are_computed_once(spark):
    input_df = spark.range(100).selectExpr("id / 100 AS rst", "int(id % 2) AS flag")
    scored_df = input_df.mapInArrow(lambda batches: batches, input_df.schema)
    assert get_executed_plan(evaluate(scored_df).select("auc")).count("MapInArrow") == 1
