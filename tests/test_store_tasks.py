"""Tests that store merges scale by adding tasks while keeping rows per task bounded."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcast.stores import commits
from clickcast.stores.activity import SUMMARIES
from tests.support import get_explain_plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_rows_per_merge_task_are_bounded(spark, tmp_path, monkeypatch, join):
    monkeypatch.setattr(commits, "MAX_MERGED_ROWS", 400, raising=False)
    store = commits.Store(spark, str(tmp_path), SUMMARIES)
    modules_df = spark.range(4000).selectExpr(
        "id usrid", "1 module_level", "'a' code", "1 n_clicks"
    )
    for name in "first", "second":
        store.commit(name, lambda txn: txn.write(modules=modules_df))
    keys_df = spark.range(4000).filter("id != 7").toDF("usrid").hint(join)
    merged_rows = (
        store.read("modules", keys_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        get_explain_plan(store.read("modules", keys_df)).count(
            "Exchange hashpartitioning"
        )
        <= 2
    )
    totals = sorted((row.usrid, row.n_clicks) for row in merged_rows)
    assert totals == [(user, 2) for user in range(4000) if user != 7]
    assert 2 * max(Counter(row.task for row in merged_rows).values()) < 1.25 * 400
