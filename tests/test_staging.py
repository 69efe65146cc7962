"""Tests that rows shared by several writers are staged once and reads prune unneeded files."""

from __future__ import annotations

import re

import pytest

from clickcast.sources import folders
from clickcast.stores.commits import Store, upsert_table
from tests.support import get_executed_plan, rows_of


@pytest.fixture
def lines(spark):
    return spark.range(40).selectExpr("IF(id % 10 = 0, 'short', NULL) AS reason", "id")


def test_staged_data_is_partitioned_and_deleted_on_exit(spark, lines):
    with folders.staged(lines, "reason") as staged_df:
        files = staged_df.inputFiles()
        assert rows_of(staged_df) == rows_of(lines)
        assert "PartitionFilters: [isnull(reason" in get_executed_plan(
            staged_df.filter("reason IS NULL")
        )
    assert files and not any(folders.exists(spark, file) for file in files)


def test_staging_context_deletes_only_its_own_files_on_error(spark, lines):
    with folders.staged(lines, "reason") as outer_df:
        with pytest.raises(ZeroDivisionError), folders.staged(
            lines, "reason"
        ) as inner_df:
            files = inner_df.inputFiles()
            raise ZeroDivisionError
        assert not any(folders.exists(spark, file) for file in files)
        assert rows_of(outer_df) == rows_of(lines)


def test_unchanged_buckets_are_scanned_once(spark, tmp_path):
    table = upsert_table("usrid bigint, version int", ["usrid"], ["version"])
    store = Store(spark, str(tmp_path), {"users": table})
    for version, n_users in enumerate([200, 1]):
        users_df = spark.range(n_users).selectExpr(
            "id AS usrid", f"{version} AS version"
        )
        store.commit(
            f"load-{version}", lambda txn, users_df=users_df: txn.write(users=users_df)
        )
    current_df = store.read("users")
    path_counts = re.findall(
        r"InMemoryFileIndex\((\d+) paths\)", get_executed_plan(current_df)
    )
    assert [int(n) for n in path_counts if n != "1"] == [store.n_buckets - 1]
    assert rows_of(current_df) == [(user, int(user == 0)) for user in range(200)]
