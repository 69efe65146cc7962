"""Tests that stores tolerate restarts, duplicate loads and out-of-order delivery."""

from __future__ import annotations

from datetime import date

import pytest
from clickcast.operators.deliveries import (
    get_accepted_rows,
    parse_click_lines,
    get_rejected_lines,
)
from clickcast.period import MARCH_2018, Period
from clickcast.runtime import create_small_df
from clickcast.sources.tables import read_table
from clickcast.stores import commits
from clickcast.stores.activity import FeatureStore
from clickcast.stores.commits import Store, upsert_table
from clickcast.stores.deliveries import ClickStore
from clickcast.streaming.clicks import read_clean_log
from clickcast.streaming.replay import replay
from tests.support import assert_same_rows, rows_of


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def simulate_crash(*_):
    raise SimulatedCrash


def test_compacts_only_buckets_over_change_set_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MAX_CHANGE_SETS", 2)
    schema = "usrid long, version int"
    store = Store(
        spark, str(tmp_path), {"users": upsert_table(schema, ["usrid"], ["version"])}
    )
    for version in range(5):
        df = create_small_df(
            spark, [(n, version) for n in range(1 if version else 50)], schema
        )
        store.commit(f"change-{version}", lambda txn, df=df: txn.write(users=df))
    assert rows_of(store.read("users")) == [(0, 4), *[(n, 0) for n in range(1, 50)]]
    assert len(list(tmp_path.glob("*/users.whole/bucket=*"))) == 1
    updated_df = store.read("users", create_small_df(spark, [(0,)], "usrid long"))
    scanned_commit_dirs = {path.split("/")[-4] for path in updated_df.inputFiles()}
    assert scanned_commit_dirs == {"00000003-change-3", "00000004-change-4"}


def test_overlapping_partial_loads_ingest_each_line_once(spark, tiny_dir, tmp_path):
    lines_df = read_table(spark, tiny_dir, "log_lines")
    for predicate in "line_no <= 50", "line_no BETWEEN 40 AND 130", "true":
        ClickStore(spark, str(tmp_path)).load(lines_df.filter(predicate))
    store = ClickStore(spark, str(tmp_path))
    parsed_df = parse_click_lines(lines_df)
    assert_same_rows(
        store.read("clicks").select(get_accepted_rows(parsed_df).columns),
        get_accepted_rows(parsed_df),
    )
    assert_same_rows(store.read("rejected"), get_rejected_lines(parsed_df))


@pytest.mark.parametrize(
    ("files", "batch_rows", "sizes"), [(2, 99, [1, 1]), (4, 1, [2, 2])]
)
def test_replay_processes_batches_before_and_after_restart(
    spark, tmp_path, files, batch_rows, sizes
):
    runs = []

    def start_query(stream_df):
        runs.append([])
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: runs[-1].append(batch_df.count())
        )
        return writer.start(checkpointLocation=str(tmp_path / "progress"))

    source_df = create_small_df(spark, zip(range(2, 2 + files)), "file_id long")
    replay(source_df, str(tmp_path / "feed"), start_query, batch_rows, whole_files=True)
    assert runs == [[1] * size for size in sizes]


def test_feature_store_rejects_mismatched_period(spark, tmp_path):
    FeatureStore(spark, str(tmp_path), MARCH_2018)
    with pytest.raises(ValueError, match="began with other settings"):
        FeatureStore(spark, str(tmp_path), Period(date(2018, 4, 1), date(2018, 5, 1)))
