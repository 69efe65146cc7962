"""Tests for the CLI and shared directory resolution."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from clickcast.cli import build_parser, main
from clickcast.period import Period
from clickcast.plans.activity import activity_tiers
from clickcast.plans.catalog import JOBS
from clickcast.runtime import get_shared_dir
from tests.support import assert_same_rows


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "tiers")
    options = ["--as-of", "2018-03-15", "--edges", "3", "5", "--save", output_path]
    main(["activity_tiers", tiny_dir, *options])
    period = Period(date(2018, 3, 1), date(2018, 3, 15))
    expected_df = activity_tiers(spark, tiny_dir, period=period, edges=(3, 5))
    assert_same_rows(spark.read.parquet(output_path), expected_df)


def test_writes_files_to_out_dir(spark, tiny_dir, tmp_path, capsys):
    main(["clean_label_files", tiny_dir, "--out-dir", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["clean", "quarantine"]
    assert "usrid" in capsys.readouterr().out


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="Table train_log is missing"):
        main(["longest_streak", str(tmp_path)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
