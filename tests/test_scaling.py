"""Tests for query plan properties that only matter at scale."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F
from clickcast.operators import activity, features
from clickcast.operators.deliveries import parse_profile_lines
from clickcast.period import MARCH_2018
from clickcast.plans import evaluation
from clickcast.plans.activity_sql import SESSION_FEATURES
from clickcast.plans.inputs import training_matrix
from clickcast.sources.tables import read_table
from tests import datasets
from tests.support import get_executed_plan, get_explain_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def log(spark, tiny_dir):
    return read_table(spark, tiny_dir, "train_log")


@pytest.fixture(scope="module")
def robot_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("robot"), {"train_log": datasets.make_skewed_log()}
    )


def test_scan_pushes_down_period_filter_and_prunes_columns(log):
    plan = get_explain_plan(activity.hourly_clicks(log, MARCH_2018), "formatted")
    assert "GreaterThanOrEqual(occ_tim,2018-03-01" in plan
    assert "LessThan(occ_tim,2018-04-01" in plan
    assert "ReadSchema: struct<usrid:bigint,occ_tim:timestamp_ntz>" in plan


@pytest.mark.parametrize("build", [features.user_activity, features.optional_activity])
def test_event_times_and_labels_are_each_scanned_once(log, build):
    assert get_executed_plan(build(log, MARCH_2018)).count("FileScan") == 2


def test_skewed_user_is_spread_across_partitions_and_aggregated_by_hour(
    spark, robot_dir
):
    hourly_df = activity.hourly_clicks(
        read_table(spark, robot_dir, "train_log"), MARCH_2018
    )
    clicks_by_partition = Counter()
    for partition_id, n_events in hourly_df.select(
        F.spark_partition_id(), "n_events"
    ).collect():
        clicks_by_partition[partition_id] += n_events
    assert max(clicks_by_partition.values()) < 1.25 * clicks_by_partition.total() / 8
    assert hourly_df.filter("usrid = 0").count() <= 31 * 24


@pytest.mark.parametrize("job", [evaluation.auc_by_fold, evaluation.blend_by_rank])
def test_lost_shuffle_output_is_recomputed_deterministically(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_codegen_for_wide_rows_stays_under_jit_limit(spark, tiny_dir, setting):
    setting("spark.sql.adaptive.enabled", False)
    lines_df = read_table(spark, tiny_dir, "agg_lines")
    for df in training_matrix(spark, tiny_dir), parse_profile_lines(lines_df):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < HUGE_METHOD_BYTES
