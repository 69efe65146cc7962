"""Tests that hourly rows roll up to days in one sorted pass, regardless of batch boundaries."""

from __future__ import annotations

import subprocess
import sys
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from clickcast.functions import click_times
from clickcast.operators import activity, features
from clickcast.period import MARCH_2018
from clickcast.plans.activity_sql import scalar_activity_sql
from clickcast.sources.tables import read_table
from tests import datasets
from tests.support import assert_matches_sql, assert_same_rows, get_explain_plan


@pytest.fixture(scope="module")
def clicks_dir(tmp_path_factory):
    """Write a log with 1 to 60 clicks per user, over spans from one second to the whole month."""
    rng = np.random.default_rng(0)
    start = datetime(2018, 3, 1)
    user_specs = [
        (n, span) for n in (1, 2, 3, 60) for span in (1, 4000, 300_000, 31 * 86400)
    ]
    clicks = [
        (user, "1-2-3", start + timedelta(seconds=int(second)), "0")
        for user, (n, span) in enumerate(user_specs, start=-3)
        for second in rng.integers(span, size=n)
    ]
    return datasets.write(tmp_path_factory.mktemp("clicks"), {"train_log": clicks})


@pytest.fixture
def log(spark, clicks_dir):
    return read_table(spark, clicks_dir, "train_log")


def test_time_features_plan_has_no_window_object_hash_aggregate_or_lambda(log):
    hourly_df = activity.hourly_clicks(log, MARCH_2018).checkpoint()
    plan = get_explain_plan(activity.time_features(hourly_df, MARCH_2018))
    assert not any(
        node in plan for node in ("Window", "ObjectHashAggregate", "lambdafunction")
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_features_are_exact_for_any_batch_size(log, clicks_dir, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    features_df = features.user_activity(log.repartition(3), MARCH_2018)
    assert_matches_sql(features_df, scalar_activity_sql("train_log"), clicks_dir)


def test_features_are_exact_when_users_span_multiple_chunks(
    log, clicks_dir, monkeypatch
):
    monkeypatch.setattr(click_times, "PIECE_SIZE", 4)
    features_df = features.user_activity(log.repartition(3), MARCH_2018)
    assert_matches_sql(features_df, scalar_activity_sql("train_log"), clicks_dir)


def test_day_features_match_for_hourly_and_daily_aggregates(log):
    from_daily_df = activity.day_features(
        activity.daily_counts(log, MARCH_2018), MARCH_2018
    )
    from_hourly_df = activity.time_features(
        activity.hourly_clicks(log, MARCH_2018), MARCH_2018
    )
    assert from_hourly_df.select(from_daily_df.columns).dtypes == from_daily_df.dtypes
    assert_same_rows(from_hourly_df.select(from_daily_df.columns), from_daily_df)


def test_daily_gaps_ignores_order_of_seconds_array(log):
    hourly_df = activity.hourly_clicks(log, MARCH_2018)
    reversed_df = hourly_df.withColumn("seconds", F.sort_array("seconds", asc=False))
    assert_same_rows(activity.daily_gaps(reversed_df), activity.daily_gaps(hourly_df))


def test_udf_unpickles_without_clickcast_installed():
    script = "import pickle, sys; sys.modules['clickcast'] = None; pickle.load(sys.stdin.buffer)"
    pickled_udf = cloudpickle.dumps(click_times.days_of_hours)
    subprocess.run([sys.executable, "-c", script], input=pickled_udf, check=True)
