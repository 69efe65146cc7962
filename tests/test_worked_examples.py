"""Tests for features of three synthetic users against hand-computed values."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickcast.operators import activity, modules
from clickcast.operators.cleaning import clean_log
from clickcast.operators.encoding import Vocabulary, bucket_indicators, learn_modules
from clickcast.operators.features import (
    activity_encodings,
    optional_activity,
    user_activity,
)
from clickcast.period import MARCH_2018, Period
from clickcast.runtime import create_small_df
from clickcast.schemas import LOG
from tests.support import assert_same_rows, rows_of

CLICKS = [
    (1, "38-115-117", datetime(2018, 3, 3, 8), "0"),
    (1, "38-115-117", datetime(2018, 3, 3, 8), "0"),
    (1, "38-116-120", datetime(2018, 3, 4, 12, 30), "0"),
    (1, "520-115-300", datetime(2018, 3, 7, 23, 59, 59), "2"),
    (1, "10-8-8", datetime(2018, 3, 31, 3), "0"),
    (2, "520-900-901", datetime(2018, 3, 14, 16), "0"),
    (3, "10-8-8", datetime(2018, 3, 29, 7, 59, 59), "0"),
    (3, "38-115-117", datetime(2018, 3, 30, 20), "2"),
]


@pytest.fixture
def log(spark):
    return create_small_df(spark, CLICKS, LOG.toDDL())


def assert_user_features(features_df, **expected):
    actual = features_df.orderBy("usrid").toArrow().to_pydict()
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_calendar_flags(log):
    flags_df = clean_log(log).select("day", "is_weekend", "is_wednesday").distinct()
    days, weekends, wednesdays = zip(*rows_of(flags_df))
    assert days == (3, 4, 7, 14, 29, 30, 31)
    assert weekends == (1, 1, 0, 0, 0, 0, 1)
    assert wednesdays == (0, 0, 1, 1, 0, 0, 0)


def test_activity_features(log):
    assert_user_features(
        user_activity(
            log, MARCH_2018, Vocabulary(modules=learn_modules(log, MARCH_2018))
        ),
        n_events=[5, 1, 2],
        l1_10=[1, 0, 1],
        l1_38=[3, 0, 1],
        l1_520=[1, 1, 0],
        n_distinct_l1=[3, 1, 2],
        n_distinct_l2=[3, 1, 2],
        active_day_mean=[11.25, 14, 29.5],
        active_day_std=[13.275918, None, 0.707107],
        recency_days=[1, 18, 2],
        daily_events_min=[1, 1, 1],
        daily_events_mean=[1.25, 1, 1],
        daily_events_max=[2, 1, 1],
        daily_events_median=[1, 1, 1],
        daily_events_std=[0.5, 0, 0],
        weekend_share=[0.8, 0, 0],
        wednesday_share=[0.2, 1, 0],
        last_days_share=[0.2, 0, 0.5],
        active_interval_days=[9, 14, 1],
        gap_days_mean=[9.333333, None, 1],
        gap_days_std=[12.741010, None, None],
        gap_days_min=[1, None, 1],
        gap_days_max=[24, None, 1],
        gap_seconds_mean=[600300, None, 129601],
        gap_seconds_std=[940115.977739, None, None],
        gap_seconds_min=[0, None, 129601],
        gap_seconds_max=[1998001, None, 129601],
    )


def test_optional_day_features(log):
    assert_user_features(
        activity.day_features(activity.daily_counts(log, MARCH_2018), MARCH_2018),
        overdue_days=[-8, 4, 1],
        tier=[3, 1, 2],
        longest_streak=[2, 1, 2],
        streak_share=[0.5, 1, 1],
    )


def test_hour_features(log):
    assert_user_features(
        activity.hour_features(activity.hourly_clicks(log, MARCH_2018)),
        click_hours_01=[0.4, 0, 0],
        click_hours_02=[0.2, 0, 0],
        click_hours_03=[0, 1, 0],
        click_hours_04=[0.2, 0, 0.5],
        click_hours_05=[0, 0, 0.5],
        click_hours_06=[0.2, 0, 0],
        hourly_events_std=[0.5, 0, 0],
    )


def test_top_k_modules(log):
    top_modules_df = modules.top_k_categories(
        modules.category_counts(log, MARCH_2018), k=3
    )
    assert rows_of(top_modules_df.select("usrid", "top1", "top2", "top3")) == [
        (1, "38", "10", "520"),
        (2, "520", None, None),
        (3, "10", "38", None),
    ]


def test_activity_encodings(log):
    vocabulary = Vocabulary(modules=["10", "38"])
    optional_df = optional_activity(log, MARCH_2018).drop("n_events")
    features_df = user_activity(log, MARCH_2018, vocabulary).join(optional_df, "usrid")
    standard, shares, buckets, extended = activity_encodings(
        features_df, vocabulary
    ).values()
    assert_user_features(standard[0], l1_38=[3, 0, 1])
    assert_user_features(shares[0], l1_38=[0.6, 0, 0.5])
    assert_user_features(buckets[0], week_1=[1, 0, 1], week_3=[0, 1, 0])
    assert set(standard[1]) ^ set(buckets[1]) == {
        "recency_days",
        *[f"week_{n}" for n in "1234"],
    }
    assert_user_features(extended[0], top1=[2, 0, 1], top2=[1, None, 2])


def test_bucket_lower_bound_is_inclusive(spark):
    days_df = create_small_df(spark, zip([None, 6, 7, 20, 21]), "days int")
    assert rows_of(
        bucket_indicators(days_df, "days", activity.RECENCY_EDGES, "week")
    ) == [
        (None, 0, 0, 0, 0),
        (6, 1, 0, 0, 0),
        (7, 0, 1, 0, 0),
        (20, 0, 0, 1, 0),
        (21, 0, 0, 0, 1),
    ]


def test_features_are_invariant_to_whole_week_shift_across_year_boundary(log):
    shift = timedelta(weeks=42)
    shifted_df = log.withColumn("occ_tim", F.col("occ_tim") + shift)
    period = Period(MARCH_2018.start + shift, MARCH_2018.as_of + shift)
    assert_same_rows(user_activity(shifted_df, period), user_activity(log, MARCH_2018))


@pytest.mark.parametrize("gaps", [[864_000, 864_000, 864_001], [600_000] * 4])
def test_stddev_is_numerically_stable_for_large_near_equal_gaps(spark, gaps):
    times = [
        datetime(2018, 3, 1) + timedelta(seconds=sum(gaps[:n]))
        for n in range(len(gaps) + 1)
    ]
    log_df = create_small_df(
        spark, [(1, None, time, None) for time in times], LOG.toDDL()
    )
    stddev = user_activity(log_df, MARCH_2018).first().gap_seconds_std
    assert stddev == pytest.approx(statistics.stdev(gaps), abs=1e-12)


def test_period_rejects_empty_date_range():
    with pytest.raises(ValueError, match="must follow"):
        Period(date(2018, 3, 1), date(2018, 3, 1))
