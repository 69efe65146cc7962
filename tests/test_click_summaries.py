"""Tests that click log aggregation avoids per-group sets and wide shuffle rows."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from clickcast.operators import activity, features
from clickcast.operators.encoding import Vocabulary
from clickcast.period import MARCH_2018
from clickcast.runtime import create_small_df
from clickcast.schemas import LOG
from tests.support import get_explain_plan, rows_of


@pytest.fixture
def log(spark):
    times = [
        (1, 59, 59, 999_999),
        (2, 0, 0),
        (2, 0, 0, 500_000),
        (2, 0, 7),
        (2, 59, 59),
    ]
    clicks = [
        (user, "1-2", datetime(2018, 3, 11, *time), "0")
        for user in (5, None)
        for time in times
    ]
    return create_small_df(spark, 4 * clicks, LOG.toDDL()).repartition(3)


def test_hourly_clicks_merges_partitions_without_object_hash_aggregate(log):
    hourly_df = activity.hourly_clicks(log, MARCH_2018)
    day = date(2018, 3, 11)
    assert "ObjectHashAggregate" not in get_explain_plan(hourly_df)
    assert rows_of(hourly_df) == [(5, day, 1, 4, [3599]), (5, day, 2, 16, [0, 7, 3599])]


def test_shuffle_row_width_does_not_grow_with_vocabulary(log, as_on_a_cluster):
    vocabulary = Vocabulary(modules=[str(code) for code in range(80)])
    plan = get_explain_plan(
        features.user_activity(log, MARCH_2018, vocabulary), "formatted"
    )
    assert max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))) < 80
