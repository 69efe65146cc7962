"""Spark configuration fixtures for the text operator tests."""

import pytest

from clickcast.llm import lookups
from clickcast.operators import joins


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since extra tasks only slow the operators' many small jobs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def as_on_a_large_corpus(monkeypatch, setting):
    """Disable broadcast joins and treat any key with three or more rows as a hot key."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_PART", 2)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
