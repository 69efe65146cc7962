"""Shared fixtures for the Spark session, input directories and job runs."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tests.support import JobResult, get_explain_plan

# Disable partition coalescing and automatic broadcast joins so small inputs run like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a March 2018 DST change, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(setting):
    for name, value in CLUSTER_LIKE_CONF.items():
        setting(name, value)


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def started_jobs(request, spark, tmp_path_factory):
    """Run the jobs for a module's selected tests concurrently, since small jobs are mostly idle."""

    def run_job(job, data_dir, out_dir, like_a_cluster=False, **job_kwargs):
        session = spark.newSession()
        for name, value in CLUSTER_LIKE_CONF.items() if like_a_cluster else ():
            session.conf.set(name, value)
        if "out_dir" in inspect.signature(job).parameters:
            job_kwargs["out_dir"] = str(out_dir)
        result = job(session, data_dir, **job_kwargs)
        return JobResult(get_explain_plan(result), result.toArrow(), data_dir, out_dir)

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and (
            marker := test.get_closest_marker("runs")
        ):
            job, dataset_name = marker.args
            job_dirs = request.getfixturevalue(
                f"{dataset_name}_dir"
            ), tmp_path_factory.mktemp("out")
            futures[test] = pool.submit(run_job, job, *job_dirs, **marker.kwargs)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_jobs):
    """Return the result of the job specified by the test's ``runs`` marker."""
    return started_jobs.pop(request.node).result()
