"""Jobs that compute exact and approximate summary statistics for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import populations, profiling, sketches
from clickcast.operators.activity import hourly_clicks
from clickcast.operators.cleaning import clean_profiles
from clickcast.operators.features import SCALAR_FEATURES, assemble_model_input
from clickcast.operators.joins import union_with_tag
from clickcast.operators.sessions import SLEEPLESS_HOURS, sleepless_users
from clickcast.period import MARCH_2018, Period
from clickcast.runtime import parallel_map_tables
from clickcast.schemas import ATTRIBUTES, POPULATIONS
from clickcast.sources.tables import (
    read_populations,
    read_profiles_and_logs,
    read_table,
)


def _read_clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_profiles(read_table(spark, data_dir, "train_agg"))


def describe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, stddev, min, max and exact quartiles for each profile attribute."""
    return profiling.describe_numbers(_read_clean_profiles(spark, data_dir), ATTRIBUTES)


def describe_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the most frequent value for each column of both raw logs."""
    logs = read_populations(spark, data_dir, "log")
    return union_with_tag(
        {name: profiling.describe_text(log) for name, log in logs.items()}
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per value of each profile attribute, to identify categorical attributes."""
    counts = profiling.count_values(_read_clean_profiles(spark, data_dir), ATTRIBUTES)
    return counts.withColumnRenamed("n_rows", "n_users")


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each profile attribute in a single pass."""
    return sketches.sketch_quartiles(_read_clean_profiles(spark, data_dir), ATTRIBUTES)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each profile and log column, to identify categorical columns."""
    tables = {
        "train_agg": _read_clean_profiles(spark, data_dir),
        "train_log": read_table(spark, data_dir, "train_log"),
    }
    return union_with_tag(
        {name: sketches.sketch_distinct(df) for name, df in tables.items()},
        "table_name",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent users, module paths and touch codes in the training log."""
    log = read_table(spark, data_dir, "train_log")
    return sketches.frequent_values(
        log.select("usrid", "evt_lbl", "tch_typ"), min_share
    )


def vocabulary_mismatch(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Report which category values and level-1 modules occur in only one population."""
    profiles, logs = read_profiles_and_logs(spark, data_dir)
    return populations.compare_vocabularies(
        *[
            populations.get_user_categories(profiles[name], logs[name], period)
            for name in POPULATIONS
        ]
    )


def compare_populations(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compare summary statistics of numeric model features between training and scoring users."""
    profiles, logs = read_profiles_and_logs(spark, data_dir)
    inputs = {
        name: assemble_model_input(profiles[name], logs[name], period)
        for name in POPULATIONS
    }
    return populations.compare_moments(inputs, SCALAR_FEATURES)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    level: float = populations.DRIFT_LEVEL,
) -> DataFrame:
    """Flag the model features whose distribution differs between training and scoring users."""
    profiles, logs = read_profiles_and_logs(spark, data_dir)
    train, test = (
        assemble_model_input(profiles[name], logs[name], period) for name in POPULATIONS
    )
    return populations.compare_distributions(train, test, SCALAR_FEATURES, level)


def robot_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    min_hours: int = SLEEPLESS_HOURS,
) -> DataFrame:
    """List likely bots (active in ``min_hours`` or more hours of a day), which skew volume features."""
    logs = read_populations(spark, data_dir, "log")
    return union_with_tag(
        parallel_map_tables(
            logs, lambda log: sleepless_users(hourly_clicks(log, period), min_hours)
        )
    )
