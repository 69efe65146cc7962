"""Jobs that clean delivered files and raw logs and report data quality issues."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import deliveries, integrity
from clickcast.operators.cleaning import clean_log
from clickcast.operators.joins import union_with_tag
from clickcast.period import MARCH_2018, Period
from clickcast.runtime import (
    parallel_map_names,
    parallel_map_tables,
    resolve_output_dir,
    run_concurrently,
)
from clickcast.sources.delimited import materialize_csv, write_csv, write_populations
from clickcast.sources.folders import staged
from clickcast.sources.tables import read_populations, read_table, read_tables

PARSERS = {
    "log_lines": deliveries.parse_click_lines,
    "agg_lines": deliveries.parse_profile_lines,
    "flg_lines": deliveries.parse_label_lines,
}


def _clean_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Parse a table of raw lines once and write the ``clean`` and ``quarantine`` CSV outputs."""
    output_dir = resolve_output_dir(spark, out_dir)
    with staged(
        PARSERS[table](read_table(spark, data_dir, table)), "reason"
    ) as parsed_df:
        clean_df, _ = run_concurrently(
            spark,
            lambda: materialize_csv(
                transform(deliveries.get_accepted_rows(parsed_df)),
                f"{output_dir}/clean",
            ),
            lambda: write_csv(
                deliveries.get_rejected_lines(parsed_df), f"{output_dir}/quarantine"
            ),
        )
    return clean_df


def clean_log_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse delivered click files into a clean log and quarantine invalid lines."""
    return _clean_files(spark, data_dir, out_dir, "log_lines", clean_log)


def clean_profile_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse delivered profile files into numeric profiles and quarantine invalid lines."""
    return _clean_files(spark, data_dir, out_dir, "agg_lines")


def clean_label_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse delivered label files into purchase flags and quarantine invalid lines."""
    return _clean_files(spark, data_dir, out_dir, "flg_lines")


def clean_both_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the train and test logs with module levels and calendar flags, keeping all rows."""
    clean_logs = parallel_map_tables(
        read_populations(spark, data_dir, "log"), clean_log
    )
    write_populations(clean_logs, resolve_output_dir(spark, out_dir))
    return union_with_tag(clean_logs)


def audit_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, duplicates and rejections by reason for each delivered file."""

    def audit_table(table: str) -> DataFrame:
        lines = read_table(spark, data_dir, table)
        return deliveries.audit_files(lines, PARSERS[table](lines))

    return union_with_tag(parallel_map_names(spark, audit_table, PARSERS), "table_name")


def check_input_integrity(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Count log, profile and label rows that fail integrity checks; raise on a schema mismatch."""
    train_log, test_log, train_agg, test_agg, train_flg = read_tables(
        spark, data_dir, "train_log", "test_log", "train_agg", "test_agg", "train_flg"
    )
    reports = {
        "train_log": integrity.check_log(train_log, train_agg, period),
        "test_log": integrity.check_log(test_log, test_agg, period),
        "train_agg": integrity.check_training_profiles(train_agg, train_flg),
        "test_agg": integrity.check_scoring_profiles(test_agg, train_agg),
        "train_flg": integrity.check_labels(train_flg, train_agg),
    }
    return union_with_tag(reports, "table_name")
