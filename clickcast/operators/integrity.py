"""Data quality checks that count the log, profile and label rows violating feature assumptions.

Each function returns one row of ``check_name``, ``n_rows`` and ``n_failed`` per check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.clock import in_period
from clickcast.functions.numeric import finite_or_null_sql
from clickcast.period import Period
from clickcast.schemas import ATTRIBUTES

# A valid module path has exactly three non-empty codes.
THREE_LEVEL_LABEL_PATTERN = r"\A[^-]+-[^-]+-[^-]+\z"


def _with_match_flag(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add ``matched``: true if the user exists in ``other`` (one row per user), otherwise null."""
    return df.join(other.selectExpr("usrid", "true AS matched"), "usrid", "left")


def _build_check_report(
    df: DataFrame, failure_exprs: Mapping[str, str], n_rows: str = "1"
) -> DataFrame:
    exprs = {"n_rows": n_rows, **failure_exprs}.items()
    totals = df.selectExpr(
        *[f"coalesce(sum(bigint({expr})), 0) AS {name}" for name, expr in exprs]
    )
    report = totals.unpivot("n_rows", list(failure_exprs), "check_name", "n_failed")
    return report.select("check_name", "n_rows", "n_failed")


def check_log(log: DataFrame, profiles: DataFrame, period: Period) -> DataFrame:
    """Check a click log in one scan, aggregating by user before joining to the profiles."""
    row_count = F.col("count")
    failure_exprs = {
        "no_user": F.when(F.isnull("usrid"), row_count),
        "no_time": F.when(F.isnull("occ_tim"), row_count),
        "outside_month": F.when(~in_period(F.col("occ_tim"), period), row_count),
        "bad_label": F.when(
            F.col("evt_lbl").rlike(THREE_LEVEL_LABEL_PATTERN), 0
        ).otherwise(row_count),
        "repeated": row_count - 1,
    }
    user_counts = (
        log.groupBy(*log.columns)
        .count()
        .groupBy("usrid")
        .agg(
            F.sum(row_count).alias("n_rows"),
            *[F.sum(n).alias(name) for name, n in failure_exprs.items()],
        )
    )
    count_exprs = {name: name for name in failure_exprs}
    count_exprs["no_profile"] = "IF(usrid IS NOT NULL AND matched IS NULL, n_rows, 0)"
    return _build_check_report(
        _with_match_flag(user_counts, profiles), count_exprs, n_rows="n_rows"
    )


def _any_attribute_missing_sql() -> str:
    return " OR ".join(f"{finite_or_null_sql(name)} IS NULL" for name in ATTRIBUTES)


def check_training_profiles(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Check that training profiles are complete and labelled."""
    failure_exprs = {
        "missing_value": _any_attribute_missing_sql(),
        "no_flag": "matched IS NULL",
    }
    return _build_check_report(_with_match_flag(profiles, labels), failure_exprs)


def check_scoring_profiles(
    profiles: DataFrame, training_profiles: DataFrame
) -> DataFrame:
    """Check that scoring profiles are complete and share no users with the training set."""
    failure_exprs = {
        "missing_value": _any_attribute_missing_sql(),
        "also_in_train": "matched",
    }
    return _build_check_report(
        _with_match_flag(profiles, training_profiles), failure_exprs
    )


def check_labels(labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Check that each label has a matching profile and is 0 or 1."""
    failure_exprs = {
        "no_profile": "matched IS NULL",
        "bad_flag": "(flag IN (0, 1)) IS NOT TRUE",
    }
    return _build_check_report(_with_match_flag(labels, profiles), failure_exprs)
