"""Feature drift checks between the training and scoring populations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.cleaning import clean_profiles
from clickcast.operators.joins import union_with_tag
from clickcast.operators.modules import category_counts
from clickcast.operators.ordering import running_totals
from clickcast.operators.profiling import comparable_cells, moments
from clickcast.period import Period
from clickcast.runtime import checkpoint
from clickcast.schemas import CATEGORICAL, POPULATIONS

# Significance level of the drift test: the accepted false positive rate per feature.
DRIFT_LEVEL = 0.001


def get_user_categories(
    profiles: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Return one row per user and categorical value: a profile ``code`` or a module ``s1``."""
    codes = clean_profiles(profiles).unpivot(
        [], list(CATEGORICAL), "column_name", "code"
    )
    modules = category_counts(log, period).selectExpr("'s1' AS column_name", "s1")
    return codes.dropna().unionByName(modules.dropna(), allowMissingColumns=True)


def compare_vocabularies(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count train and test users per :func:`get_user_categories` value, ranked in ``place``."""
    value_counts = (
        union_with_tag({"train": train, "test": test})
        .groupBy("column_name", "code", "s1")
        .agg(
            F.expr("count_if(population = 'train') AS n_train"),
            F.expr("count_if(population = 'test') AS n_test"),
            F.lit(1).alias("n_rows"),
        )
    )
    return running_totals(value_counts, ["column_name"], ["code", "s1"]).selectExpr(
        "column_name",
        "int(n_so_far) AS place",
        "code",
        "s1",
        "n_train",
        "n_test",
        "CASE 0 WHEN n_test THEN 'train' WHEN n_train THEN 'test' ELSE 'both' END AS found_in",
    )


def compare_moments(
    populations: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare each feature's count, missing count, mean and standard deviation by population."""
    result, *other_summaries = (
        moments(users, columns).selectExpr(
            "column_name AS feature_name",
            f"n_values AS {name}_n",
            f"n_missing AS {name}_missing",
            f"mean_value AS {name}_mean",
            f"std_value AS {name}_std",
        )
        for name, users in populations.items()
    )
    for summary in other_summaries:
        result = result.join(summary, "feature_name")
    return result


def compare_distributions(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    alpha: float = DRIFT_LEVEL,
) -> DataFrame:
    """Test each feature for drift using the exact two-sample Kolmogorov-Smirnov statistic.

    ``ks_distance`` is the maximum difference between the two empirical CDFs, or null if either
    population is empty. ``has_drifted`` is true if the distance is significant at level ``alpha``.
    """
    users = checkpoint(
        union_with_tag({"train": train, "test": test}).selectExpr(
            "population", *columns
        )
    )
    sizes = dict(users.groupBy("population").count().collect())
    train_weight, test_weight = (
        f"try_divide(1, {sizes.get(name, 0)})" for name in POPULATIONS
    )
    frequency_diff_sql = (
        f"count_if(population = 'train') * {train_weight}"
        f" - count_if(population = 'test') * {test_weight}"
    )
    frequency_diffs = (
        comparable_cells(users, columns, "population")
        .groupBy(F.expr("column_name AS feature_name"), "column_value")
        .agg(F.expr(f"{frequency_diff_sql} AS n_rows"))
    )
    critical_value = f"sqrt(-ln({alpha}D / 2) * ({train_weight} + {test_weight}) / 2)"
    return (
        running_totals(frequency_diffs, ["feature_name"], ["column_value"])
        .groupBy("feature_name")
        .agg(F.expr("max(abs(n_so_far)) AS ks_distance"))
        .withColumn("has_drifted", F.expr(f"ks_distance > {critical_value}"))
    )
