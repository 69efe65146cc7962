"""Jobs that join profile and activity features to build the model input."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickcast.models.matrix import feature_array
from clickcast.operators.encoding import (
    Vocabulary,
    learn_modules,
    pack_columns,
    pack_indicators,
    pack_module_counts,
)
from clickcast.operators.features import (
    ACTIVITY_FEATURES,
    build_encoded_profiles,
    feature_columns,
    learn_vocabulary,
    assemble_model_input,
    user_activity,
)
from clickcast.operators.joins import left_join_by_user, join_labels, union_with_tag
from clickcast.operators.sampling import class_weight
from clickcast.period import MARCH_2018, Period
from clickcast.plans.profiles import N_WEAKEST, pruned_rank_features
from clickcast.plans.sampling import labelled_users
from clickcast.runtime import (
    parallel_map_names,
    parallel_map_tables,
    resolve_output_dir,
    create_small_df,
    run_concurrently,
)
from clickcast.schemas import NUMERIC, POPULATIONS
from clickcast.sources.delimited import (
    materialize_csv,
    materialize_populations,
    write_csv,
)
from clickcast.sources.tables import (
    read_populations,
    read_profiles_and_logs,
    read_tables,
)

logger = logging.getLogger(__name__)


def build_model_input(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
) -> DataFrame:
    """Write the model's training and scoring inputs with identical columns.

    The ``profiles`` and ``activity`` directories hold the two feature tables and ``input`` holds
    their join, each split by population. ``report`` has row and column counts for all six tables.
    """
    profiles, logs = read_profiles_and_logs(spark, data_dir)
    vocabulary = learn_vocabulary(profiles["train"], logs["train"], period)
    output_root = resolve_output_dir(spark, out_dir)
    report_rows = []

    def materialize_table(df: DataFrame, table: str, population: str) -> DataFrame:
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS n_rows"))
        materialized_df = materialize_csv(
            observed_df, f"{output_root}/{table}/{population}"
        )
        report_row = population, table, observation.get["n_rows"], len(df.columns)
        logger.info("The %s %s table has %d rows and %d columns", *report_row)
        report_rows.append(report_row)
        return materialized_df

    def build_population_input(population: str) -> DataFrame:
        feature_tables = run_concurrently(
            spark,
            lambda: materialize_table(
                build_encoded_profiles(profiles[population], vocabulary),
                "profiles",
                population,
            ),
            lambda: materialize_table(
                user_activity(logs[population], period, vocabulary),
                "activity",
                population,
            ),
        )
        return materialize_table(
            left_join_by_user(*feature_tables), "input", population
        )

    inputs = parallel_map_names(spark, build_population_input, POPULATIONS)
    schema = "population string, table_name string, n_rows bigint, n_columns int"
    write_csv(
        create_small_df(spark, sorted(report_rows), schema).coalesce(1),
        f"{output_root}/report",
    )
    packed_df = pack_module_counts(
        pack_indicators(union_with_tag(inputs), vocabulary), vocabulary
    )
    profile_columns = [
        *NUMERIC,
        *[f"{attribute}_hot" for attribute in vocabulary.categories],
    ]
    return packed_df.selectExpr(
        "population", "usrid", *profile_columns, *ACTIVITY_FEATURES, "l1_counts"
    )


def merge_all_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    n_dropped: int = N_WEAKEST,
    importance_file: str | None = None,
) -> DataFrame:
    """Write the alternative model input: selected rank and raw features plus all activity features."""
    logs = read_populations(spark, data_dir, "log")
    (profiles, selected_features), modules = run_concurrently(
        spark,
        lambda: pruned_rank_features(spark, data_dir, n_dropped, importance_file),
        lambda: learn_modules(logs["train"], period),
    )
    vocabulary = Vocabulary(modules=modules)
    activity = parallel_map_tables(
        logs, lambda log: user_activity(log, period, vocabulary)
    )
    inputs = {
        name: left_join_by_user(profiles[name], activity[name]) for name in POPULATIONS
    }
    materialized_df = union_with_tag(
        materialize_populations(inputs, resolve_output_dir(spark, out_dir))
    )
    packed_df = pack_columns(
        materialized_df, sorted(selected_features), "profile_values", "double"
    )
    return pack_module_counts(packed_df, vocabulary).selectExpr(
        "population", "usrid", "profile_values", *ACTIVITY_FEATURES, "l1_counts"
    )


def load_training_input(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame, Vocabulary]:
    """Return the training model input, labels, and the vocabulary fitted on all training users."""
    profiles, log, labels = read_tables(
        spark, data_dir, "train_agg", "train_log", "train_flg"
    )
    vocabulary = learn_vocabulary(profiles, log, period)
    return assemble_model_input(profiles, log, period, vocabulary), labels, vocabulary


def training_matrix(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Return each labelled user's class weight and feature array, with -999 for missing values."""
    (model_input, labels, vocabulary), weight = run_concurrently(
        spark,
        lambda: load_training_input(spark, data_dir, period),
        lambda: class_weight(labelled_users(spark, data_dir)),
    )
    features = feature_array(feature_columns(vocabulary)).alias("features")
    return join_labels(model_input, labels).select(
        "usrid", "flag", weight.alias("weight"), features
    )
