"""Experiment jobs that vary the training sample, feature set and hyperparameters.

Unless noted otherwise, the 20% of labelled users with the lowest IDs form the validation set, and
models are trained on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.numeric import double_literal
from clickcast.models.boosting import BoostingParams, fit
from clickcast.models.matrix import (
    max_concurrent_fits,
    build_training_set,
    build_training_vectors,
    with_features,
)
from clickcast.models.saved import importance, write_importance
from clickcast.models.validation import (
    ValidationResult,
    compute_aucs,
    fit_and_validate,
    score_held_out,
)
from clickcast.operators import features
from clickcast.operators.crosses import select_crosses
from clickcast.operators.encoding import Vocabulary, learn_categories
from clickcast.operators.joins import left_join_by_user, union_with_tag
from clickcast.operators.metrics import evaluate
from clickcast.operators.sampling import with_holdout, with_negative_sample
from clickcast.operators.selection import strongest, without_weakest
from clickcast.period import MARCH_2018, Period
from clickcast.plans import crosses
from clickcast.plans.profiles import N_WEAKEST
from clickcast.plans.training import ROUNDS, UNWEIGHTED, build_labelled_vectors
from clickcast.runtime import (
    checkpoint,
    parallel_map,
    resolve_output_dir,
    create_small_df,
)
from clickcast.schemas import NUMERIC
from clickcast.sources.delimited import write_scores
from clickcast.sources.tables import read_table, read_tables

# Depth-4 trees with row subsampling per tree and feature subsampling per split.
SUBSAMPLED = BoostingParams(
    max_leaves=16, balanced=True, row_share=0.8, feature_share=0.8
)
# Smaller trees, a higher learning rate and more randomness decorrelate the blended models' errors.
SECONDARY_BLEND_PARAMS = BoostingParams(
    learning_rate=0.1, max_leaves=8, row_share=0.8, feature_share=0.5, seed=1
)


def _train_holdout_split(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame, Vocabulary]:
    users, vocabulary = build_labelled_vectors(spark, data_dir, period)
    users = with_holdout(users, seed=None)
    return users.filter("NOT held_out"), users.filter("held_out"), vocabulary


def _validate_columns(
    users: DataFrame, columns: list[str], rounds: int
) -> ValidationResult:
    """Fit and validate a model on ``columns``.

    The feature vectors are checkpointed because fitting reads them three times.
    """
    vectors = with_features(users, columns).select(
        "usrid", "flag", "held_out", "features"
    )
    return fit_and_validate(checkpoint(vectors), UNWEIGHTED, rounds)


def train_on_downsampled(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Compare validation AUC with and without dropping 40% of the negative training examples."""
    train_df, validation_df, _ = _train_holdout_split(spark, data_dir, period)
    sampled_df = with_negative_sample(train_df).filter("kept")
    training_sets = {"rst_full": train_df, "rst_sampled": sampled_df}
    scored_df = score_held_out(training_sets, validation_df, UNWEIGHTED, rounds)
    auc_full, auc_sampled = compute_aucs(scored_df, list(training_sets))
    return scored_df.select(
        "usrid",
        "flag",
        F.lit(sampled_df.count()).cast("long").alias("n_sample"),
        "rst_full",
        "rst_sampled",
        double_literal(auc_full).alias("auc_full"),
        double_literal(auc_sampled).alias("auc_sampled"),
    )


def train_active_only(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Compare a model trained only on users with clicks against one trained on all users."""
    train_df, validation_df, _ = _train_holdout_split(spark, data_dir, period)
    active_df = train_df.filter("has_clicks")
    training_sets = {"rst_all": train_df, "rst_active": active_df}
    scored_df = score_held_out(training_sets, validation_df, UNWEIGHTED, rounds)
    scores = scored_df.unpivot(
        ["has_clicks", "flag"], list(training_sets), "model", "rst"
    )
    segment_aucs = (
        evaluate(scores, ["has_clicks", "model"])
        .groupBy("has_clicks")
        .agg(
            F.expr("max(IF(model = 'rst_all', auc, NULL)) AS auc_all"),
            F.expr("max(IF(model = 'rst_active', auc, NULL)) AS auc_active"),
        )
    )
    n_active = F.lit(active_df.count()).cast("long").alias("n_active")
    return scored_df.join(F.broadcast(segment_aucs), "has_clicks").select(
        "usrid",
        "flag",
        "has_clicks",
        n_active,
        "rst_all",
        "rst_active",
        "auc_all",
        "auc_active",
    )


def train_subsampled_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Validate the regularised model: shallow trees with row and feature subsampling."""
    users, _ = build_labelled_vectors(spark, data_dir, period)
    result = fit_and_validate(with_holdout(users, seed=None), SUBSAMPLED, rounds)
    summary_columns = F.lit(rounds).alias("n_trees"), double_literal(result.auc).alias(
        "auc"
    )
    return result.scores.select("usrid", "flag", "rst", *summary_columns)


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Validate the same model on profile, activity, combined and ranked features."""
    profiles, log, labels = read_tables(
        spark, data_dir, "train_agg", "train_log", "train_flg"
    )
    vocabulary = features.learn_vocabulary(profiles, log, period)
    ranked_profiles = features.build_ranked_profiles(profiles, vocabulary)
    features_df = left_join_by_user(
        ranked_profiles, features.user_activity(log, period, vocabulary)
    )
    users = with_holdout(build_training_set(features_df, labels), seed=None)
    feature_sets = {
        "profile": features.profile_columns(vocabulary),
        "activity": features.activity_columns(vocabulary),
        "both": features.feature_columns(vocabulary),
        "ranked": features.rank_columns(vocabulary)
        + features.activity_columns(vocabulary),
    }

    def validate(name: str) -> DataFrame:
        result = _validate_columns(users, feature_sets[name], rounds)
        return result.scores.select(
            "usrid", "flag", "rst", double_literal(result.auc).alias("auc")
        )

    scores = parallel_map(spark, validate, feature_sets, max_concurrent_fits(users))
    return union_with_tag(dict(zip(feature_sets, scores, strict=True)), "feature_set")


def compare_activity_encodings(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Compare validation AUC using module shares, recency buckets and optional features."""
    profiles, log, labels = read_tables(
        spark, data_dir, "train_agg", "train_log", "train_flg"
    )
    vocabulary = features.learn_vocabulary(profiles, log, period)
    optional_df = features.optional_activity(log, period).drop("n_events")
    features_df = left_join_by_user(
        features.assemble_model_input(profiles, log, period, vocabulary), optional_df
    )
    users = with_holdout(build_training_set(features_df, labels), seed=None)
    encodings = features.activity_encodings(users, vocabulary)

    def validate(name: str) -> tuple[str, int, float | None]:
        encoded_df, columns = encodings[name]
        result = _validate_columns(encoded_df, columns, rounds)
        return name, len(columns), result.auc

    rows = parallel_map(spark, validate, encodings, max_concurrent_fits(users))
    return create_small_df(spark, rows, "encoding string, n_features int, auc double")


def learn_cross_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_screened: int = crosses.N_SCREENED,
    n_selected: int = crosses.N_SELECTED,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Screen crosses by correlation, fit on all labelled users, and select by split count."""
    profiles = crosses.read_attributes(spark, data_dir)
    labels = read_table(spark, data_dir, "train_flg")
    _, screened = crosses.screen_crosses(profiles["train"], labels, n_screened)
    candidates = [*NUMERIC, *screened]
    users = build_training_vectors(
        select_crosses(profiles["train"], candidates), labels, candidates
    )
    importance_df = importance(spark, fit(users, UNWEIGHTED, rounds), candidates)
    selected = strongest(importance_df, candidates, n_selected)

    output_dir = resolve_output_dir(spark, out_dir)
    write_importance(importance_df, f"{output_dir}/importance")
    crosses.write_features(profiles, selected, output_dir)
    return importance_df.drop("place").withColumn(
        "selected", F.col("feature_name").isin(selected)
    )


def prune_features_and_retrain(
    spark: SparkSession,
    data_dir: str,
    *,
    n_dropped: int = N_WEAKEST,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Fit on rank and raw profile features, prune by split count, then retrain and compare."""
    profiles, labels = read_tables(spark, data_dir, "train_agg", "train_flg")
    vocabulary = Vocabulary(learn_categories(profiles))
    ranked_profiles = features.build_ranked_profiles(profiles, vocabulary)
    users = with_holdout(build_training_set(ranked_profiles, labels), seed=None)

    def validate(columns: list[str]) -> tuple[DataFrame, float | None]:
        result = _validate_columns(users, columns, rounds)
        return (
            importance(spark, result.trees, columns).select("feature_name", "score"),
            result.auc,
        )

    candidates = features.rank_and_raw_columns(vocabulary)
    importance_before, auc_before = validate(candidates)
    importance_after, auc_after = validate(
        without_weakest(importance_before, candidates, n_dropped)
    )
    comparison_df = importance_before.join(
        importance_after.withColumnRenamed("score", "score_after"),
        "feature_name",
        "left",
    )
    return comparison_df.select(
        "feature_name",
        F.col("score").alias("score_before"),
        F.isnull("score_after").alias("dropped"),
        "score_after",
        double_literal(auc_before).alias("auc_before"),
        double_literal(auc_after).alias("auc_after"),
    )


def train_and_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Average two models with different hyperparameters, validate, and write the test scores."""
    train_df, validation_df, vocabulary = _train_holdout_split(spark, data_dir, period)
    param_sets = UNWEIGHTED, SECONDARY_BLEND_PARAMS
    model_a, model_b = parallel_map(
        spark, lambda params: fit(train_df, params, rounds), param_sets
    )

    def score_and_blend(users: DataFrame) -> DataFrame:
        scored_df = model_b.score(model_a.score(users, "rst_a"), "rst_b")
        return scored_df.selectExpr(
            "usrid", "flag", "rst_a", "rst_b", "(rst_a + rst_b) / 2 AS rst"
        )

    profiles, log = read_tables(spark, data_dir, "test_agg", "test_log")
    test_df = features.assemble_model_input(profiles, log, period, vocabulary)
    vectors = with_features(test_df, features.feature_columns(vocabulary))
    test_scores = checkpoint(
        score_and_blend(vectors.selectExpr("*", "int(NULL) AS flag"))
    )
    write_scores(test_scores, f"{resolve_output_dir(spark, out_dir)}/scores")
    return union_with_tag(
        {"valid": score_and_blend(validation_df), "test": test_scores}
    )
