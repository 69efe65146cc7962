"""Jobs that evaluate and blend externally trained models using their scores and validation logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickcast.models.calibration import calibrate
from clickcast.operators import blending
from clickcast.operators.activity import event_counts
from clickcast.operators.joins import left_join_by_user, join_labels
from clickcast.operators.metrics import estimate_auc, evaluate, lift_table
from clickcast.operators.sampling import N_FOLDS, with_folds
from clickcast.operators.stopping import StoppingRule, best_rounds, with_refit_rounds
from clickcast.period import MARCH_2018, Period
from clickcast.plans.sampling import labelled_users
from clickcast.runtime import checkpoint, resolve_output_dir
from clickcast.sources.delimited import write_scores
from clickcast.sources.tables import read_table

TREE_MODELS = ("tree_a", "tree_b")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.clean_scores(read_table(spark, data_dir, "outside_scores"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_labels(
        _scores(spark, data_dir), read_table(spark, data_dir, "train_flg")
    )


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and RMSE against the labels."""
    return evaluate(_read_labelled_scores(spark, data_dir), ["model_name"]).drop(
        "mean_rst"
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 without sorting its scores."""
    return estimate_auc(_read_labelled_scores(spark, data_dir), ["model_name"])


def auc_by_fold(spark: SparkSession, data_dir: str, *, k: int = N_FOLDS) -> DataFrame:
    """Compute each model's exact AUC per validation fold and its mean across folds."""
    scores = _scores(spark, data_dir).join(
        with_folds(labelled_users(spark, data_dir), k), "usrid"
    )
    aucs = evaluate(scores, ["model_name", "fold"]).drop("rmse", "mean_rst")
    return aucs.selectExpr("*", "avg(auc) OVER (PARTITION BY model_name) AS mean_auc")


def auc_by_activity(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Evaluate each model separately on users with and without clicks."""
    click_counts = event_counts(read_table(spark, data_dir, "train_log"), period)
    scores = left_join_by_user(_read_labelled_scores(spark, data_dir), click_counts)
    group_columns = ["model_name", "has_clicks"]
    metrics = evaluate(
        scores.selectExpr("*", "n_events IS NOT NULL AS has_clicks"), group_columns
    )
    return metrics.select(*group_columns, "n_users", "n_positives", "mean_rst", "auc")


def lift_by_score_band(
    spark: SparkSession, data_dir: str, *, n_bands: int = 10
) -> DataFrame:
    """Compute each model's lift and cumulative gain per score band (deciles by default)."""
    return lift_table(_read_labelled_scores(spark, data_dir), ["model_name"], n_bands)


def early_stopping(
    spark: SparkSession, data_dir: str, *, rule: StoppingRule = StoppingRule()
) -> DataFrame:
    """Derive each fold's best round and each run's refit rounds from logged validation curves."""
    return with_refit_rounds(
        best_rounds(read_table(spark, data_dir, "outside_curves"), rule)
    )


def blend_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = TREE_MODELS,
    weights: Sequence[float] = (0.6, 0.4),
) -> DataFrame:
    """Blend model scores by weighted average and write the result file."""
    weights_by_model = dict(zip(models, weights, strict=True))
    blended_scores = checkpoint(
        blending.weighted_blend(_scores(spark, data_dir), weights_by_model)
    )
    write_scores(blended_scores, f"{resolve_output_dir(spark, out_dir)}/scores")
    return blended_scores


def blend_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend models whose scores are on different scales by averaging each user's ranks."""
    return blending.rank_blend(checkpoint(_scores(spark, data_dir)))


def blend_weight_search(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = TREE_MODELS
) -> DataFrame:
    """Grid-search blend weights for two models in steps of 0.1 and flag the best by AUC."""
    labels = read_table(spark, data_dir, "train_flg")
    return blending.search_blend_weights(_scores(spark, data_dir), labels, *models)


def greedy_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    n_steps: int = 10,
    max_models: int = blending.MAX_MODELS,
) -> DataFrame:
    """Find blend weights for multiple models by greedy forward selection."""
    labels = read_table(spark, data_dir, "train_flg")
    return blending.greedy_selection(
        _scores(spark, data_dir), labels, n_steps, max_models
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, *, max_models: int = blending.MAX_MODELS
) -> DataFrame:
    """Calibrate each model's scores to observed purchase rates with a non-decreasing mapping."""
    return calibrate(
        _scores(spark, data_dir), read_table(spark, data_dir, "train_flg"), max_models
    )
