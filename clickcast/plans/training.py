"""Jobs that fit, validate, save and apply the purchase model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.numeric import double_literal
from clickcast.models import validation
from clickcast.models.boosting import BoostingParams, fit
from clickcast.models.matrix import build_training_vectors
from clickcast.models.purchase import PurchaseModel
from clickcast.models.saved import write_importance
from clickcast.operators.encoding import Vocabulary
from clickcast.operators.features import feature_columns, assemble_model_input
from clickcast.operators.sampling import N_FOLDS, with_holdout
from clickcast.operators.stopping import StoppingRule
from clickcast.period import MARCH_2018, Period
from clickcast.plans.inputs import load_training_input
from clickcast.runtime import (
    checkpoint,
    resolve_output_dir,
    create_small_df,
    run_concurrently,
)
from clickcast.sources.delimited import materialize_scores
from clickcast.sources.tables import read_tables

UNWEIGHTED = BoostingParams()
BALANCED = BoostingParams(balanced=True)

# Number of boosting rounds for jobs that do not use early stopping.
ROUNDS = 20

# Hyperparameter grid, and the number of boosting rounds per combination.
LEARNING_RATES = (0.05, 0.1, 0.15)
LEAF_LIMITS = (5, 10, 20, 30)
GRID_ROUNDS = 10


def build_labelled_vectors(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, Vocabulary]:
    """Return materialized feature vectors for labelled users, and the encoding vocabulary."""
    users, labels, vocabulary = load_training_input(spark, data_dir, period)
    has_clicks = "n_events IS NOT NULL AS has_clicks"
    return (
        build_training_vectors(users, labels, feature_columns(vocabulary), has_clicks),
        vocabulary,
    )


def fit_purchase_model(
    spark: SparkSession, data_dir: str, period: Period, rounds: int
) -> PurchaseModel:
    """Fit a class-weighted model with ``rounds`` trees on all labelled users."""
    vectors, vocabulary = build_labelled_vectors(spark, data_dir, period)
    return PurchaseModel(fit(vectors, BALANCED, rounds), vocabulary, period)


def train_kfold_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    boosting: BoostingParams = UNWEIGHTED,
    rule: StoppingRule = StoppingRule(),
    k: int = N_FOLDS,
) -> DataFrame:
    """Select the number of trees by k-fold early stopping, refit on all labelled users and save."""
    vectors, vocabulary = build_labelled_vectors(spark, data_dir, period)
    result = validation.validate_by_folds(vectors, boosting, rule, k)
    model = PurchaseModel(result.trees, vocabulary, period, result.auc)
    model.save(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    return result.scores.withColumn("refit_rounds", F.lit(result.trees.rounds))


def train_holdout_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    boosting: BoostingParams = BALANCED,
    rule: StoppingRule = StoppingRule(),
) -> DataFrame:
    """Select the number of class-weighted trees on a 20% holdout set, then refit and save."""
    vectors, vocabulary = build_labelled_vectors(spark, data_dir, period)
    result = validation.validate_by_holdout(vectors, boosting, rule)
    model = PurchaseModel(result.trees, vocabulary, period, result.auc)
    model.save(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    return result.trees.score(result.scores, "refit_rst").select(
        "usrid",
        "flag",
        "held_out",
        "rst",
        "refit_rst",
        F.lit(result.trees.rounds).alias("best_round"),
        double_literal(result.auc).alias("holdout_auc"),
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Fit, save and reload a model, then predict a purchase probability for each test user."""
    profiles, log = read_tables(spark, data_dir, "test_agg", "test_log")
    users, labels, vocabulary = load_training_input(spark, data_dir, period)
    run_dir = resolve_output_dir(spark, out_dir)

    def train_and_reload() -> PurchaseModel:
        trees = fit(
            build_training_vectors(users, labels, feature_columns(vocabulary)),
            BALANCED,
            rounds,
        )
        PurchaseModel(trees, vocabulary, period).save(spark, f"{run_dir}/model")
        return PurchaseModel.load(spark, f"{run_dir}/model")

    scoring_df = assemble_model_input(profiles, log, period, vocabulary)
    model, checkpointed = run_concurrently(
        spark, train_and_reload, lambda: checkpoint(scoring_df)
    )
    return materialize_scores(model.score(checkpointed), f"{run_dir}/scores")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Fit a model and write its split-count feature importance, for use in feature selection."""
    scores = fit_purchase_model(spark, data_dir, period, rounds).importance(spark)
    write_importance(scores, f"{resolve_output_dir(spark, out_dir)}/importance")
    return scores


def feature_gain(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Return each feature's share of total gain, which unlike split counts weights each split."""
    model = fit_purchase_model(spark, data_dir, period, rounds)
    gains = zip_longest(model.feature_names, model.trees.gain_shares(), fillvalue=0.0)
    return create_small_df(spark, gains, "feature_name string, gain_share double")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    learning_rates: Sequence[float] = LEARNING_RATES,
    leaf_limits: Sequence[int] = LEAF_LIMITS,
    rounds: int = GRID_ROUNDS,
) -> DataFrame:
    """Compare learning rates and tree sizes by five-fold AUC, and flag the best combination."""
    vectors, _ = build_labelled_vectors(spark, data_dir, period)
    return validation.search_grid(
        vectors, BALANCED, learning_rates, leaf_limits, rounds
    )


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Return training and validation AUC per boosting round, to show where the model plateaus."""
    vectors, _ = build_labelled_vectors(spark, data_dir, period)
    return validation.learning_curve(
        with_holdout(vectors, seed=None), UNWEIGHTED, rounds
    )
