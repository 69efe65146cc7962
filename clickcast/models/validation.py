"""Model validation and hyperparameter tuning with holdout sets and cross-validation.

Input DataFrames contain labelled users with ``usrid``, ``flag`` and a ``features`` vector.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.numeric import double_literal
from clickcast.models.boosting import BoostedTrees, BoostingParams, fit
from clickcast.models.matrix import max_concurrent_fits
from clickcast.models.stopping import stop_early_and_refit
from clickcast.operators.joins import union_all
from clickcast.operators.metrics import evaluate
from clickcast.operators.ordering import mark_best
from clickcast.operators.sampling import N_FOLDS, with_folds, with_holdout
from clickcast.operators.stopping import StoppingRule
from clickcast.runtime import parallel_map_tables, parallel_map, create_small_df


def compute_aucs(scored: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """Compute each score column's exact AUC in one pass, or None if either class is missing."""
    scores = scored.unpivot("flag", list(columns), "model", "score").toDF(
        "flag", "model", "rst"
    )
    aucs = dict(evaluate(scores, ["model"]).select("model", "auc").collect())
    return [aucs.get(name) for name in columns]


def mean_auc(aucs: Sequence[float | None]) -> float | None:
    """Return the mean AUC, ignoring None values."""
    defined_aucs = [auc for auc in aucs if auc is not None]
    return fmean(defined_aucs) if defined_aucs else None


@dataclass(frozen=True)
class ValidationResult:
    """A fitted model with the AUC and per-user scores from its validation run."""

    trees: BoostedTrees
    auc: float | None
    scores: DataFrame


def fit_and_validate(
    users: DataFrame, params: BoostingParams, rounds: int
) -> ValidationResult:
    """Fit a model on the training split and evaluate it on the ``held_out`` users."""
    model = fit(users.filter("NOT held_out"), params, rounds)
    scores = model.score(users.filter("held_out"))
    return ValidationResult(model, *compute_aucs(scores, ["rst"]), scores)


def score_held_out(
    train_dfs: Mapping[str, DataFrame],
    holdout_df: DataFrame,
    params: BoostingParams,
    rounds: int,
) -> DataFrame:
    """Fit one model per training set and add its scores to ``holdout_df`` under the set's name."""
    for name, model in parallel_map_tables(
        train_dfs, lambda df: fit(df, params, rounds)
    ).items():
        holdout_df = model.score(holdout_df, name)
    return holdout_df


def learning_curve(users: DataFrame, params: BoostingParams, rounds: int) -> DataFrame:
    """Return the training AUC, validation AUC and best round so far for each boosting round."""
    spark = users.sparkSession
    splits = [users.filter("NOT held_out"), users.filter("held_out")]
    curves = parallel_map(spark, fit(splits[0], params, rounds).curve, splits)
    rows, best_round, best_auc = [], 1, -1.0
    for round_no in range(1, rounds + 1):
        points = [curve.get(round_no, (round_no, 0, None)) for curve in curves]
        (_, n_fit, fit_auc), (_, n_valid, valid_auc) = points
        if valid_auc is not None and valid_auc > best_auc:
            best_round, best_auc = round_no, valid_auc
        rows.append((round_no, n_fit, n_valid, fit_auc, valid_auc, best_round))
    count_fields = "n_fit long, n_valid long"
    auc_fields = "fit_auc double, valid_auc double"
    return create_small_df(
        spark, rows, f"round_no int, {count_fields}, {auc_fields}, best_round int"
    )


def validate_by_folds(
    users: DataFrame,
    params: BoostingParams,
    stopping_rule: StoppingRule,
    k: int = N_FOLDS,
) -> ValidationResult:
    """Run unshuffled ``k``-fold cross-validation with early stopping, then refit the model.

    The refit uses the mean best round, rounded down. ``scores`` contains each user's ``fold``,
    that fold's ``best_round`` and ``fold_auc``, and the out-of-fold prediction ``rst``. ``auc`` is
    the mean across folds.
    """
    users = with_folds(users, k)
    fold_filters = [F.col("fold") == fold for fold in range(k)]
    trials, final_model = stop_early_and_refit(
        users, fold_filters, params, stopping_rule
    )
    scores = union_all(
        trial.trees.score(users.filter(fold_filter)).select(
            "usrid",
            "flag",
            "fold",
            "rst",
            F.lit(trial.best_round).alias("best_round"),
            double_literal(trial.best_auc).alias("fold_auc"),
        )
        for trial, fold_filter in zip(trials, fold_filters, strict=True)
    )
    return ValidationResult(
        final_model, mean_auc([trial.best_auc for trial in trials]), scores
    )


def validate_by_holdout(
    users: DataFrame, params: BoostingParams, stopping_rule: StoppingRule
) -> ValidationResult:
    """Train with early stopping on a random 20% holdout, then refit with the best round count.

    ``scores`` contains ``held_out`` and each user's prediction ``rst`` from before the refit.
    """
    users = with_holdout(users)
    (trial,), final_model = stop_early_and_refit(
        users, [F.col("held_out")], params, stopping_rule
    )
    return ValidationResult(final_model, trial.best_auc, trial.trees.score(users))


def search_grid(
    users: DataFrame,
    params: BoostingParams,
    learning_rates: Sequence[float],
    leaf_limits: Sequence[int],
    rounds: int,
    k: int = N_FOLDS,
) -> DataFrame:
    """Grid-search learning rates and leaf limits by AUC on the same ``k`` stratified folds."""
    spark = users.sparkSession
    users = with_folds(users, k, seed=params.seed, stratified=True)
    grid = list(product(learning_rates, leaf_limits))
    candidates = [
        replace(params, learning_rate=rate, max_leaves=leaves) for rate, leaves in grid
    ]

    def fit_trial(trial: tuple[int, BoostingParams]) -> BoostedTrees:
        fold, candidate = trial
        return fit(users.filter(f"fold != {fold}"), candidate, rounds)

    trials = list(product(range(k), candidates))
    fitted_models = parallel_map(spark, fit_trial, trials, max_concurrent_fits(users))
    models = dict(zip(trials, fitted_models, strict=True))

    def evaluate_fold(fold: int) -> list[float | None]:
        scored = users.filter(f"fold = {fold}")
        columns = [f"rst_{index}" for index in range(len(candidates))]
        for candidate, column in zip(candidates, columns, strict=True):
            scored = models[fold, candidate].score(scored, column)
        return compute_aucs(scored, columns)

    aucs_by_setting = zip(*parallel_map(spark, evaluate_fold, range(k)), strict=True)
    results = create_small_df(
        spark,
        [
            (*setting, rounds, aucs, mean_auc(aucs))
            for setting, aucs in zip(grid, aucs_by_setting)
        ],
        "learning_rate double, num_leaves int, n_trees int,"
        " fold_aucs array<double>, mean_auc double",
    )
    return mark_best(results, "mean_auc", ["learning_rate", "num_leaves"])
