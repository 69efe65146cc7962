"""Jobs that apply a model to the next month and evaluate whether retraining improves it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.numeric import double_literal
from clickcast.models.boosting import fit
from clickcast.models.matrix import feature_array, build_training_vectors
from clickcast.models.purchase import PurchaseModel
from clickcast.models.validation import compute_aucs
from clickcast.operators.features import feature_columns, assemble_model_input
from clickcast.operators.joins import left_join_by_user, join_labels
from clickcast.operators.sampling import with_holdout
from clickcast.period import APRIL_2018, MARCH_2018, Period
from clickcast.plans.inputs import load_training_input
from clickcast.plans.training import ROUNDS, UNWEIGHTED, fit_purchase_model
from clickcast.runtime import parallel_map_names, checkpoint, resolve_output_dir
from clickcast.sources.delimited import materialize_scores
from clickcast.sources.documents import write_json
from clickcast.sources.tables import read_table, read_tables


def _score_population(
    spark: SparkSession,
    data_dir: str,
    population: str,
    period: Period,
    model_dir: str,
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Score a population with a saved model, write the scores, and return scores and features."""
    profiles, log = read_tables(
        spark, data_dir, f"{population}_agg", f"{population}_log"
    )
    model = PurchaseModel.load(spark, model_dir)
    model_input = checkpoint(model.input_for(profiles, log, period))
    features = feature_array(feature_columns(model.vocabulary)).alias("features")
    return materialize_scores(model.score(model_input), path), model_input.select(
        "usrid", features
    )


def score_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str,
    population: str = "next",
    period: Period = APRIL_2018,
) -> DataFrame:
    """Write a population's scores using a saved model; no training tables or labels are needed."""
    path = f"{resolve_output_dir(spark, out_dir)}/scores"
    return _score_population(spark, data_dir, population, period, model_dir, path)[0]


def apply_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    next_start: date = APRIL_2018.start,
    next_as_of: date = APRIL_2018.as_of,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Train and save a model, reload it to score the next month, and compute that month's AUC."""
    output_root = resolve_output_dir(spark, out_dir)
    next_period = Period(next_start, next_as_of)
    labels = read_table(spark, data_dir, "next_flg").filter("flag IN (0, 1)")
    fit_purchase_model(spark, data_dir, period, rounds).save(
        spark, f"{output_root}/model"
    )
    scores, features = _score_population(
        spark,
        data_dir,
        "next",
        next_period,
        f"{output_root}/model",
        f"{output_root}/scores",
    )
    (auc,) = compute_aucs(join_labels(scores, labels), ["rst"])
    return left_join_by_user(features, scores, labels).withColumn(
        "auc", double_literal(auc)
    )


def retrain_with_new_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    next_start: date = APRIL_2018.start,
    next_as_of: date = APRIL_2018.as_of,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Compare models trained on the first month and on both months, and record the better one.

    The validation set is the 20% of the new month's users with the lowest ids. These users are
    excluded from both months' training data. Both models are saved; ``choice.json`` records their
    AUCs and the directory of the model selected for scoring.
    """
    first_month_df, labels, vocabulary = load_training_input(spark, data_dir, period)
    profiles, log, next_labels = read_tables(
        spark, data_dir, "next_agg", "next_log", "next_flg"
    )
    output_root = resolve_output_dir(spark, out_dir)
    columns = feature_columns(vocabulary)
    periods = {"old": period, "new": Period(next_start, next_as_of)}

    next_month_df = assemble_model_input(profiles, log, periods["new"], vocabulary)
    next_month_df = with_holdout(
        build_training_vectors(next_month_df, next_labels, columns), seed=None
    )
    validation_df = next_month_df.filter("held_out")
    first_month_df = build_training_vectors(
        first_month_df, labels.join(validation_df, "usrid", "left_anti"), columns
    )
    combined_df = first_month_df.unionByName(
        next_month_df.filter("NOT held_out").drop("held_out")
    )
    training_sets = {"old": first_month_df, "new": combined_df}

    def train_and_save(name: str) -> PurchaseModel:
        model = PurchaseModel(
            fit(training_sets[name], UNWEIGHTED, rounds), vocabulary, periods[name]
        )
        model.save(spark, f"{output_root}/{name}_model")
        return model

    for name, model in parallel_map_names(spark, train_and_save, training_sets).items():
        validation_df = model.trees.score(validation_df, f"rst_{name}")
    auc_old, auc_new = compute_aucs(validation_df, ["rst_old", "rst_new"])
    best_model_name = "new" if auc_old is not None and auc_new > auc_old else "old"
    selection = {
        "auc_old": auc_old,
        "auc_new": auc_new,
        "model_dir": f"{output_root}/{best_model_name}_model",
    }
    write_json(spark, selection, f"{output_root}/choice.json")
    return validation_df.select(
        "usrid",
        "flag",
        *[
            F.lit(df.count()).cast("long").alias(f"n_{name}")
            for name, df in training_sets.items()
        ],
        "rst_old",
        "rst_new",
        double_literal(auc_old).alias("auc_old"),
        double_literal(auc_new).alias("auc_new"),
        F.lit(best_model_name).alias("chosen"),
    )
