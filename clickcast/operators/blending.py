"""Ensemble blending of model scores in long format (``usrid``, ``model_name``, ``rst``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.numeric import finite_or_null, round_half_up
from clickcast.operators.joins import join_labels
from clickcast.operators.metrics import evaluate
from clickcast.operators.ordering import mark_best
from clickcast.operators.ranks import with_rank
from clickcast.runtime import checkpoint, collect_bounded, create_small_df

# Blend searches store all of a user's scores in one row. Exceeding this limit is an input error.
MAX_MODELS = 10_000
# Blended scores are rounded to this precision so that floating-point error does not break ties.
BLEND_DECIMALS = 9


def clean_scores(scores: DataFrame) -> DataFrame:
    """Filter to finite scores, deduplicate, and partition by user for downstream joins."""
    return (
        scores.filter(finite_or_null("rst").isNotNull()).repartition("usrid").distinct()
    )


def weighted_blend(scores: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Compute each user's weighted mean score over the models in ``weights`` that scored them."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError(f"A blend needs positive weights, but got {weights}")
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    mean_sql = "sum(weight * rst) / sum(weight)"
    return (
        scores.filter(F.col("model_name").isin(*weights))
        .withColumn("weight", weight_map[F.col("model_name")])
        .groupBy("usrid")
        .agg(
            F.expr("int(count(*)) AS n_models"),
            F.expr(f"greatest(min(rst), least(max(rst), {mean_sql})) AS rst"),
        )
    )


def rank_blend(scores: DataFrame) -> DataFrame:
    """Average each user's relative rank over the models that scored them, ignoring score scale."""
    return (
        with_rank(scores, ["model_name"], "rst")
        .groupBy("usrid")
        .agg(F.expr("int(count(*)) AS n_models"), F.expr("avg(rank / n_total) AS rst"))
    )


def pivot_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per user scored by all ``models``, with a ``scores`` array in model order."""
    position = F.array_position(
        F.lit(list(models)).cast("array<string>"), F.col("model_name")
    )
    return (
        scores.filter(F.col("model_name").isin(*models))
        .groupBy("usrid")
        .agg(
            F.sort_array(F.collect_list(F.struct(position, "rst")))["rst"].alias(
                "scores"
            )
        )
        .filter(F.size("scores") == len(models))
    )


def search_blend_weights(
    scores: DataFrame, labels: DataFrame, model_a: str, model_b: str
) -> DataFrame:
    """Compute blend AUCs for ``model_a`` weights from 0 to 1 in steps of 0.1 and mark the best."""
    blends = (
        join_labels(pivot_scores(scores, [model_a, model_b]), labels)
        .withColumn("tenths_a", F.expr("explode(sequence(0, 10))"))
        .withColumn(
            "mix", F.expr("(tenths_a * scores[0] + (10 - tenths_a) * scores[1]) / 10")
        )
        .withColumn("rst", round_half_up("mix", BLEND_DECIMALS))
    )
    trials = (
        create_small_df(
            scores.sparkSession, [(tenths,) for tenths in range(11)], "tenths_a int"
        )
        .join(evaluate(blends, ["tenths_a"]), "tenths_a", "left")
        .selectExpr("tenths_a", "coalesce(n_users, 0) AS n_users", "auc")
    )
    return mark_best(trials, "auc", ["tenths_a"])


def greedy_selection(
    scores: DataFrame, labels: DataFrame, n_steps: int, max_models: int = MAX_MODELS
) -> DataFrame:
    """Build an ensemble by greedily adding the model that maximizes the AUC of the summed scores.

    Models are selected with replacement, so a model's share of the selections is its blend weight.
    Each step evaluates all candidates in one pass over the labelled users scored by every model.
    Raises an error if there are more than ``max_models`` models.
    """
    model_rows = collect_bounded(
        scores.select("model_name").distinct(), max_models, "models"
    )
    models = sorted(row.model_name for row in model_rows)
    users = checkpoint(
        join_labels(pivot_scores(scores, models), labels).select("flag", "scores")
    )
    candidates = users.selectExpr("*", "posexplode(scores) AS (slot, score)")
    selected: list[int] = []
    steps = []
    for step_no in range(1, n_steps + 1):
        sum_sql = " + ".join([*[f"scores[{index}]" for index in selected], "score"])
        trials = candidates.selectExpr("slot", "flag", f"{sum_sql} AS total")
        aucs = evaluate(
            trials.withColumn("rst", round_half_up("total", BLEND_DECIMALS)), ["slot"]
        )
        best = aucs.select("slot", "auc").orderBy(F.desc("auc"), "slot").first()
        if best is None or best.auc is None:
            break
        selected.append(best.slot)
        steps.append(
            (step_no, models[best.slot], selected.count(best.slot) / step_no, best.auc)
        )
    schema = "step_no int, model_name string, model_weight double, auc double"
    return create_small_df(scores.sparkSession, steps, schema)
