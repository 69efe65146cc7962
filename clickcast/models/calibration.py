"""Calibration of scores to purchase probabilities using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators.blending import MAX_MODELS
from clickcast.operators.joins import union_all
from clickcast.runtime import checkpoint, collect_bounded, parallel_map


def calibrate(
    scores: DataFrame, labels: DataFrame, max_models: int = MAX_MODELS
) -> DataFrame:
    """Add ``flag`` and ``calibrated_rst``, the estimated purchase rate for each ``rst``.

    For each model, this fits a non-decreasing function of the score to the labels. It is linear
    between labelled scores, constant outside their range, and null for a model without labels.
    Users are pre-aggregated by distinct score, and MLlib pools score ranges in parallel.
    """
    users = checkpoint(scores.join(labels.filter("flag IN (0, 1)"), "usrid", "left"))
    # Adding zero normalizes -0.0 to 0.0; MLlib would otherwise treat them as different scores.
    users = users.withColumn("score", F.col("rst") + 0.0)
    agg_exprs = F.expr("avg(flag) AS rate"), F.expr("double(count(*)) AS weight")
    rates = checkpoint(
        users.dropna(subset="flag").groupBy("model_name", "score").agg(*agg_exprs)
    )
    model_rows = collect_bounded(
        rates.select("model_name").distinct(), max_models, "models"
    )
    model_names = [row.model_name for row in model_rows]

    def calibrate_model(model_name: str) -> DataFrame:
        matches_model = F.col("model_name") == model_name
        regression = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="weight",
            predictionCol="calibrated_rst",
        )
        return regression.fit(rates.filter(matches_model)).transform(
            users.filter(matches_model)
        )

    unlabelled = users.filter(~F.col("model_name").isin(model_names))
    uncalibrated = unlabelled.selectExpr("*", "double(NULL) AS calibrated_rst")
    result_df = union_all(
        [uncalibrated, *parallel_map(scores.sparkSession, calibrate_model, model_names)]
    )
    return result_df.select("model_name", "usrid", "rst", "flag", "calibrated_rst")
