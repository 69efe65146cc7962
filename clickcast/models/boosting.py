"""Gradient-boosted trees trained with MLlib to predict ``flag`` from a ``features`` vector.

Each model is a single standard ``GBTClassifier`` fit. A tree does not depend on later trees, so
truncating an ensemble gives the same model as training for fewer rounds.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.batches import (
    RANGE_CONCORDANCE_SCHEMA,
    ROUND_COUNTS_SCHEMA,
    count_wins,
    tally_rounds,
)
from clickcast.functions.numeric import doubles_sql
from clickcast.operators.metrics import evaluate, aggregate_range_metrics
from clickcast.operators.sampling import class_weight
from clickcast.runtime import resolve_output_dir, get_shared_dir
from clickcast.sources.folders import exists

# Average number of users per score range. Each range is sorted separately for the per-round AUC.
USERS_PER_RANGE = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``balanced`` weights the minority class by the class size ratio."""

    learning_rate: float = 0.05
    max_leaves: int = 20
    balanced: bool = False
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_users: int = 20
    max_bins: int = 32
    seed: int = 0

    @property
    def depth(self) -> int:
        """The depth that best approximates ``max_leaves``, as MLlib limits depth, not leaves."""
        return round(math.log2(self.max_leaves))

    @property
    def may_outgrow(self) -> bool:
        """Whether a full tree of this depth would exceed ``max_leaves``."""
        return 2**self.depth > self.max_leaves

    def estimator(self, rounds: int) -> GBTClassifier:
        """Build an MLlib estimator that trains ``rounds`` trees."""
        return GBTClassifier(
            labelCol="flag",
            weightCol="weight",
            maxIter=rounds,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_users,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )


class Ensemble:
    """A wrapper around a fitted MLlib model that exposes its tree nodes."""

    def __init__(
        self,
        spark: SparkSession,
        model: GBTClassificationModel,
        path: str | None = None,
    ):
        self.model = (
            model.setPredictionCol("").setProbabilityCol("").setLeafCol("leaves")
        )
        self._spark, self._path = spark, path

    def save(self, path: str) -> None:
        """Save the model in MLlib's format."""
        self.model.save(path)
        self._path = path

    @cached_property
    def trees(self) -> list[list[Row]]:
        """Each tree's nodes from left to right. PySpark only exposes these in a saved model."""
        if self._path is None or not exists(self._spark, self._path):
            self.save(resolve_output_dir(self._spark, None))
        nodes = self._spark.read.parquet(f"{self._path}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild < 0 AS is_leaf",
            "nodeData.prediction",
            "nodeData.rawCount AS n_users",
            "nodeData.split.featureIndex AS feature",
        )
        trees = [[] for _ in range(self.model.getNumTrees)]
        for node in sorted(nodes.collect()):
            trees[node.tree].append(node)
        return trees

    def leaf_values(self, rounds: int) -> list[list[float]]:
        """Return each leaf's log-odds term (twice its margin) for the first ``rounds`` trees."""
        return [
            [2 * weight * node.prediction for node in tree if node.is_leaf]
            for weight, tree in zip(self.model.treeWeights, self.trees[:rounds])
        ]

    def apply(self, users: DataFrame) -> DataFrame:
        """Add MLlib's ``rawPrediction`` and ``leaves``, the predicted leaf index in each tree."""
        return self.model.transform(users).withColumn(
            "leaves", vector_to_array("leaves")
        )

    def wins_by_range(self, users: DataFrame, rounds: int) -> DataFrame:
        """Count concordant pairs (buyer scored above non-buyer) per round and score range.

        Scores are shuffled as arrays, since one row per user and tree would cost far more than the
        counting. Range boundaries are the scores of a small user sample, so they adapt to the score
        distribution of each round.
        """
        sampled_users = (
            self.apply(users.sample(1 / USERS_PER_RANGE, seed=0))
            .select("leaves")
            .collect()
        )
        pivots = np.reshape(
            [user.leaves for user in sampled_users], (-1, self.model.getNumTrees)
        )
        count_partition = partial(
            tally_rounds, trees=self.leaf_values(rounds), pivots=pivots
        )
        counts = (
            self.apply(users)
            .select("flag", "leaves")
            .mapInArrow(count_partition, ROUND_COUNTS_SCHEMA)
        )
        return counts.groupBy("round_no", "range_no").applyInArrow(
            count_wins, RANGE_CONCORDANCE_SCHEMA
        )


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble truncated to its first ``rounds`` trees.

    A model trained on empty data has no trees and scores every user 0.5.
    """

    ensemble: Ensemble | None
    rounds: int

    def score(self, users: DataFrame, output_col: str = "rst") -> DataFrame:
        """Add each user's purchase probability as ``output_col``."""
        if self.ensemble is None:
            return users.withColumn(output_col, F.lit(0.5))
        if self.rounds == self.ensemble.model.getNumTrees:
            log_odds = 2 * vector_to_array("rawPrediction")[1]
        else:
            trees_sql = ", ".join(
                map(doubles_sql, self.ensemble.leaf_values(self.rounds))
            )
            # Referencing ``leaves`` inside the lambda would recompute it for every tree.
            leaves_sql = f"slice(leaves, 1, {self.rounds})"
            terms_sql = f"zip_with(array({trees_sql}), {leaves_sql}, (tree, leaf) -> tree[int(leaf)])"
            log_odds = F.expr(
                f"aggregate({terms_sql}, 0D, (total, step) -> total + step)"
            )
        scored = self.ensemble.apply(users).withColumn(
            output_col, 1 / (1 + F.exp(-log_odds))
        )
        return scored.drop("rawPrediction", "leaves")

    def curve(self, users: DataFrame) -> dict[int, Row]:
        """Return ``n_users`` and ``auc`` after each boosting round; empty if there are no users."""
        if self.ensemble is None:
            rounds_sql = f"explode(sequence(1, {self.rounds})) AS round_no"
            metrics = evaluate(
                users.selectExpr("flag", rounds_sql, "0D AS rst"), ["round_no"]
            )
        else:
            metrics = aggregate_range_metrics(
                self.ensemble.wins_by_range(users, self.rounds), ["round_no"]
            )
        points = metrics.select("round_no", "n_users", "auc").collect()
        return {point.round_no: point for point in sorted(points)}

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index."""
        trees = self.ensemble.trees[: self.rounds] if self.ensemble else []
        return Counter(
            node.feature for tree in trees for node in tree if not node.is_leaf
        )

    def gain_shares(self) -> list[float]:
        """Return the full ensemble's impurity-based feature importances; empty without trees."""
        return (
            self.ensemble.model.featureImportances.toArray().tolist()
            if self.ensemble
            else []
        )

    def save(self, path: str) -> None:
        """Save the trees, if there are any."""
        if self.ensemble:
            self.ensemble.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, rounds: int) -> BoostedTrees:
        """Load saved trees."""
        return cls(Ensemble(spark, GBTClassificationModel.load(path), path), rounds)


def _required_min_leaf_size(ensemble: Ensemble, max_leaves: int) -> int:
    """Return the minimum leaf size that prevents the smallest excess splits in oversized trees."""
    min_leaf_size = 0
    for tree in ensemble.trees:
        sizes = sorted(
            (node.n_users for node in tree if not node.is_leaf), reverse=True
        )
        if len(sizes) >= max_leaves:
            min_leaf_size = max(min_leaf_size, sizes[max_leaves - 1] // 2 + 1)
    return min_leaf_size


def fit(users: DataFrame, params: BoostingParams, rounds: int) -> BoostedTrees:
    """Fit a model with exactly ``rounds`` trees.

    If a tree exceeds the leaf limit, the model is refit with the smallest ``min_leaf_users`` that
    would have prevented it.
    """
    if rounds < 1:
        raise ValueError(f"A model needs one round or more, but got {rounds}")
    if users.isEmpty():
        return BoostedTrees(None, rounds)
    # MLlib only truncates the lineage of a long fit if a checkpoint directory is set.
    get_shared_dir(users.sparkSession)
    weight = class_weight(users) if params.balanced else F.lit(1.0)
    train_df = users.select("features", "flag", weight.alias("weight"))
    while True:
        ensemble = Ensemble(users.sparkSession, params.estimator(rounds).fit(train_df))
        min_leaf_size = params.may_outgrow and _required_min_leaf_size(
            ensemble, params.max_leaves
        )
        if not min_leaf_size:
            return BoostedTrees(ensemble, rounds)
        params = replace(params, min_leaf_users=min_leaf_size)
