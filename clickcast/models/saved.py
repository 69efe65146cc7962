"""Model persistence. A model directory contains ``trees``, ``importance`` and ``model.json``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickcast.models.boosting import BoostedTrees
from clickcast.models.matrix import with_features
from clickcast.runtime import create_small_df
from clickcast.sources.delimited import write_csv
from clickcast.sources.documents import read_json, write_json
from clickcast.sources.tables import SchemaError

logger = logging.getLogger(__name__)


def importance(
    spark: SparkSession, trees: BoostedTrees, feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's one-based vector position (``place``) and split count (``score``)."""
    counts = trees.split_counts()
    rows = [
        (name, index + 1, counts[index], trees.rounds)
        for index, name in enumerate(feature_names)
    ]
    return create_small_df(
        spark, rows, "feature_name string, place int, score bigint, n_trees int"
    )


def write_importance(importance_df: DataFrame, path: str) -> None:
    """Write an :func:`importance` table as a single CSV file with one row per feature."""
    write_csv(importance_df.select("feature_name", "score").coalesce(1), path)


def save_model(
    spark: SparkSession,
    path: str,
    trees: BoostedTrees,
    feature_names: Sequence[str],
    **metadata: Any,
) -> None:
    """Save the trees, feature importances and metadata needed for scoring to a new directory."""
    trees.save(f"{path}/trees")
    write_importance(importance(spark, trees, feature_names), f"{path}/importance")
    metadata |= {"rounds": trees.rounds, "has_trees": trees.ensemble is not None}
    write_json(spark, metadata, f"{path}/model.json")
    logger.info(
        "Saved %d rounds; the validation AUC is %s",
        trees.rounds,
        metadata["validation_auc"],
    )


def load_model(spark: SparkSession, path: str) -> tuple[BoostedTrees, dict[str, Any]]:
    """Load the trees and metadata written by :func:`save_model`."""
    metadata = read_json(spark, f"{path}/model.json")
    if not metadata["has_trees"]:
        return BoostedTrees(None, metadata["rounds"]), metadata
    return BoostedTrees.load(spark, f"{path}/trees", metadata["rounds"]), metadata


@dataclass(frozen=True)
class FeatureModel:
    """A boosted tree model that scores any table containing its named numeric feature columns."""

    trees: BoostedTrees
    features: Sequence[str]
    validation_auc: float | None = None

    def score(self, users: DataFrame, output_col: str = "rst") -> DataFrame:
        """Add the purchase probability. Features are resolved by name and all are required."""
        if missing := sorted(set(self.features) - set(users.columns)):
            raise SchemaError(
                f"The table lacks features of the model: {', '.join(missing)}"
            )
        return self.trees.score(with_features(users, self.features), output_col).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        metadata = {
            "features": list(self.features),
            "validation_auc": self.validation_auc,
        }
        save_model(spark, path, self.trees, self.features, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load any saved model."""
        trees, metadata = load_model(spark, path)
        return cls(trees, metadata["features"], metadata["validation_auc"])
