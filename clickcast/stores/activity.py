"""Update activity features and scores incrementally, without reprocessing historical clicks.

Each store keeps hourly and per-module aggregates of all ingested clicks. These merge exactly, so
late-arriving clicks are always counted, even one that splits an existing gap between clicks.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.models.purchase import PurchaseModel
from clickcast.operators import deliveries
from clickcast.operators.activity import HOUR_KEY, hourly_clicks, merge_hourly_clicks
from clickcast.operators.cleaning import filter_clicks
from clickcast.operators.encoding import Vocabulary
from clickcast.operators.features import (
    ACTIVITY_TYPES,
    EMPTY_VOCABULARY,
    activity_columns,
    activity_from_summaries,
    build_encoded_profiles,
)
from clickcast.operators.joins import broadcast_if_small
from clickcast.operators.modules import MODULE_KEY, merge_module_counts, module_counts
from clickcast.period import Period
from clickcast.runtime import checkpoint, run_concurrently
from clickcast.sources.documents import require_settings
from clickcast.stores.commits import PendingCommit, Store, Table, upsert_table
from clickcast.stores.deliveries import DeliveryStore

SUMMARIES = {
    "hours": Table(
        "usrid bigint, click_date date, hour int, n_events bigint, seconds array<smallint>",
        HOUR_KEY,
        merge_hourly_clicks,
    ),
    "modules": Table(
        "usrid bigint, module_level int, code string, n_clicks bigint",
        MODULE_KEY,
        merge_module_counts,
    ),
}


def _get_active_users(log: DataFrame, period: Period) -> DataFrame:
    return broadcast_if_small(
        checkpoint(filter_clicks(log, period).select("usrid").distinct())
    )


def _write_summaries(txn: PendingCommit, log: DataFrame, period: Period) -> None:
    txn.write(hours=hourly_clicks(log, period), modules=module_counts(log, period))


def _compute_activity_features(
    txn: PendingCommit, users: DataFrame | None, period: Period, vocabulary: Vocabulary
) -> DataFrame:
    hours = txn.read("hours", users)
    modules = txn.read("modules", users)
    return activity_from_summaries(hours, modules, period, vocabulary)


class FeatureStore(DeliveryStore):
    """Activity ``features`` per active user; ``n_initial`` counts clicks in the first commit."""

    def __init__(self, spark: SparkSession, root: str, period: Period):
        columns = ", ".join(f"{name} {dtype}" for name, dtype in ACTIVITY_TYPES.items())
        schema = f"usrid bigint, {columns}, n_initial bigint, version int"
        features = upsert_table(schema, ["usrid"], ["version"], lasting=["n_initial"])
        tables = {**SUMMARIES, "features": features}
        super().__init__(spark, root, tables, deliveries.parse_click_lines)
        require_settings(spark, root, **asdict(period))
        self.period = period

    def add_clicks(self, commit_name: str, log: DataFrame) -> None:
        """Ingest ``log`` as commit ``commit_name``, unless that commit already exists."""
        self.commit(commit_name, lambda txn: self._apply(txn, log))

    def _apply(self, txn: PendingCommit, valid_df: DataFrame) -> None:
        users, _ = run_concurrently(
            self.spark,
            lambda: _get_active_users(valid_df, self.period) if txn.version else None,
            lambda: _write_summaries(txn, valid_df, self.period),
        )
        features = _compute_activity_features(txn, users, self.period, EMPTY_VOCABULARY)
        n_initial = "0L" if txn.version else "n_events"
        updates = features.selectExpr(
            "*", f"{n_initial} AS n_initial", f"{txn.version} AS version"
        )
        txn.write(features=updates)


class ScoreStore(Store):
    """Purchase ``scores`` per profile from a single model, based on all ingested clicks."""

    def __init__(
        self, spark: SparkSession, root: str, model: PurchaseModel, profiles: DataFrame
    ):
        schema = "usrid bigint, n_events bigint, rst double, version int"
        scores = upsert_table(schema, ["usrid"], ["version"])
        super().__init__(spark, root, {**SUMMARIES, "scores": scores})
        model_uid = model.trees.ensemble and model.trees.ensemble.model.uid
        require_settings(
            spark,
            root,
            fit=model_uid,
            rounds=model.trees.rounds,
            **asdict(model.period),
        )
        self.model = model
        self.profiles = build_encoded_profiles(profiles, model.vocabulary)

    def start(self) -> None:
        """Score every profile as a user without clicks, unless the initial commit exists."""
        null_features = [
            f"double(NULL) AS {name}"
            for name in activity_columns(self.model.vocabulary)
        ]
        users = self.profiles.selectExpr("*", *null_features)
        self.commit("initial", lambda txn: self._score(txn, users))

    def add_clicks(self, commit_name: str, log: DataFrame) -> None:
        """Rescore the users with clicks in ``log``, unless ``commit_name`` is already committed."""
        period = self.model.period

        def write_changes(txn: PendingCommit) -> None:
            users, _ = run_concurrently(
                self.spark,
                lambda: _get_active_users(log, period),
                lambda: _write_summaries(txn, log, period),
            )
            profiles = self.profiles.join(users, "usrid", "left_semi")
            activity = _compute_activity_features(
                txn, users, period, self.model.vocabulary
            )
            self._score(txn, profiles.join(activity, "usrid"))

        self.commit(commit_name, write_changes)

    def _score(self, txn: PendingCommit, users: DataFrame) -> None:
        scores = self.model.score(users).fillna(0, "n_events")
        txn.write(scores=scores.withColumn("version", F.lit(txn.version)))
