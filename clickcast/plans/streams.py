"""Jobs that replay a table through a streaming query, with a restart, and return the stored output.

To consume a live source instead, pass its stream to the functions in :mod:`clickcast.streaming`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickcast.models.purchase import PurchaseModel
from clickcast.period import MARCH_2018, Period
from clickcast.plans.training import ROUNDS, fit_purchase_model
from clickcast.runtime import resolve_output_dir
from clickcast.sources.folders import write_atomic_if_absent
from clickcast.sources.tables import read_table, read_tables
from clickcast.stores.activity import FeatureStore, ScoreStore
from clickcast.stores.deliveries import ProfileStore
from clickcast.streaming import clicks
from clickcast.streaming.replay import BATCH_ROWS, replay
from clickcast.streaming.sinks import start_delivery_stream


def stream_clean_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Clean and store incoming clicks exactly once, quarantining rows with no user or timestamp."""
    log = read_table(spark, data_dir, "train_log")
    output_root = resolve_output_dir(spark, out_dir)
    start_query = partial(clicks.append_clean_log, folder=f"{output_root}/log")
    replay(log, f"{output_root}/feed", start_query, batch_rows)
    return clicks.read_clean_log(spark, f"{output_root}/log")


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Maintain daily click counts per user, regardless of how late the clicks arrive."""
    log = read_table(spark, data_dir, "train_log")
    output_root = resolve_output_dir(spark, out_dir)
    open_store = partial(clicks.daily_count_store, spark, f"{output_root}/store")
    start_query = partial(clicks.follow_daily_counts, period=period)
    replay(
        log,
        f"{output_root}/feed",
        lambda stream: start_query(stream, open_store()),
        batch_rows,
    )
    return open_store().read("days")


def stream_activity_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Maintain exact activity features per user, even when clicks arrive out of order."""
    log = read_table(spark, data_dir, "train_log")
    output_root = resolve_output_dir(spark, out_dir)
    open_store = partial(FeatureStore, spark, f"{output_root}/store", period)
    replay(
        log,
        f"{output_root}/feed",
        lambda stream: clicks.start_click_stream(stream, open_store()),
        batch_rows,
    )
    return open_store().read("features").drop("n_initial", "version")


def stream_profile_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Upsert profiles as files arrive; a late-arriving older file never overwrites newer records."""
    profiles, lines = read_tables(spark, data_dir, "train_agg", "agg_lines")
    output_root = resolve_output_dir(spark, out_dir)
    open_store = partial(ProfileStore, spark, f"{output_root}/store")
    open_store().start(profiles)
    replay(
        lines,
        f"{output_root}/feed",
        lambda stream: start_delivery_stream(stream, open_store()),
        batch_rows,
        whole_files=True,
    )
    return open_store().read("profiles").drop("is_initial")


def stream_score_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
    rounds: int = ROUNDS,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Rescore users with a saved model as their new clicks arrive."""
    profiles, log = read_tables(spark, data_dir, "test_agg", "test_log")
    output_root = resolve_output_dir(spark, out_dir)

    def train_and_save(path: str) -> None:
        fit_purchase_model(spark, data_dir, period, rounds).save(spark, path)

    model = PurchaseModel.load(
        spark, write_atomic_if_absent(spark, f"{output_root}/model", train_and_save)
    )
    open_store = partial(ScoreStore, spark, f"{output_root}/store", model, profiles)
    open_store().start()
    replay(
        log,
        f"{output_root}/feed",
        lambda stream: clicks.start_click_stream(stream, open_store()),
        batch_rows,
    )
    return open_store().read("scores").drop("version")
