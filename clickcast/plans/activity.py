"""Jobs that compute per-user activity features from clicks in the observation period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators import activity, modules, rates, sessions
from clickcast.operators.activity import (
    DAY_PART_SHARES,
    HOURLY_STATS,
    RECENCY_EDGES,
    TIER_EDGES,
)
from clickcast.operators.encoding import (
    Vocabulary,
    bucket_indicators,
    learn_modules,
    pack_module_counts,
)
from clickcast.operators.features import optional_activity, user_activity
from clickcast.operators.joins import left_join_by_user, union_with_tag
from clickcast.operators.sampling import N_FOLDS, with_folds
from clickcast.period import MARCH_2018, Period
from clickcast.plans.sampling import labelled_users
from clickcast.runtime import parallel_map_tables, resolve_output_dir
from clickcast.sources.delimited import materialize_populations
from clickcast.sources.tables import read_populations, read_table, read_tables


def _day_features(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    tier_edges: Sequence[int] = TIER_EDGES,
) -> DataFrame:
    return activity.day_features(
        daily_counts(spark, data_dir, period=period), period, tier_edges
    )


def activity_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: Period = MARCH_2018,
) -> DataFrame:
    """Write per-user volume, module, calendar, recency and gap features for each population.

    Both tables get a count column for each level-1 module that the training users clicked.
    """
    logs = read_populations(spark, data_dir, "log")
    vocabulary = Vocabulary(modules=learn_modules(logs["train"], period))
    features = parallel_map_tables(
        logs, lambda log: user_activity(log, period, vocabulary)
    )
    materialized = materialize_populations(features, resolve_output_dir(spark, out_dir))
    return pack_module_counts(union_with_tag(materialized), vocabulary)


def attach_user_total(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Add the user's total click count to each click, for weighting or bot filtering."""
    return activity.with_event_counts(read_table(spark, data_dir, "train_log"), period)


def daily_counts(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Count each user's clicks per active day, with the first and last click times."""
    return activity.daily_counts(read_table(spark, data_dir, "train_log"), period)


def hour_bucket_shares(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute the share of each user's clicks in each of six four-hour time-of-day buckets."""
    hourly_counts = activity.hourly_clicks(
        read_table(spark, data_dir, "train_log"), period
    )
    return activity.hour_features(hourly_counts).select(
        "usrid", "n_events", *DAY_PART_SHARES
    )


def hourly_count_stats(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute click count statistics over each user's active hours."""
    hourly_counts = activity.hourly_clicks(
        read_table(spark, data_dir, "train_log"), period
    )
    return activity.hour_features(hourly_counts).select(
        "usrid", "active_hours", *HOURLY_STATS
    )


def category_count_stats(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute click count statistics over the level-1 modules each user clicked."""
    log = read_table(spark, data_dir, "train_log")
    return modules.category_stats(modules.category_counts(log, period))


def module_counts_and_shares(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute each user's click count and click share per module, at all three levels."""
    log = read_table(spark, data_dir, "train_log")
    counts = modules.module_counts(log, period, levels=3)
    with_totals = counts.join(activity.event_counts(log, period), "usrid")
    return with_totals.selectExpr("*", "n_clicks / n_events AS click_share")


def top_categories(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018, k: int = 2
) -> DataFrame:
    """Return each user's ``k`` most-clicked level-1 modules."""
    log = read_table(spark, data_dir, "train_log")
    return modules.top_k_categories(modules.category_counts(log, period), k)


def longest_streak(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Find each user's longest streak of active days and its share of all their active days."""
    features = _day_features(spark, data_dir, period)
    return features.select("usrid", "active_days", "longest_streak", "streak_share")


def activity_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    edges: Sequence[int] = TIER_EDGES,
) -> DataFrame:
    """Bucket active users into tiers by their number of active days."""
    users = _day_features(spark, data_dir, period, edges).select(
        "usrid", "active_days", "tier"
    )
    tier_counts = users.groupBy("tier").agg(F.expr("count(*) AS tier_users"))
    return users.join(F.broadcast(tier_counts), "tier").select(
        *users.columns, "tier_users"
    )


def overdue_days(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Compute by how many days each user's inactivity exceeds their typical activity interval."""
    features = _day_features(spark, data_dir, period)
    return features.select(
        "usrid", "recency_days", "active_interval_days", "overdue_days"
    )


def bucketize_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    edges: Sequence[int] = RECENCY_EDGES,
) -> DataFrame:
    """One-hot encode the week of each training user's last click."""
    profiles, log = read_tables(spark, data_dir, "train_agg", "train_log")
    users = left_join_by_user(profiles.select("usrid"), activity.recency(log, period))
    return bucket_indicators(users, "recency_days", edges, "d_recency")


def last_click_per_user(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Return each user's latest click before the prediction date."""
    return activity.get_latest_clicks(read_table(spark, data_dir, "train_log"), period)


def active_users_only(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Return active training users with their label and raw and log-transformed click counts."""
    profiles, log, labels = read_tables(
        spark, data_dir, "train_agg", "train_log", "train_flg"
    )
    active_users = activity.event_counts(log, period).join(
        profiles, "usrid", "left_semi"
    )
    return left_join_by_user(active_users, labels).selectExpr(
        "usrid", "flag", "n_events", "ln(n_events) AS log_events"
    )


def extended_activity_features(
    spark: SparkSession, data_dir: str, *, period: Period = MARCH_2018
) -> DataFrame:
    """Build one table of the optional hour, module and streak features for all training users."""
    profiles, log = read_tables(spark, data_dir, "train_agg", "train_log")
    return left_join_by_user(profiles.select("usrid"), optional_activity(log, period))


def activity_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    prediction_days: Sequence[date] = (),
) -> DataFrame:
    """Backfill point-in-time features for earlier prediction dates, weekly by default."""
    log = read_table(spark, data_dir, "train_log")
    return activity.point_in_time_features(
        log, period.start, prediction_days or period.weekly_cut_offs()
    )


def session_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    max_pause: int = sessions.SESSION_PAUSE,
) -> DataFrame:
    """Compute per-user session features, with a 30-minute inactivity timeout by default."""
    log = read_table(spark, data_dir, "train_log")
    return sessions.describe_sessions(sessions.sessions(log, period, max_pause))


def module_purchase_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = MARCH_2018,
    k: int = N_FOLDS,
    prior_users: int = rates.PRIOR_USERS,
) -> DataFrame:
    """Target-encode each active user's module paths using other users' purchase rates."""
    logs = read_populations(spark, data_dir, "log")
    paths = union_with_tag(
        parallel_map_tables(logs, lambda log: rates.path_counts(log, period))
    )
    folds = with_folds(labelled_users(spark, data_dir), k)
    return rates.rate_features(paths, folds, k, prior_users)
