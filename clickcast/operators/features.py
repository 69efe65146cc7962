"""The standard feature set: encoded profiles, activity features and the model input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.operators import activity, encoding, modules
from clickcast.operators.cleaning import clean_profiles
from clickcast.operators.encoding import (
    Vocabulary,
    learn_categories,
    learn_modules,
    one_hot,
)
from clickcast.operators.joins import left_join_by_user
from clickcast.operators.ranks import rank_column, with_exact_ranks
from clickcast.period import Period
from clickcast.runtime import spread, run_concurrently
from clickcast.schemas import NUMERIC, RAW_COLUMNS_WITH_RANKS

ACTIVITY_TYPES = {
    "n_events": "bigint",
    "n_distinct_l1": "bigint",
    "n_distinct_l2": "bigint",
    "active_day_mean": "double",
    "active_day_std": "double",
    "recency_days": "int",
    "daily_events_min": "bigint",
    "daily_events_mean": "double",
    "daily_events_max": "bigint",
    "daily_events_median": "double",
    "daily_events_std": "double",
    "weekend_share": "double",
    "wednesday_share": "double",
    "last_days_share": "double",
    "active_interval_days": "int",
    "gap_days_mean": "double",
    "gap_days_std": "double",
    "gap_days_min": "int",
    "gap_days_max": "int",
    "gap_seconds_mean": "double",
    "gap_seconds_std": "double",
    "gap_seconds_min": "bigint",
    "gap_seconds_max": "bigint",
}
ACTIVITY_FEATURES = tuple(ACTIVITY_TYPES)

# Vocabulary-independent features. An empty vocabulary produces only these.
SCALAR_FEATURES = NUMERIC + ACTIVITY_FEATURES
EMPTY_VOCABULARY = Vocabulary()

# Click features excluded from the standard model.
OPTIONAL_FEATURES = (
    "log_events",
    *activity.DAY_PART_SHARES,
    *activity.HOURLY_STATS,
    *modules.CATEGORY_STATS,
    "top1",
    "top2",
    "active_days",
    "longest_streak",
    "streak_share",
    "tier",
    "overdue_days",
)


def learn_vocabulary(profiles: DataFrame, log: DataFrame, period: Period) -> Vocabulary:
    """Learn the category values and module codes from the training data."""
    tasks = lambda: learn_categories(profiles), lambda: learn_modules(log, period)
    return Vocabulary(*run_concurrently(profiles.sparkSession, *tasks))


def profile_columns(vocabulary: Vocabulary) -> list[str]:
    """Return the profile feature names in model input order."""
    return [*NUMERIC, *vocabulary.indicator_columns]


def activity_columns(vocabulary: Vocabulary) -> list[str]:
    """Return the click log feature names in model input order."""
    return [*ACTIVITY_FEATURES, *vocabulary.module_columns]


def feature_columns(vocabulary: Vocabulary) -> list[str]:
    """Return all feature names in model input order."""
    return profile_columns(vocabulary) + activity_columns(vocabulary)


def rank_columns(vocabulary: Vocabulary) -> list[str]:
    """Return :func:`profile_columns` with each numeric attribute replaced by its rank column."""
    return [*map(rank_column, NUMERIC), *vocabulary.indicator_columns]


def rank_and_raw_columns(vocabulary: Vocabulary) -> list[str]:
    """Return :func:`rank_columns` plus the raw attributes used as features alongside them."""
    return [*rank_columns(vocabulary), *RAW_COLUMNS_WITH_RANKS]


def build_encoded_profiles(profiles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per profile with its numeric attributes and one-hot encoded categories."""
    return one_hot(clean_profiles(profiles), vocabulary)


def build_ranked_profiles(profiles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return :func:`build_encoded_profiles` plus each numeric attribute's rank in ``profiles``."""
    return with_exact_ranks(
        build_encoded_profiles(spread(profiles), vocabulary), NUMERIC
    )


def build_relative_rank_profiles(
    profiles: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return :func:`build_ranked_profiles` with normalized ranks, comparable across datasets."""
    counts = (
        clean_profiles(profiles)
        .selectExpr(*[f"count({name})" for name in NUMERIC])
        .first()
    )
    column_counts = zip(map(rank_column, NUMERIC), counts, strict=True)
    relative_ranks = {
        name: F.col(name) / max(count, 1) for name, count in column_counts
    }
    return build_ranked_profiles(profiles, vocabulary).withColumns(relative_ranks)


def activity_from_summaries(
    hours: DataFrame,
    counts: DataFrame,
    period: Period,
    vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> DataFrame:
    """Compute per-user activity features from hourly click aggregates and module counts."""
    time_features = activity.time_features(hours, period)
    module_features = modules.module_features(counts, vocabulary.module_columns)
    feature_exprs = [
        f"coalesce({name}, 0) AS {name}" if name in module_features.columns else name
        for name in activity_columns(vocabulary)
    ]
    return left_join_by_user(time_features, module_features).selectExpr(
        "usrid", *feature_exprs
    )


def user_activity(
    log: DataFrame, period: Period, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Compute volume, module, calendar, recency and gap features for each active user."""
    hours = activity.hourly_clicks(log, period)
    counts = modules.module_counts(log, period)
    # Each task has few rows per user, so partial aggregation would only widen the shuffled rows.
    return activity_from_summaries(
        hours, counts.repartition("usrid"), period, vocabulary
    )


def optional_activity(log: DataFrame, period: Period) -> DataFrame:
    """Compute ``n_events`` and the optional hour, module and streak features per active user."""
    hours = activity.hourly_clicks(log, period)
    categories = modules.category_counts(log, period)
    days = hours.groupBy("usrid", "click_date").agg(F.expr("sum(n_events) AS n_events"))
    features = left_join_by_user(
        activity.day_features(days, period),
        activity.hour_features(hours).drop("n_events"),
        modules.category_stats(categories),
        modules.top_k_categories(categories),
    )
    return features.selectExpr("usrid", "n_events", *OPTIONAL_FEATURES)


def assemble_model_input(
    profiles: DataFrame,
    log: DataFrame,
    period: Period,
    vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> DataFrame:
    """Build one feature row per profile. Activity columns are null for users with no clicks."""
    encoded = build_encoded_profiles(profiles, vocabulary)
    return left_join_by_user(encoded, user_activity(log, period, vocabulary))


def activity_encodings(
    users: DataFrame, vocabulary: Vocabulary
) -> dict[str, tuple[DataFrame, list[str]]]:
    """Return alternative activity encodings by name, each as a DataFrame and its feature columns.

    ``users`` must have the columns of both :func:`assemble_model_input` and
    :func:`optional_activity`.
    """
    base_cols = feature_columns(vocabulary)
    bucketed = encoding.bucket_indicators(
        users, "recency_days", activity.RECENCY_EDGES, "week"
    )
    bucket_cols = bucketed.columns[len(users.columns) :]
    indexed = encoding.index_encode_modules(users, ["top1", "top2"], vocabulary)
    return {
        "standard": (users, base_cols),
        "module_shares": (
            encoding.normalize_module_counts(users, vocabulary),
            base_cols,
        ),
        "recency_buckets": (
            bucketed,
            [c for c in base_cols if c != "recency_days"] + bucket_cols,
        ),
        "extended": (indexed, [*base_cols, *OPTIONAL_FEATURES]),
    }
