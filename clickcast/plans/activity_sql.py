"""DuckDB SQL equivalents of the activity jobs, for March 2018."""

from __future__ import annotations

from clickcast.operators import features
from clickcast.plans.cleaning_sql import CLEAN_LOG_COLUMNS, IN_MARCH
from clickcast.plans.sampling_sql import KFOLD_ASSIGN
from clickcast.schemas import POPULATIONS


def clicks_sql(log_table: str) -> str:
    """Build a subquery of the cleaned March rows in ``log_table`` that have a user ID."""
    return f"(SELECT {CLEAN_LOG_COLUMNS} FROM {log_table} WHERE usrid IS NOT NULL AND {IN_MARCH})"


CLICKS = clicks_sql("train_log")
EPOCH_SECONDS = "epoch(date_trunc('second', occ_tim))::BIGINT"


def _count_stats_sql(prefix: str) -> str:
    return f"""
        min(n) AS {prefix}_min, avg(n) AS {prefix}_mean, max(n) AS {prefix}_max,
        median(n) AS {prefix}_median, coalesce(stddev_samp(n), 0) AS {prefix}_std
    """


def scalar_activity_sql(log_table: str) -> str:
    """Build a query for the 23 scalar activity features of each user in ``log_table``."""
    return f"""
        WITH by_click AS (
            SELECT usrid, count(*) AS n_events,
                count(DISTINCT s1) AS n_distinct_l1, count(DISTINCT s2) AS n_distinct_l2,
                avg(is_weekend) AS weekend_share, avg(is_wednesday) AS wednesday_share,
                avg((day >= 30)::INT) AS last_days_share,
                avg(gap) AS gap_seconds_mean, stddev_samp(gap) AS gap_seconds_std,
                min(gap) AS gap_seconds_min, max(gap) AS gap_seconds_max
            FROM (
                SELECT *, {EPOCH_SECONDS} - lag({EPOCH_SECONDS}) OVER (PARTITION BY usrid ORDER BY occ_tim) AS gap
                FROM {clicks_sql(log_table)}
            ) GROUP BY usrid
        ), by_day AS (
            SELECT usrid, avg(day) AS active_day_mean, stddev_samp(day) AS active_day_std,
                32 - max(day) AS recency_days, {_count_stats_sql("daily_events")},
                coalesce((max(day) - min(day)) // nullif(count(*) - 1, 0), min(day))::INT
                    AS active_interval_days,
                avg(gap) AS gap_days_mean, stddev_samp(gap) AS gap_days_std,
                min(gap) AS gap_days_min, max(gap) AS gap_days_max
            FROM (
                SELECT usrid, day, count(*) AS n,
                    day - lag(day) OVER (PARTITION BY usrid ORDER BY day) AS gap
                FROM {clicks_sql(log_table)} GROUP BY usrid, day
            ) GROUP BY usrid
        )
        SELECT usrid, {", ".join(features.ACTIVITY_FEATURES)}
        FROM by_click JOIN by_day USING (usrid)
    """


def _activity_features_sql(population: str) -> str:
    log_table = f"{population}_log"
    codes_sql = f"""(
        SELECT coalesce(list(DISTINCT s1 ORDER BY s1), []) FROM {CLICKS} WHERE s1 IS NOT NULL
    )"""
    return f"""
        SELECT '{population}' AS population, * EXCLUDE (clicked, codes),
            list_transform(codes, lambda code: len(list_filter(clicked, lambda s: s = code)))
                AS l1_counts
        FROM ({scalar_activity_sql(log_table)})
        JOIN (SELECT usrid, list(s1) AS clicked, {codes_sql} AS codes FROM {clicks_sql(log_table)} GROUP BY usrid)
        USING (usrid)
    """


ACTIVITY_FEATURES = " UNION ALL ".join(map(_activity_features_sql, POPULATIONS))

ATTACH_USER_TOTAL = f"""
    SELECT usrid, evt_lbl, occ_tim, tch_typ, count(*) OVER (PARTITION BY usrid) AS n_events
    FROM {CLICKS}
"""

DAILY_COUNTS = f"""
    SELECT usrid, occ_tim::DATE AS click_date, count(*) AS n_events,
        min(occ_tim) AS first_tim, max(occ_tim) AS last_tim
    FROM {CLICKS} GROUP BY usrid, click_date
"""

HOUR_BUCKET_SHARES = f"""
    SELECT usrid, count(*) AS n_events,
        avg((hour(occ_tim) BETWEEN 8 AND 11)::INT) AS click_hours_01,
        avg((hour(occ_tim) BETWEEN 12 AND 15)::INT) AS click_hours_02,
        avg((hour(occ_tim) BETWEEN 16 AND 19)::INT) AS click_hours_03,
        avg((hour(occ_tim) BETWEEN 20 AND 23)::INT) AS click_hours_04,
        avg((hour(occ_tim) BETWEEN 4 AND 7)::INT) AS click_hours_05,
        avg((hour(occ_tim) BETWEEN 0 AND 3)::INT) AS click_hours_06
    FROM {CLICKS} GROUP BY usrid
"""

HOURLY_COUNT_STATS = f"""
    SELECT usrid, count(*) AS active_hours, {_count_stats_sql("hourly_events")}
    FROM (SELECT usrid, count(*) AS n FROM {CLICKS} GROUP BY usrid, day, hour(occ_tim))
    GROUP BY usrid
"""

CATEGORY_COUNTS = f"""(
    SELECT usrid, s1, count(*) AS n FROM {CLICKS} WHERE s1 IS NOT NULL GROUP BY ALL
)"""
EVENT_COUNTS = f"(SELECT usrid, count(*) AS n_events FROM {CLICKS} GROUP BY usrid)"

CATEGORY_COUNT_STATS = f"""
    SELECT usrid, count(*) AS n_categories, {_count_stats_sql("category_events")}
    FROM {CATEGORY_COUNTS} GROUP BY usrid
"""

MODULE_COUNTS_AND_SHARES = f"""
    SELECT usrid, module_level, code, count(*) AS n_clicks, n_events,
        count(*) / n_events AS click_share
    FROM (
        SELECT usrid, unnest([1, 2, 3]) AS module_level, unnest([s1, s2, s3]) AS code FROM {CLICKS}
    )
    JOIN {EVENT_COUNTS} USING (usrid)
    WHERE code IS NOT NULL GROUP BY usrid, module_level, code, n_events
"""

TOP_CATEGORIES = f"""
    SELECT usrid, codes[1] AS top1, counts[1] AS top1_clicks,
        codes[2] AS top2, counts[2] AS top2_clicks
    FROM {EVENT_COUNTS} LEFT JOIN (
        SELECT usrid, list(s1 ORDER BY n DESC, s1) AS codes, list(n ORDER BY n DESC) AS counts
        FROM {CATEGORY_COUNTS} GROUP BY usrid
    ) USING (usrid)
"""

LONGEST_STREAK = f"""
    SELECT usrid, sum(n)::INT AS active_days, max(n)::INT AS longest_streak,
        max(n) / sum(n) AS streak_share
    FROM (
        SELECT usrid, count(*) AS n FROM (
            SELECT usrid, day - row_number() OVER (PARTITION BY usrid ORDER BY day) AS run
            FROM (SELECT DISTINCT usrid, day FROM {CLICKS})
        ) GROUP BY usrid, run
    ) GROUP BY usrid
"""

ACTIVITY_TIERS = f"""
    SELECT *, count(*) OVER (PARTITION BY tier) AS tier_users FROM (
        SELECT usrid, count(DISTINCT day)::INT AS active_days,
            CASE WHEN active_days < 2 THEN 1 WHEN active_days < 4 THEN 2 ELSE 3 END AS tier
        FROM {CLICKS} GROUP BY usrid
    )
"""

OVERDUE_DAYS = f"""
    SELECT usrid, recency_days, active_interval_days,
        recency_days - active_interval_days AS overdue_days
    FROM ({scalar_activity_sql("train_log")})
"""

BUCKETIZE_RECENCY = f"""
    SELECT usrid, recency_days,
        coalesce(recency_days < 7, false)::INT AS d_recency_1,
        coalesce(recency_days BETWEEN 7 AND 13, false)::INT AS d_recency_2,
        coalesce(recency_days BETWEEN 14 AND 20, false)::INT AS d_recency_3,
        coalesce(recency_days >= 21, false)::INT AS d_recency_4
    FROM train_agg LEFT JOIN ({OVERDUE_DAYS}) USING (usrid)
"""

LAST_CLICK_PER_USER = f"""
    SELECT usrid, occ_tim, count(*) OVER (PARTITION BY usrid, occ_tim) AS n_tied, evt_lbl, tch_typ
    FROM {CLICKS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY usrid ORDER BY occ_tim DESC, evt_lbl DESC NULLS LAST, tch_typ DESC NULLS LAST
    )
"""

ACTIVE_USERS_ONLY = f"""
    SELECT usrid, flag, n_events, ln(n_events) AS log_events
    FROM train_agg JOIN {EVENT_COUNTS} USING (usrid) LEFT JOIN train_flg USING (usrid)
"""

EXTENDED_ACTIVITY_FEATURES = f"""
    SELECT usrid, n_events, ln(n_events) AS log_events,
        COLUMNS('^click_hours_'), COLUMNS('^hourly_events_'), COLUMNS('^category_events_'),
        top1, top2, active_days, longest_streak, streak_share, tier, overdue_days
    FROM train_agg
    LEFT JOIN ({HOUR_BUCKET_SHARES}) USING (usrid)
    LEFT JOIN ({HOURLY_COUNT_STATS}) USING (usrid)
    LEFT JOIN ({CATEGORY_COUNT_STATS}) USING (usrid)
    LEFT JOIN ({TOP_CATEGORIES}) USING (usrid)
    LEFT JOIN ({LONGEST_STREAK}) USING (usrid)
    LEFT JOIN (SELECT usrid, tier FROM ({ACTIVITY_TIERS})) USING (usrid)
    LEFT JOIN ({OVERDUE_DAYS}) USING (usrid)
"""

ACTIVITY_BACKFILL = " UNION ALL ".join(
    f"""
    SELECT DATE '{as_of}' AS as_of, usrid, count(*) AS n_events,
        count(DISTINCT day)::INT AS active_days, min(age)::INT AS recency_days,
        avg((age <= 2)::INT) AS last_days_share, max(n) AS daily_events_max,
        avg(gap) AS gap_seconds_mean, max(gap) AS gap_seconds_max
    FROM (
        SELECT *, DATE '{as_of}' - occ_tim::DATE AS age,
            count(*) OVER (PARTITION BY usrid, day) AS n,
            {EPOCH_SECONDS} - lag({EPOCH_SECONDS}) OVER (PARTITION BY usrid ORDER BY occ_tim) AS gap
        FROM {CLICKS} WHERE occ_tim < DATE '{as_of}'
    ) GROUP BY usrid
    """
    for as_of in ("2018-03-08", "2018-03-15", "2018-03-22", "2018-03-29", "2018-04-01")
)

SESSION_FEATURES = f"""
    WITH paused AS (
        SELECT usrid, {EPOCH_SECONDS} AS second,
            {EPOCH_SECONDS} - lag({EPOCH_SECONDS}) OVER (PARTITION BY usrid ORDER BY occ_tim) AS pause
        FROM {CLICKS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY usrid ORDER BY second) AS visit
        FROM paused
    )
    SELECT usrid, count(*) AS n_sessions, avg(n) AS session_events_mean,
        max(n) AS session_events_max, avg(length) AS session_seconds_mean,
        max(length) AS session_seconds_max, avg((n = 1)::INT) AS single_click_share
    FROM (
        SELECT usrid, count(*) AS n, max(second) - min(second) AS length
        FROM numbered GROUP BY usrid, visit
    ) GROUP BY usrid
"""

MODULE_PURCHASE_RATES = f"""
    WITH folds AS (SELECT 'train' AS population, usrid, flag, fold FROM ({KFOLD_ASSIGN})),
    paths AS (
        SELECT population, usrid, evt_lbl, flag, coalesce(fold, 5) AS fold, count(*) AS n
        FROM (
            SELECT 'train' AS population, * FROM {CLICKS}
            UNION ALL SELECT 'test', * FROM {clicks_sql("test_log")}
        ) LEFT JOIN folds USING (population, usrid)
        WHERE evt_lbl != '' GROUP BY ALL
    ), rates AS (
        SELECT evt_lbl, fold, (
            SELECT (coalesce(sum(flag), 0) + 20 * p.prior) / (count(flag) + 20)
            FROM paths WHERE evt_lbl = p.evt_lbl AND fold != p.fold
        ) AS rate
        FROM (
            SELECT *, (SELECT avg(flag) FROM folds WHERE fold != own.fold) AS prior
            FROM (SELECT DISTINCT evt_lbl, fold FROM paths) own
        ) p
    )
    SELECT population, usrid, count(*) AS n_paths, min(rate) AS path_rate_min,
        sum(rate * n) / sum(n) AS path_rate_mean, max(rate) AS path_rate_max
    FROM paths JOIN rates USING (evt_lbl, fold) GROUP BY population, usrid
"""
