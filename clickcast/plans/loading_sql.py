"""DuckDB SQL that computes the expected output of the incremental load jobs from scratch."""

from __future__ import annotations

from clickcast.plans.activity_sql import EVENT_COUNTS, clicks_sql, scalar_activity_sql
from clickcast.plans.cleaning_sql import (
    CLEAN_LABEL_FILES,
    CLEAN_LOG_FILES,
    CLEAN_PROFILE_FILES,
)
from clickcast.plans.profiles_sql import TRAINING_PROFILES
from clickcast.schemas import ATTRIBUTES

_LATEST_PER_USER = "QUALIFY row_number() OVER (PARTITION BY usrid ORDER BY file_id DESC, line_no DESC) = 1"

CORRECTED_PROFILES = f"""
    WITH changes AS (
        SELECT usrid, {", ".join(ATTRIBUTES)}, file_id, line_no
        FROM ({CLEAN_PROFILE_FILES}) {_LATEST_PER_USER}
    )
    SELECT * FROM changes
    UNION ALL SELECT *, NULL, NULL FROM {TRAINING_PROFILES} ANTI JOIN changes USING (usrid)
"""

UPSERT_PROFILES = f"""
    SELECT * EXCLUDE (file_id, line_no),
        CASE WHEN usrid NOT IN (SELECT usrid FROM train_agg) THEN 'inserted'
             WHEN file_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome,
        file_id
    FROM ({CORRECTED_PROFILES})
"""

UPSERT_LABELS = f"""
    SELECT usrid, coalesce(later.flag, earlier.flag) AS flag, earlier.flag AS old_flag,
        CASE WHEN earlier.flag IS NULL THEN 'inserted'
             WHEN later.flag != earlier.flag THEN 'changed' ELSE 'kept' END AS outcome,
        file_id
    FROM train_flg earlier FULL JOIN (FROM ({CLEAN_LABEL_FILES}) {_LATEST_PER_USER}) later USING (usrid)
"""

_ALL_CLICKS = f"""(
    SELECT *, NULL AS file_id FROM train_log WHERE usrid IS NOT NULL AND occ_tim IS NOT NULL
    UNION ALL SELECT usrid, evt_lbl, occ_tim, tch_typ, file_id FROM ({CLEAN_LOG_FILES})
)"""

LOAD_LOG_WITH_RESTART = f"""
    SELECT occ_tim::DATE AS click_date, count(*) - count(file_id) AS n_initial,
        count(file_id) AS n_appended, count(DISTINCT usrid) AS n_users,
        count(DISTINCT file_id) AS n_files
    FROM {_ALL_CLICKS} GROUP BY click_date
"""

REFRESH_FEATURES_WITH_LATE_CLICKS = f"""
    SELECT * EXCLUDE (late), coalesce(late, 0) AS n_late,
        CASE WHEN late IS NULL THEN 'kept'
             WHEN usrid IN (SELECT usrid FROM {EVENT_COUNTS}) THEN 'updated'
             ELSE 'inserted' END AS outcome
    FROM ({scalar_activity_sql(_ALL_CLICKS)}) LEFT JOIN (
        SELECT usrid, count(*) AS late FROM {clicks_sql(f"({CLEAN_LOG_FILES})")} GROUP BY usrid
    ) USING (usrid)
"""

REFRESH_TRAINING_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(file_id) AS n_delivered FROM ({sql})"
    for name, sql in [
        ("train_log", _ALL_CLICKS),
        ("train_agg", CORRECTED_PROFILES),
        ("train_flg", UPSERT_LABELS),
    ]
)
