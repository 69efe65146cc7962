"""DuckDB SQL that computes the expected output of the streaming jobs in a single batch."""

from __future__ import annotations

from clickcast.plans.activity_sql import DAILY_COUNTS, scalar_activity_sql
from clickcast.plans.cleaning_sql import CLEAN_LOG_COLUMNS
from clickcast.plans.loading_sql import CORRECTED_PROFILES

STREAM_CLEAN_LOG = f"""
    SELECT {CLEAN_LOG_COLUMNS} FROM train_log WHERE usrid IS NOT NULL AND occ_tim IS NOT NULL
"""

STREAM_DAILY_COUNTS = DAILY_COUNTS

STREAM_ACTIVITY_FEATURES = scalar_activity_sql("train_log")

STREAM_PROFILE_UPSERTS = CORRECTED_PROFILES
