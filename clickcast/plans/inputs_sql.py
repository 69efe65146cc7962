"""DuckDB SQL equivalents of the model input jobs."""

from __future__ import annotations

from clickcast.operators import features
from clickcast.plans.activity_sql import ACTIVITY_FEATURES, CLICKS
from clickcast.plans.profiles_sql import ENCODE_PROFILES, MERGE_RANK_AND_RAW
from clickcast.plans.sampling_sql import LABELLED_USERS
from clickcast.schemas import NUMERIC

BUILD_MODEL_INPUT = f"""
    SELECT * FROM ({ENCODE_PROFILES}) LEFT JOIN ({ACTIVITY_FEATURES}) USING (population, usrid)
"""

MERGE_ALL_FEATURES = f"""
    SELECT * FROM (
        SELECT population, usrid, list(feature_value ORDER BY feature_name) AS profile_values
        FROM ({MERGE_RANK_AND_RAW}) GROUP BY population, usrid
    ) LEFT JOIN ({ACTIVITY_FEATURES}) USING (population, usrid)
"""

LABELLED_INPUT = f"""(
    SELECT * FROM ({BUILD_MODEL_INPUT}) JOIN {LABELLED_USERS} USING (usrid)
    WHERE population = 'train'
)"""

TRAINING_MATRIX = f"""
    SELECT usrid, flag,
        greatest(1, count(*) OVER () / count(*) OVER (PARTITION BY flag) - 1) AS weight,
        list_transform(
            [{", ".join(NUMERIC)}] || (v2_hot || v4_hot || v5_hot)::DOUBLE[]
            || [{", ".join(features.ACTIVITY_FEATURES)}]
            || list_resize(coalesce(l1_counts, []), n_modules)::DOUBLE[],
            lambda feature: coalesce(feature, -999)
        ) AS features
    FROM (SELECT *, (SELECT count(DISTINCT s1) FROM {CLICKS}) AS n_modules FROM {LABELLED_INPUT})
"""
