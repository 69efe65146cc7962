"""DuckDB SQL equivalents of the exact data profiling jobs."""

from __future__ import annotations

from collections.abc import Sequence

from clickcast.operators.features import SCALAR_FEATURES
from clickcast.plans.activity_sql import clicks_sql
from clickcast.plans.inputs_sql import BUILD_MODEL_INPUT
from clickcast.plans.profiles_sql import PROFILES, TRAINING_PROFILES
from clickcast.schemas import ATTRIBUTES, CATEGORICAL, POPULATIONS


def unpivot_sql(table: str, columns: Sequence[str], *id_columns: str) -> str:
    """Return a subquery that unpivots numeric ``columns`` of ``table`` into ``name`` and ``x``."""
    unnest_exprs = (
        f"unnest({list(columns)}) AS name",
        f"unnest([{', '.join(columns)}]) AS x",
    )
    return f"(SELECT {', '.join([*id_columns, *unnest_exprs])} FROM {table})"


def names(columns: Sequence[str]) -> str:
    """Return a subquery with one ``name`` row for each of ``columns``."""
    return f"(SELECT unnest({list(columns)}) AS name)"


DESCRIBE_PROFILES = f"""
    SELECT name AS column_name, count(x) AS n_values, count(usrid) - count(x) AS n_missing,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max_value
    FROM {names(ATTRIBUTES)} LEFT JOIN {unpivot_sql(TRAINING_PROFILES, ATTRIBUTES, "usrid")} USING (name)
    GROUP BY name
"""

_AS_TEXT = {
    "usrid": "usrid::VARCHAR",
    "evt_lbl": "evt_lbl",
    "occ_tim": "strftime(occ_tim, '%Y-%m-%d %H:%M:%S')",
    "tch_typ": "tch_typ",
}

DESCRIBE_LOG_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{population}' AS population, '{name}' AS column_name, count(x) AS n_values,
        count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
        first(x ORDER BY n DESC, x) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {text_expr} AS x, count(x) OVER (PARTITION BY x) AS n FROM {population}_log)
    """ for population in POPULATIONS for name, text_expr in _AS_TEXT.items())

APPROX_FREQUENT_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS column_value,
        (sum(count(*)) OVER ())::BIGINT AS n_values, count(*) AS n_rows
    FROM train_log WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY 100 * n_rows >= n_values
    """ for name in ("usrid", "evt_lbl", "tch_typ"))

VALUE_COUNTS = f"""
    SELECT name AS column_name, x + 0 AS column_value, count(*) AS n_users,
        count(*) OVER (PARTITION BY name) AS n_distinct
    FROM {unpivot_sql(TRAINING_PROFILES, ATTRIBUTES)} WHERE x IS NOT NULL GROUP BY name, x
"""

VOCABULARY_MISMATCH = f"""
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY code, s1))::INT AS place, code, s1,
        count(DISTINCT usrid) FILTER (population = 'train') AS n_train,
        count(DISTINCT usrid) FILTER (population = 'test') AS n_test,
        CASE WHEN count(DISTINCT population) = 2 THEN 'both' ELSE min(population) END AS found_in
    FROM (
        SELECT population, usrid, name AS column_name, x + 0 AS code, NULL AS s1
        FROM {unpivot_sql(PROFILES, CATEGORICAL, "population", "usrid")}
        UNION ALL SELECT 'train', usrid, 's1', NULL, s1 FROM {clicks_sql("train_log")}
        UNION ALL SELECT 'test', usrid, 's1', NULL, s1 FROM {clicks_sql("test_log")}
    ) WHERE code IS NOT NULL OR s1 IS NOT NULL GROUP BY column_name, code, s1
"""

_MOMENTS = ", ".join(f"""
    count(x) FILTER (population = '{name}') AS {name}_n,
    count(*) FILTER (population = '{name}' AND x IS NULL) AS {name}_missing,
    avg(x) FILTER (population = '{name}') AS {name}_mean,
    stddev_samp(x) FILTER (population = '{name}') AS {name}_std
    """ for name in POPULATIONS)

COMPARE_POPULATIONS = f"""
    SELECT name AS feature_name, {_MOMENTS}
    FROM {names(SCALAR_FEATURES)}
    LEFT JOIN {unpivot_sql(f"({BUILD_MODEL_INPUT})", SCALAR_FEATURES, "population")} USING (name)
    GROUP BY name
"""

_CUMULATIVE_SHARES = [f"""
    count(*) FILTER (population = '{name}') OVER (PARTITION BY name ORDER BY value)
        / nullif(count(*) FILTER (population = '{name}') OVER (PARTITION BY name), 0)
    """ for name in POPULATIONS]

FEATURE_DRIFT = f"""
    SELECT name AS feature_name, max(gap) AS ks_distance,
        2 * exp(
            -2 * ks_distance * ks_distance / count(*)
            * count(*) FILTER (population = 'train') * count(*) FILTER (population = 'test')
        ) < 0.001 AS has_drifted
    FROM (
        SELECT name, population, abs({" - ".join(_CUMULATIVE_SHARES)}) AS gap FROM (
            SELECT *, coalesce(round(x, 6), -999) AS value
            FROM {unpivot_sql(f"({BUILD_MODEL_INPUT})", SCALAR_FEATURES, "population")}
        )
    ) GROUP BY name
"""

ROBOT_ACCOUNTS = " UNION ALL ".join(f"""
    SELECT '{population}' AS population, usrid, sum(n)::BIGINT AS n_events,
        sum(n_hours)::BIGINT AS active_hours, count(*) FILTER (n_hours >= 20) AS sleepless_days
    FROM (
        SELECT usrid, count(*) AS n, count(DISTINCT hour(occ_tim)) AS n_hours
        FROM {clicks_sql(f"{population}_log")} GROUP BY usrid, day
    ) GROUP BY usrid HAVING sleepless_days > 0
    """ for population in POPULATIONS)
