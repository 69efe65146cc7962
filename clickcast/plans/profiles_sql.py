"""DuckDB SQL equivalents of the profile jobs."""

from __future__ import annotations

from clickcast.schemas import ATTRIBUTES, CATEGORICAL, NUMERIC, POPULATIONS

_FINITE = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in ATTRIBUTES
)
_BY_POPULATION = [
    f"SELECT '{p}' AS population, usrid, {_FINITE} FROM {p}_agg" for p in POPULATIONS
]

PROFILES = f"({' UNION ALL '.join(_BY_POPULATION)})"
TRAINING_PROFILES = f"(SELECT usrid, {_FINITE} FROM train_agg)"


def _vocabulary_sql(name: str) -> str:
    values_expr = f"coalesce(list(DISTINCT {name} ORDER BY {name}), [])"
    return (
        f"(SELECT {values_expr} FROM train_agg WHERE isfinite({name})) AS {name}_values"
    )


_WITH_VOCABULARIES = (
    f"(SELECT *, {', '.join(map(_vocabulary_sql, CATEGORICAL))} FROM {PROFILES})"
)
_INDICATORS = ", ".join(
    f"list_transform({name}_values, lambda v: coalesce(v = {name}, false)::INT) AS {name}_hot"
    for name in CATEGORICAL
)
_RANKS = ", ".join(
    f"CASE WHEN {name} IS NOT NULL"
    f" THEN count({name}) OVER (PARTITION BY population ORDER BY {name}) END AS r{name}"
    for name in NUMERIC
)

ENCODE_PROFILES = f"""
    SELECT population, usrid, {", ".join(NUMERIC)}, {_INDICATORS} FROM {_WITH_VOCABULARIES}
"""

RANK_PROFILES = (
    f"SELECT population, usrid, {_RANKS}, {_INDICATORS} FROM {_WITH_VOCABULARIES}"
)

_SCALARS = [*[f"r{name}" for name in NUMERIC], "v1", *ATTRIBUTES[6:]]
_NAMES = [
    f"list_transform({name}_hot, lambda v, k: '{name}_' || k)" for name in CATEGORICAL
]
_VALUES = [f"{name}_hot::DOUBLE[]" for name in CATEGORICAL]

MERGE_RANK_AND_RAW = f"""
    WITH candidates AS MATERIALIZED (
        SELECT population, usrid,
            unnest({_SCALARS} || {" || ".join(_NAMES)}) AS feature_name,
            unnest([{", ".join(_SCALARS)}] || {" || ".join(_VALUES)}) AS feature_value
        FROM ({RANK_PROFILES}) JOIN {PROFILES} USING (population, usrid)
    )
    SELECT * FROM candidates WHERE feature_name NOT IN (
        SELECT feature_name FROM outside_importance
        WHERE list_name = 'rank' AND feature_name IN (SELECT feature_name FROM candidates)
        ORDER BY score, feature_name LIMIT 20
    )
"""

FILL_MEAN = f"""
    SELECT usrid, {", ".join(f"coalesce(p.{n}, avg(p.{n}) OVER ()) AS {n}" for n in NUMERIC)},
        {" + ".join(f"(p.{name} IS NULL)::INT" for name in NUMERIC)} AS n_missing
    FROM {TRAINING_PROFILES} p
"""
