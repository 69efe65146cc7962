"""DuckDB SQL equivalents of the feature cross jobs."""

from __future__ import annotations

from itertools import combinations

from clickcast.plans.exploring_sql import unpivot_sql, names
from clickcast.plans.profiles_sql import PROFILES
from clickcast.plans.sampling_sql import LABELLED_USERS
from clickcast.plans.screening_sql import most_correlated
from clickcast.schemas import ATTRIBUTES, NUMERIC, POPULATIONS

_FORMULAS = {
    f"{a}_{operation}_{b}": formula
    for a, b in combinations(NUMERIC, 2)
    for operation, formula in [
        ("add", f"{a} + {b}"),
        ("sub", f"{a} - {b}"),
        ("mul", f"{a} * {b}"),
        ("div", f"{a} / nullif({b}, 0)"),
    ]
}

CROSSES = f"""(
    SELECT population, usrid, name, CASE WHEN isfinite(x) THEN x END AS x FROM (
        SELECT population, usrid, unnest({list(_FORMULAS)}) AS name,
            unnest([{", ".join(_FORMULAS.values())}]) AS x
        FROM {PROFILES}
    )
)"""


def _top_features_sql(k: int) -> str:
    return f"""(
        FROM (FROM {CROSSES} UNION ALL FROM {unpivot_sql(PROFILES, NUMERIC, "population", "usrid")})
        JOIN (
            SELECT name, (row_number() OVER (ORDER BY score DESC, name))::INT AS place
            FROM outside_importance JOIN {names([*NUMERIC, *_FORMULAS])} ON name = feature_name
            WHERE list_name = 'cross' QUALIFY place <= {k}
        ) USING (name)
    )"""


FEATURE_CROSSES = f"""
    SELECT population, name AS feature_name, coalesce(n_values, 0) AS n_values,
        min_value, max_value, mean_value
    FROM (SELECT unnest({list(POPULATIONS)}) AS population, name FROM {names(list(_FORMULAS))})
    LEFT JOIN (
        SELECT population, name, count(x) AS n_values,
            min(x) + 0 AS min_value, max(x) + 0 AS max_value, avg(x) AS mean_value
        FROM {CROSSES} GROUP BY population, name
    ) USING (population, name)
"""

SELECT_TOP_CROSSES = f"""
    SELECT population, usrid, name AS feature_name, place, x AS feature_value
    FROM {_top_features_sql(30)}
"""

_BASE = ["v1", *ATTRIBUTES[5:]]

BASE_PLUS_TOP_FEATURES = f"""
    SELECT population, usrid, {", ".join(_BASE)},
        coalesce(len(added), 0)::INT AS n_added, coalesce(added, []) AS added_values
    FROM {PROFILES} LEFT JOIN (
        SELECT population, usrid, list(x ORDER BY place) AS added
        FROM {_top_features_sql(100)} WHERE NOT list_contains({_BASE}, name) GROUP BY population, usrid
    ) USING (population, usrid)
"""

CROSS_CORRELATION_SCREEN = most_correlated(
    f"(SELECT * FROM {CROSSES} JOIN {LABELLED_USERS} USING (usrid) WHERE population = 'train')",
    100,
)
