"""DuckDB SQL equivalents of the univariate feature screening jobs."""

from __future__ import annotations

from clickcast.operators.features import SCALAR_FEATURES
from clickcast.plans.activity_sql import (
    ACTIVITY_TIERS,
    BUCKETIZE_RECENCY,
    CATEGORY_COUNTS,
    EVENT_COUNTS,
)
from clickcast.plans.evaluation_sql import metrics_sql
from clickcast.plans.exploring_sql import unpivot_sql, names
from clickcast.plans.inputs_sql import LABELLED_INPUT
from clickcast.plans.sampling_sql import LABELLED_USERS


def _pearson_sql(expr: str) -> str:
    has_variance = f"count(DISTINCT {expr}) > 1 AND count(DISTINCT flag) > 1"
    return f"CASE WHEN {has_variance} THEN corr({expr}, flag) END"


def most_correlated(table: str, k: int) -> str:
    """Return SQL for the top ``k`` ``name`` values by absolute correlation of ``x`` with ``flag``."""
    return f"""
        SELECT name AS feature_name,
            (row_number() OVER (ORDER BY round(abs(pearson_r), 9) DESC, name))::INT AS place,
            n_users, pearson_r
        FROM (
            SELECT name, count(*) AS n_users, {_pearson_sql("x")} AS pearson_r
            FROM {table} WHERE x IS NOT NULL GROUP BY name
        ) WHERE pearson_r IS NOT NULL QUALIFY place <= {k}
    """


_VALUES = unpivot_sql(LABELLED_INPUT, SCALAR_FEATURES, "flag")

CORRELATION_TOP_K = most_correlated(_VALUES, 20)

SINGLE_FEATURE_AUC = f"""
    WITH scored AS MATERIALIZED (SELECT *, coalesce(round(x, 6), -999) AS rst FROM {_VALUES})
    SELECT name AS feature_name, coalesce(n_missing, 0) AS n_missing, auc
    FROM {names(SCALAR_FEATURES)}
    LEFT JOIN {metrics_sql("scored", "name")} USING (name)
    LEFT JOIN (SELECT name, count(*) - count(x) AS n_missing FROM scored GROUP BY name) USING (name)
"""

COUNTS_VERSUS_SHARES = f"""
    WITH users AS (SELECT * FROM {LABELLED_USERS} JOIN {EVENT_COUNTS} USING (usrid)),
    counts AS (SELECT * FROM {CATEGORY_COUNTS} SEMI JOIN users USING (usrid))
    SELECT s1, count(n) AS n_clickers, {_pearson_sql("coalesce(n, 0)")} AS r_count,
        {_pearson_sql("coalesce(n, 0) / n_events")} AS r_share
    FROM (SELECT *, unnest((SELECT list(DISTINCT s1) FROM counts)) AS s1 FROM users)
    LEFT JOIN counts USING (usrid, s1)
    GROUP BY s1
"""

PURCHASE_RATE_BY_SEGMENT = f"""
    SELECT d_recency_1 + 2 * d_recency_2 + 3 * d_recency_3 + 4 * d_recency_4 AS recency_bucket,
        coalesce(tier, 0) AS tier, count(*) AS n_users, sum(flag)::BIGINT AS n_positives,
        sum(flag) / count(*) AS purchase_rate
    FROM {LABELLED_USERS} JOIN ({BUCKETIZE_RECENCY}) USING (usrid)
    LEFT JOIN ({ACTIVITY_TIERS}) USING (usrid)
    GROUP BY 1, 2
"""
