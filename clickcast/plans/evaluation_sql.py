"""DuckDB SQL equivalents of the evaluation and blending jobs."""

from __future__ import annotations

from clickcast.plans.activity_sql import CLICKS
from clickcast.plans.sampling_sql import KFOLD_ASSIGN

SCORES = "(SELECT DISTINCT * FROM outside_scores WHERE isfinite(rst))"
LABELLED_SCORES = (
    f"(SELECT * FROM {SCORES} JOIN train_flg USING (usrid) WHERE flag IN (0, 1))"
)


def metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build a subquery of counts, mean score, RMSE and AUC per group.

    AUC is computed from the sum of the positive class's mid-ranks (Mann-Whitney U).
    """
    return f"""(
        SELECT {group_by}, count(*) AS n_users, sum(flag)::BIGINT AS n_positives, avg(rst) AS mean_rst,
            (sum(flag * mid_rank) - n_positives * (n_positives + 1) / 2)
                / nullif(n_positives * (n_users - n_positives), 0) AS auc,
            sqrt(avg((rst - flag) * (rst - flag))) AS rmse
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
            FROM {scores_sql} WINDOW by_score AS (PARTITION BY {group_by} ORDER BY rst)
        ) GROUP BY {group_by}
    )"""


EVALUATE_SCORES = (
    f"SELECT * EXCLUDE (mean_rst) FROM {metrics_sql(LABELLED_SCORES, 'model_name')}"
)

_SCORES_WITH_FOLDS = f"(SELECT * FROM {SCORES} JOIN ({KFOLD_ASSIGN}) USING (usrid))"

AUC_BY_FOLD = f"""
    SELECT * EXCLUDE (mean_rst, rmse), avg(auc) OVER (PARTITION BY model_name) AS mean_auc
    FROM {metrics_sql(_SCORES_WITH_FOLDS, "model_name, fold")}
"""

_SCORES_WITH_CLICK_FLAG = f"""(
    SELECT *, usrid IN (SELECT usrid FROM {CLICKS}) AS has_clicks FROM {LABELLED_SCORES}
)"""

AUC_BY_ACTIVITY = f"SELECT * EXCLUDE (rmse) FROM {metrics_sql(_SCORES_WITH_CLICK_FLAG, 'model_name, has_clicks')}"

LIFT_BY_SCORE_BAND = f"""
    SELECT model_name, band, count(*) AS n_users, sum(flag)::BIGINT AS n_positives,
        min(rst) AS min_rst, avg(rst) AS mean_rst, avg(flag) AS purchase_rate,
        avg(flag) / nullif(max(overall_rate), 0) AS lift, max(reached) AS buyers_reached
    FROM (
        SELECT *, (10 * (rank() OVER best_first - 1) // count(*) OVER model + 1)::INT AS band,
            avg(flag) OVER model AS overall_rate,
            sum(flag) OVER best_first / nullif(sum(flag) OVER model, 0) AS reached
        FROM {LABELLED_SCORES}
        WINDOW model AS (PARTITION BY model_name), best_first AS (model ORDER BY rst DESC)
    ) GROUP BY model_name, band
"""

EARLY_STOPPING = """
    WITH RECURSIVE curves AS MATERIALIZED (
        SELECT DISTINCT * FROM outside_curves WHERE isfinite(auc) AND round_no BETWEEN 1 AND 10000
    ), leaders AS (
        SELECT run_id, fold, min(round_no) AS round_no, arg_min(auc, round_no) AS auc
        FROM curves GROUP BY run_id, fold
        UNION ALL
        SELECT run_id, fold, min(later.round_no), arg_min(later.auc, later.round_no)
        FROM leaders JOIN curves later USING (run_id, fold)
        WHERE later.round_no - leaders.round_no BETWEEN 1 AND 200 AND later.auc > leaders.auc
        GROUP BY run_id, fold
    ), best AS (
        SELECT run_id, fold, max(round_no) AS best_round, max(auc) AS best_auc
        FROM leaders GROUP BY run_id, fold
    )
    SELECT run_id, fold, best_round, best_auc, last_round - best_round >= 200 AS stopped,
        floor(avg(best_round) OVER (PARTITION BY run_id))::INT AS refit_rounds,
        avg(best_auc) OVER (PARTITION BY run_id) AS mean_auc
    FROM best JOIN (SELECT run_id, fold, max(round_no) AS last_round FROM curves GROUP BY ALL)
    USING (run_id, fold)
"""

BLEND_SCORES = f"""
    SELECT usrid, count(*)::INT AS n_models, sum(weight * rst) / sum(weight) AS rst
    FROM {SCORES}
    JOIN (VALUES ('tree_a', 0.6), ('tree_b', 0.4)) weights (model_name, weight) USING (model_name)
    GROUP BY usrid
"""

BLEND_BY_RANK = f"""
    SELECT usrid, count(*)::INT AS n_models, avg(relative_rank) AS rst FROM (
        SELECT usrid, cume_dist() OVER (PARTITION BY model_name ORDER BY rst) AS relative_rank
        FROM {SCORES}
    ) GROUP BY usrid
"""

_CANDIDATE_BLENDS = f"""(
    SELECT tenths_a, flag, round((tenths_a * a + (10 - tenths_a) * b) / 10, 9) AS rst FROM (
        SELECT unnest(range(11)) AS tenths_a, flag, one.rst AS a, other.rst AS b
        FROM {LABELLED_SCORES} one JOIN {SCORES} other USING (usrid)
        WHERE one.model_name = 'tree_a' AND other.model_name = 'tree_b'
    )
)"""

BLEND_WEIGHT_SEARCH = f"""
    SELECT tenths_a::INT AS tenths_a, coalesce(n_users, 0) AS n_users, auc,
        auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, tenths_a) = 1 AS is_best
    FROM range(11) steps (tenths_a) LEFT JOIN {metrics_sql(_CANDIDATE_BLENDS, "tenths_a")} USING (tenths_a)
"""
