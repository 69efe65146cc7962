"""DuckDB SQL equivalent of the k-fold assignment job."""

LABELLED_USERS = """
    (SELECT usrid, flag FROM train_agg JOIN train_flg USING (usrid) WHERE flag IN (0, 1))
"""

KFOLD_ASSIGN = f"""
    SELECT *, count(*) OVER (PARTITION BY fold) AS fold_size,
        (sum(flag) OVER (PARTITION BY fold))::BIGINT AS fold_positives
    FROM (SELECT *, (ntile(5) OVER (ORDER BY usrid) - 1)::INT AS fold FROM {LABELLED_USERS})
"""
