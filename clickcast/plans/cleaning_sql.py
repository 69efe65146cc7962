"""DuckDB SQL equivalents of the cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from clickcast.schemas import ATTRIBUTES, LOG, POPULATIONS, PROFILES

IN_MARCH = "occ_tim >= TIMESTAMP '2018-03-01' AND occ_tim < TIMESTAMP '2018-04-01'"

CLEAN_LOG_COLUMNS = """
    usrid, evt_lbl,
    nullif(string_split(evt_lbl, '-')[1], '') AS s1,
    nullif(string_split(evt_lbl, '-')[2], '') AS s2,
    nullif(string_split(evt_lbl, '-')[3], '') AS s3,
    day(occ_tim)::INT AS day,
    (isodow(occ_tim) >= 6)::INT AS is_weekend,
    (isodow(occ_tim) = 3)::INT AS is_wednesday,
    occ_tim, tch_typ
"""


def _split_fields_sql(table: str) -> str:
    fields_expr = r"string_split(regexp_replace(line, '\r$', ''), chr(9))"
    return f"SELECT DISTINCT file_id, line_no, {fields_expr} AS fields FROM {table}"


def _parse_by_header_sql(table: str, columns: Sequence[str]) -> str:
    header_checks = [
        f"len(list_filter(h.fields, lambda f: f = '{name.upper()}')) = 1"
        for name in columns
    ]
    field_exprs = [
        f"b.fields[list_position(h.fields, '{name.upper()}')] AS {name}"
        for name in columns
    ]
    return f"""
        SELECT b.file_id, b.line_no, {", ".join(field_exprs)},
            CASE WHEN ({" AND ".join(header_checks)}) IS NOT TRUE THEN 'bad_header'
                 WHEN len(b.fields) < len(h.fields) THEN 'short'
                 WHEN NOT regexp_full_match(usrid, '[0-9]{{1,18}}') THEN 'bad_id' END AS reason
        FROM ({_split_fields_sql(table)}) b
        LEFT JOIN ({_split_fields_sql(table)}) h ON h.file_id = b.file_id AND h.line_no = 1
        WHERE b.line_no > 1
    """


def _parse_number_sql(column: str) -> str:
    number_pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    trimmed = f"trim({column}, ' ')"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trimmed}, {number_pattern}) AND isfinite({value}) THEN {value} END"


VALIDATED_CLICK_LINES = f"""
    SELECT * REPLACE (coalesce(reason, CASE WHEN (
        strftime(try_strptime(occ_tim, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = occ_tim
        AND length(occ_tim) = 19 AND occ_tim >= '0001'
    ) IS NOT TRUE THEN 'bad_value' END) AS reason)
    FROM ({_parse_by_header_sql("log_lines", LOG.names)})
"""

VALIDATED_PROFILE_LINES = _parse_by_header_sql("agg_lines", PROFILES.names)

VALIDATED_LABEL_LINES = f"""
    SELECT file_id, line_no, trim(fields[1], ' ') AS usrid, trim(fields[-1], ' ') AS flag,
        CASE WHEN len(fields) < 2 THEN 'short'
             WHEN NOT regexp_full_match(usrid, '[0-9]{{1,18}}') THEN 'bad_id'
             WHEN flag NOT IN ('0', '1') THEN 'bad_value' END AS reason
    FROM ({_split_fields_sql("flg_lines")}) WHERE line_no > 1
"""

CLEAN_LOG_FILES = f"""
    SELECT file_id, line_no, {CLEAN_LOG_COLUMNS} FROM (
        SELECT file_id, line_no, TRY_CAST(usrid AS BIGINT) AS usrid, nullif(evt_lbl, '') AS evt_lbl,
            TRY_CAST(occ_tim AS TIMESTAMP) AS occ_tim, nullif(tch_typ, '') AS tch_typ
        FROM ({VALIDATED_CLICK_LINES}) WHERE reason IS NULL
    )
"""

CLEAN_PROFILE_FILES = f"""
    SELECT file_id, line_no, TRY_CAST(usrid AS BIGINT) AS usrid,
        {", ".join(f"{_parse_number_sql(f't.{name}')} AS {name}" for name in ATTRIBUTES)},
        ({" + ".join(f"(t.{n} != '' AND {_parse_number_sql(f't.{n}')} IS NULL)::INT" for n in ATTRIBUTES)})
            AS n_bad
    FROM ({VALIDATED_PROFILE_LINES}) t WHERE reason IS NULL
"""

CLEAN_LABEL_FILES = f"""
    SELECT file_id, line_no, TRY_CAST(usrid AS BIGINT) AS usrid, TRY_CAST(flag AS INT) AS flag
    FROM ({VALIDATED_LABEL_LINES}) WHERE reason IS NULL
"""

CLEAN_BOTH_LOGS = " UNION ALL ".join(
    f"SELECT '{name}' AS population, {CLEAN_LOG_COLUMNS} FROM {name}_log"
    for name in POPULATIONS
)

AUDIT_DELIVERED_FILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, file_id, any_value(n_resent) AS n_resent,
        count(line_no) AS n_lines,
        count(*) FILTER (reason = 'bad_header') AS n_bad_header,
        count(*) FILTER (reason = 'short') AS n_short,
        count(*) FILTER (reason = 'bad_id') AS n_bad_id,
        count(*) FILTER (reason = 'bad_value') AS n_bad_value,
        count(line_no) FILTER (reason IS NULL) AS n_accepted
    FROM (SELECT file_id, count(*) - count(DISTINCT line_no) AS n_resent FROM {table} GROUP BY ALL)
    LEFT JOIN ({validation_sql}) USING (file_id)
    GROUP BY file_id
    """
    for table, validation_sql in [
        ("log_lines", VALIDATED_CLICK_LINES),
        ("agg_lines", VALIDATED_PROFILE_LINES),
        ("flg_lines", VALIDATED_LABEL_LINES),
    ]
)

_INCOMPLETE = " OR ".join(f"isfinite({name}) IS NOT TRUE" for name in ATTRIBUTES)
_LEVELS = "string_split(evt_lbl, '-')"
_LOG_CHECKS = {
    "no_user": "usrid IS NULL",
    "no_time": "occ_tim IS NULL",
    "outside_month": f"NOT ({IN_MARCH})",
    "bad_label": f"evt_lbl IS NULL OR len({_LEVELS}) != 3 OR list_contains({_LEVELS}, '')",
    "repeated": "row_number() OVER (PARTITION BY usrid, evt_lbl, occ_tim, tch_typ) > 1",
}
_CHECKS = [
    *[(f"{name}_log", *check) for name in POPULATIONS for check in _LOG_CHECKS.items()],
    (
        "train_log",
        "no_profile",
        "usrid IS NOT NULL AND usrid NOT IN (SELECT usrid FROM train_agg)",
    ),
    (
        "test_log",
        "no_profile",
        "usrid IS NOT NULL AND usrid NOT IN (SELECT usrid FROM test_agg)",
    ),
    ("train_agg", "missing_value", _INCOMPLETE),
    ("test_agg", "missing_value", _INCOMPLETE),
    ("train_agg", "no_flag", "usrid NOT IN (SELECT usrid FROM train_flg)"),
    ("test_agg", "also_in_train", "usrid IN (SELECT usrid FROM train_agg)"),
    ("train_flg", "no_profile", "usrid NOT IN (SELECT usrid FROM train_agg)"),
    ("train_flg", "bad_flag", "flag NOT IN (0, 1)"),
]

CHECK_INPUT_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows,
        count(*) FILTER (failed) AS n_failed
    FROM (SELECT {condition} AS failed FROM {table})
    """ for table, check, condition in _CHECKS)
