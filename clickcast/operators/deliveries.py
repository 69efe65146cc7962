"""Parsers for incoming TSV files, represented as rows of ``file_id``, ``line_no``, ``line``.

Each parser skips the header and returns one row per deduplicated line. ``reason`` is null for
accepted lines. For rejected lines it holds the rejection reason, and ``line`` retains the raw text
for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions import text
from clickcast.operators.joins import is_broadcastable
from clickcast.runtime import checkpoint
from clickcast.schemas import ATTRIBUTES, LOG, PROFILES

# Rejection reasons in priority order. Only the first match is reported.
REJECTION_REASONS = ("bad_header", "short", "bad_id", "bad_value")

LINES_PER_CHUNK = 100_000


def join_by_file(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Join lines to a materialized table with one row per file, avoiding skew from large files.

    If ``files`` is too large to broadcast, the join key is salted with a chunk number.
    """
    if is_broadcastable(files):
        return lines.join(F.broadcast(files), "file_id", how)
    chunked = lines.withColumn("chunk", F.expr(f"line_no div {LINES_PER_CHUNK}"))
    file_chunks = chunked.select("file_id", "chunk").distinct().join(files, "file_id")
    return chunked.join(file_chunks, ["file_id", "chunk"], how).drop("chunk")


def _get_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1").distinct()


def _extract_fields_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``texts``, the raw values of ``columns``, located by their uppercase header names."""
    names_sql = "array(" + ", ".join(f"'{name.upper()}'" for name in columns) + ")"
    headers = (
        lines.filter("line_no = 1")
        .distinct()
        .select("file_id", text.split_tsv_line(F.col("line")).alias("header"))
        .filter(
            f"forall({names_sql}, title -> size(filter(header, field -> field = title)) = 1)"
        )
        .selectExpr(
            "file_id",
            "size(header) AS width",
            f"transform({names_sql}, title -> int(array_position(header, title)) - 1) AS positions",
        )
    )
    return (
        join_by_file(_get_data_lines(lines), checkpoint(headers), "left")
        .withColumn("fields", text.split_tsv_line(F.col("line")))
        .withColumn(
            "texts", F.expr("transform(positions, position -> get(fields, position))")
        )
    )


def _with_rejection_reason(
    parsed: DataFrame, columns: Sequence[str], bad_value: Column
) -> DataFrame:
    conditions = (
        F.isnull("width"),
        F.size("fields") < F.col("width"),
        F.isnull("usrid"),
        bad_value,
    )
    reason = F.coalesce(*map(F.when, conditions, REJECTION_REASONS))
    return parsed.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        *columns,
    )


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Parse click files, rejecting lines without a valid user ID and timestamp."""
    user_id, label, timestamp, touch_type = (
        F.col("texts")[index] for index in range(len(LOG))
    )
    clicks = _extract_fields_by_header(lines, LOG.names).withColumns(
        {
            "usrid": text.parse_user_id(user_id),
            "evt_lbl": text.null_if_empty(label),
            "occ_tim": text.parse_timestamp(timestamp),
            "tch_typ": text.null_if_empty(touch_type),
        }
    )
    return _with_rejection_reason(clicks, LOG.names, bad_value=F.isnull("occ_tim"))


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse profile files. Each line requires a user ID; ``n_bad`` counts its malformed numbers."""
    attributes = F.slice("texts", 2, len(ATTRIBUTES))
    n_bad = F.size(F.array_remove(attributes, "")) - F.size(F.array_compact("numbers"))
    profiles = (
        _extract_fields_by_header(lines, PROFILES.names)
        .withColumn("numbers", text.parse_numbers(attributes))
        .withColumns({"usrid": text.parse_user_id(F.col("texts")[0]), "n_bad": n_bad})
    )
    value_exprs = [
        f"numbers[{index}] AS {name}" for index, name in enumerate(ATTRIBUTES)
    ]
    return _with_rejection_reason(
        profiles, ["usrid", *value_exprs, "n_bad"], bad_value=F.lit(False)
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse label files by position (user ID first, flag last), ignoring the header."""
    labels = (
        _get_data_lines(lines)
        .withColumn("fields", text.split_tsv_line(F.col("line")))
        .withColumns(
            {
                "width": F.lit(2),
                "usrid": text.parse_user_id(F.trim(F.element_at("fields", 1))),
                "flag": text.parse_flag(F.trim(F.element_at("fields", -1))),
            }
        )
    )
    return _with_rejection_reason(labels, ["usrid", "flag"], bad_value=F.isnull("flag"))


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed values of accepted lines with their source file and line number."""
    return parsed.filter("reason IS NULL").drop("reason", "line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reasons."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )


def audit_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the duplicate, rejected (by reason) and accepted lines in each file."""
    duplicate_counts = lines.groupBy("file_id").agg(
        F.expr("count(*) - count(DISTINCT line_no) AS n_resent")
    )
    status_counts = parsed.groupBy("file_id").agg(
        F.expr("count(*) AS n_lines"),
        *[
            F.expr(f"count_if(reason = '{reason}') AS n_{reason}")
            for reason in REJECTION_REASONS
        ],
        F.expr("count_if(reason IS NULL) AS n_accepted"),
    )
    return duplicate_counts.join(status_counts, "file_id", "left").fillna(0)
