"""Document keys and helpers for joining operator results back to documents.

A document is a row with ``doc_id`` and ``text``. Operators that compare documents key on both, so
duplicate rows count as one document and get the same result, while rows that share only an id stay
distinct. Rows with a null id sort last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.storage import stored
from clickcast.operators.joins import is_broadcastable

DOC_KEY = ["doc_id", "text_key"]
NULL_ID_SENTINEL = 2**63 - 1

# A word is a run of anything but ASCII whitespace, matching Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOC_KEY`` columns from a document row."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), F.xxhash64("text").alias("text_key")]


def restore_null_id(id_col: str) -> Column:
    """Convert ``NULL_ID_SENTINEL`` in an id column back to null."""
    return F.nullif(F.col(id_col), F.lit(NULL_ID_SENTINEL))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    output_col: str,
    how: str = "left",
    are_many: bool = False,
) -> DataFrame:
    """Add each document's distinct ``findings`` as the sorted array ``output_col``; null if none.

    A finding is a small, fixed-width row that includes ``DOC_KEY``. Findings are broadcast when
    small enough, to avoid shuffling the texts. Set ``are_many`` for findings that are too numerous
    in any real corpus, to use a shuffle join without materialising and counting them first.
    """
    findings = findings if are_many else stored(findings)
    values = F.struct(*[column for column in findings.columns if column not in DOC_KEY])
    grouped = findings.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set(values)).alias("items")
    )
    grouped = grouped.select(F.struct("*").alias(output_col))
    conditions = [
        key == F.col(output_col)[field]
        for key, field in zip(key_columns(), DOC_KEY, strict=True)
    ]
    if not are_many and is_broadcastable(findings):
        grouped = F.broadcast(grouped)
    return docs.join(grouped, conditions, how).withColumn(
        output_col, F.col(output_col)["items"]
    )
