"""Shared test assertions, query plan helpers and brute-force reference implementations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clickcast.schemas import TABLES


@dataclass(frozen=True)
class JobResult:
    """The query plan, result table and input and output directories of a completed job."""

    plan: str
    table: pa.Table
    data_dir: str
    out_dir: Path

    @property
    def frame(self) -> pd.DataFrame:
        """The result as a pandas DataFrame."""
        return self.table.to_pandas()


def get_explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, omitting initial plans replaced by AQE."""
    df.collect()
    nodes, skip_indent = [], math.inf
    for line in get_explain_plan(df).splitlines():
        node = line.lstrip(" :+-")
        if (indent := len(line) - len(node)) < skip_indent:
            skip_indent = indent if node == "== Initial Plan ==" else math.inf
            nodes.append(node)
    return "\n".join(nodes)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic sort order."""
    rows = zip(
        *[column.to_pylist() for column in _to_arrow(table).columns], strict=True
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same rows, in any order, within floating-point tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the reference query."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute AUC by comparing every positive (buyer) with every negative (non-buyer)."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    u_statistic = (positives > negatives).sum() + (positives == negatives).sum() / 2
    return float(u_statistic / (positives.size * negatives.size))
