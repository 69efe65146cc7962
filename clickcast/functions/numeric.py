"""Numeric expressions and aggregates.

Helpers ending in ``_sql`` return SQL strings. They are meant for projections of dozens to thousands
of columns, which Spark parses far faster than it builds them from ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_STATS = ("min", "mean", "max", "median", "std")


def double_sql(value: float | None) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_literal(value: float | None) -> Column:
    """Return a double literal, or a typed null if ``value`` is ``None``."""
    return F.expr(double_sql(value))


def doubles_sql(values: Iterable[float]) -> str:
    """Return SQL for a constant, non-empty array of doubles that round-trips ``values`` exactly.

    The values are encoded as one string, so they parse as a single token regardless of length.
    """
    text = " ".join(repr(float(value)) for value in values)
    return f"CAST(split('{text}', ' ') AS array<double>)"


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expression`` with null."""
    return f"CASE WHEN abs({expression}) < double('Infinity') THEN {expression} END"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return F.expr(finite_or_null_sql(col_name))


def round_half_up(col_name: str, decimals: int) -> Column:
    """Round a column half away from zero, using arithmetic that is far cheaper than ``round``."""
    scaled = f"abs({col_name}) * 1e{decimals}"
    rounded = f"signum({col_name}) * floor({scaled} + 0.5D) / 1e{decimals}"
    return F.expr(f"IF({scaled} < {2**52}, {rounded}, {col_name})")


def typed_array(expressions: Iterable[str], element_type: str = "double") -> Column:
    """Build a typed array from zero or more SQL expressions."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bucket index of ``value``. Buckets include their lower edge."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(
            f"Bucket edges must be given in ascending order, not as {edges}"
        )
    return sum(((value >= edge).cast("int") for edge in edges), F.lit(1))


def count_stat_columns(prefix: str) -> list[str]:
    """Return the output column names of :func:`count_stats`."""
    return [f"{prefix}_{statistic}" for statistic in COUNT_STATS]


def count_stats(
    count_col: str, prefix: str, bounded: bool, median: str | None = None
) -> list[Column]:
    """Build summary aggregates for a count column. A single value has a standard deviation of 0.

    If group sizes are ``bounded``, such as days per user, the median is taken from a sorted array.
    This is much faster than Spark's built-in median, which scales to any group size because it
    stores each distinct count only once. If the rows already contain a precomputed median, pass
    the aggregate expression that selects it as ``median``.
    """
    middle_indices = (f"(count({count_col}) - 1) div 2", f"count({count_col}) div 2")
    middle_sum = " + ".join(
        f"get(sort_array(collect_list({count_col})), int({i}))" for i in middle_indices
    )
    aggregates = (
        f"min({count_col})",
        f"avg({count_col})",
        f"max({count_col})",
        median or (f"({middle_sum}) / 2" if bounded else f"median({count_col})"),
        f"IF(count({count_col}) = 1, 0D, stddev_samp({count_col}))",
    )
    named_aggregates = zip(aggregates, count_stat_columns(prefix), strict=True)
    return [F.expr(f"{aggregate} AS {alias}") for aggregate, alias in named_aggregates]


def sample_std(col_name: str) -> Column:
    """Build a sample standard deviation aggregate that is exactly 0 when all values are equal."""
    return F.expr(
        f"IF(count({col_name}) > 1 AND min({col_name}) = max({col_name}), 0D, stddev_samp({col_name}))"
    )


def std_from_sums(n: str, total: str, sum_squares: str) -> Column:
    """Compute the sample standard deviation of ``n`` integers from their sum and sum of squares.

    The sum of squares is first centred on the floored mean in integer arithmetic, which avoids
    precision loss for large, nearly equal values.
    """
    floor_mean = f"({total} div {n})"
    remainder = f"({total} % {n})"
    squared_deviations = f"{sum_squares} - {floor_mean} * ({total} + {remainder}) - {remainder} * {remainder} / {n}"
    return F.expr(
        f"CASE WHEN {n} > 1 THEN sqrt(({squared_deviations}) / ({n} - 1)) END"
    )


def pearson_corr(value: str, label: str) -> Column:
    """Build a Pearson correlation aggregate over the rows where ``value`` is not null.

    The result is null if either column is constant over those rows.
    """
    paired_label = f"CASE WHEN {value} IS NOT NULL THEN {label} END"
    has_variance = (
        f"min({value}) < max({value}) AND min({paired_label}) < max({paired_label})"
    )
    corr = f"try_divide(covar_pop({value}, {label}), stddev_pop({value}) * stddev_pop({paired_label}))"
    return F.expr(f"CASE WHEN {has_variance} THEN nanvl({corr}, NULL) END")
