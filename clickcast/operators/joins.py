"""Join and union helpers for per-user tables, including skew-resistant joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.runtime import collect_bounded

# Minimum fraction of all rows for a key to count as hot. This allows at most 10,000 hot keys.
HOT_SHARE = 0.0001
# Row limit for broadcasting a table of keys or other narrow, fixed-width rows.
MAX_BROADCAST_ROWS = 1_000_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. It should be cheap to count."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes :func:`is_broadcastable`.

    Adaptive query execution would only choose a broadcast after starting to shuffle the other side.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_tag(
    tables: Mapping[str, DataFrame], tag_col: str = "population"
) -> DataFrame:
    """Union tables, prepending a column that identifies each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()
    )


def left_join_by_user(users: DataFrame, *user_dfs: DataFrame) -> DataFrame:
    """Left-join ``users`` to tables with one row per user. Unmatched users get nulls."""
    return reduce(lambda acc, df: acc.join(df, "usrid", "left"), user_dfs, users)


def join_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join users to their labels, keeping known buyers (``flag`` 1) and non-buyers (0)."""
    return users.join(labels.filter("flag IN (0, 1)"), "usrid")


def with_group_totals(
    df: DataFrame, group_col: str, n_groups: int, **exprs: str
) -> DataFrame:
    """Add the per-group sums of integer ``exprs`` to each row, for a few groups numbered from 0.

    Avoids a window function, which would process each group in a single task.
    """
    sums = df.groupBy(group_col).agg(
        *[F.expr(f"sum({sql}) AS {name}") for name, sql in exprs.items()]
    )
    by_group = {
        row[group_col]: row
        for row in collect_bounded(sums, n_groups, f"values of {group_col}")
    }
    for name in exprs:
        totals = F.lit(
            [by_group[n][name] if n in by_group else 0 for n in range(n_groups)]
        )
        df = df.withColumn(name, totals[F.col(group_col)].cast("long"))
    return df


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str, salt: Column
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one narrow row per key, handling key skew.

    ``count_col`` is the lookup column holding each key's row count. Hot keys use a broadcast join.
    Rows that matched a hot key or have a null key are salted with ``salt``, which spreads them
    across partitions in the join that handles the remaining keys.
    """
    keys = list(keys)
    value_cols = [name for name in lookup.columns if name not in keys]
    payload = F.struct(*value_cols)
    n_rows = lookup.agg(F.sum(count_col)).scalar()
    hot_df = lookup.filter(F.col(count_col) >= HOT_SHARE * n_rows).select(
        *keys, payload.alias("hot")
    )
    # Hash the keys: Catalyst would fold a constant out of the join key, dropping the salt too.
    key_hash = F.hash(*keys)
    cold_df = lookup.select(*keys, key_hash.alias("salt"), payload.alias("cold"))
    needs_lookup = F.expr(
        " AND ".join(["hot IS NULL", *[f"{key} IS NOT NULL" for key in keys]])
    )
    return (
        df.join(F.broadcast(hot_df), keys, "left")
        .withColumn("salt", F.when(needs_lookup, key_hash).otherwise(F.hash(salt)))
        .join(cold_df, [*keys, "salt"], "left")
        .selectExpr(
            *df.columns,
            *[f"coalesce(hot, cold).{name} AS {name}" for name in value_cols],
        )
    )


def deduplicate_keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lasting: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order_by`` (nulls sort first).

    Columns in ``lasting`` instead take their maximum value across all rows for the key.
    """
    latest_cols = [name for name in df.columns if name not in (*key, *lasting)]
    latest = F.expr(
        f"max_by(struct({', '.join(latest_cols)}), struct({', '.join(order_by)})) AS kept"
    )
    return (
        df.groupBy(*key)
        .agg(latest, *[F.max(name).alias(name) for name in lasting])
        .selectExpr(
            *[f"kept.{name}" if name in latest_cols else name for name in df.columns]
        )
    )
