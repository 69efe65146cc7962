"""Lookup joins that tolerate heavily skewed join keys.

The lookup table's ``n_rows`` column holds the row count per key, which is free to compute when the
table is aggregated from those rows. It is used only for load balancing and never affects results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.joins import is_broadcastable
from clickcast.runtime import create_small_df

ROWS_PER_PART = 10_000
# Keys outside the top N by frequency hold too small a share of the rows to need salting.
MAX_HOT_KEYS = 10_000


def row_count() -> Column:
    """Return the aggregate expression for a lookup table's ``n_rows`` column."""
    return F.count("*").alias("n_rows")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join ``df`` to a materialised ``lookup``, dropping its ``n_rows``.

    Rows with a hot key are salted by a hash of their content, so task retries are deterministic.
    The key's lookup rows are replicated per salt value; they may be wide and need not be unique.
    Pass ``counts`` with the keys and their ``n_rows`` if ``lookup`` lacks that column.
    """
    key_hash = F.xxhash64(*keys)
    counts = lookup if counts is None else counts
    hot_keys = counts.filter(F.col("n_rows") > ROWS_PER_PART).orderBy(F.desc("n_rows"))
    salt_counts = dict(
        hot_keys.select(key_hash, F.ceil(F.col("n_rows") / ROWS_PER_PART)).take(
            MAX_HOT_KEYS
        )
    )
    lookup = lookup.drop("n_rows")
    if not salt_counts:
        return df.join(lookup, keys, how)
    salt_counts_df = F.broadcast(
        create_small_df(
            df.sparkSession, salt_counts.items(), "hot_key long, n_parts long"
        )
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.join(salt_counts_df, key_hash == F.col("hot_key"), "left").drop(
            "hot_key"
        )
        return joined.fillna(1, "n_parts")

    salted = with_salt_count(df).withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), "n_parts")
    )
    replicated = with_salt_count(lookup).withColumn(
        "part", F.expr("explode(sequence(0L, n_parts - 1))")
    )
    return (
        salted.drop("n_parts")
        .join(replicated.drop("n_parts"), [*keys, "part"], how)
        .drop("part")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table by broadcast if it is small enough, else by :func:`join_salted`."""
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup.drop("n_rows")), keys, how)
    return join_salted(df, lookup, keys, how)
