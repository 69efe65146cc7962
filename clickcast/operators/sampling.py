"""Exact-size samples, holdout sets and cross-validation folds of labelled users.

Users are ordered by id, or by a seeded hash of the id for random sampling. Only this key is sorted;
the few resulting split boundaries become a predicate on the original table. Assignment therefore
depends only on the set of users and the seed, and is deterministic across task retries.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.ordering import running_totals

N_FOLDS = 5
HOLDOUT_SHARE = 0.2
HOLDOUT_SEED = 100
NEGATIVE_SHARE = 0.6
NEGATIVE_SEED = 2018


def _order(seed: int | None) -> Column:
    """Return a unique sort key per user. xxHash64 is collision-free on a single 64-bit id."""
    return F.col("usrid") if seed is None else F.xxhash64(F.lit(seed), "usrid")


def _rank_within_strata(
    users: DataFrame, sort_key: Column, stratum: Column
) -> DataFrame:
    keys = users.select(
        stratum.alias("stratum"), sort_key.alias("key"), F.lit(1).alias("n_rows")
    )
    return running_totals(keys, ["stratum"], ["key"])


def _is_in_first_fraction(
    users: DataFrame, sort_key: Column, fraction: float, round_up: bool
) -> Column:
    """Build a predicate for the first ``fraction`` of users, rounded up or to the nearest user."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies from 0 to 1, but got {fraction}")
    numer, denom = Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    size_sql = (
        f"(n_total * {numer} + {denom - 1 if round_up else denom // 2}) div {denom}"
    )
    boundaries = (
        _rank_within_strata(users, sort_key, F.lit(0))
        .filter(f"n_so_far = {size_sql}")
        .collect()
    )
    return sort_key <= boundaries[0].key if boundaries else F.lit(False)


def with_holdout(
    users: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int | None = HOLDOUT_SEED
) -> DataFrame:
    """Flag a fraction of users (rounded up) as ``held_out``: random if seeded, else lowest ids."""
    return users.withColumn(
        "held_out", _is_in_first_fraction(users, _order(seed), fraction, round_up=True)
    )


def with_negative_sample(
    users: DataFrame, fraction: float = NEGATIVE_SHARE, seed: int = NEGATIVE_SEED
) -> DataFrame:
    """Flag all positives and a random fraction of the negatives as ``kept``."""
    is_sampled = _is_in_first_fraction(
        users.filter("flag = 0"), _order(seed), fraction, round_up=False
    )
    return users.withColumn("kept", (F.col("flag") == 1) | is_sampled)


def with_folds(
    users: DataFrame,
    k: int = N_FOLDS,
    seed: int | None = None,
    stratified: bool = False,
) -> DataFrame:
    """Add a 0-based ``fold`` that splits users into ``k`` folds by id, or randomly if seeded.

    If the count is not divisible by ``k``, the first folds get one extra user. With ``stratified``,
    positives and negatives are each split this way separately.
    """
    if k < 2:
        raise ValueError(f"Validation needs two folds or more, but got {k}")
    sort_key = _order(seed)
    stratum = F.col("flag") if stratified else F.lit(0)
    start_ranks = [
        f"1 + {n} * (n_total div {k}) + least({n}, n_total % {k})" for n in range(1, k)
    ]
    boundaries = (
        _rank_within_strata(users, sort_key, stratum)
        .filter(f"n_so_far IN ({', '.join(start_ranks)})")
        .collect()
    )
    increments = (
        ((stratum == row.stratum) & (sort_key >= row.key)).cast("int")
        for row in boundaries
    )
    return users.withColumn("fold", sum(increments, F.lit(0)))


def class_weight(users: DataFrame) -> Column:
    """Return a weight column that gives both ``flag`` classes in ``users`` equal total weight."""
    sizes = dict(users.groupBy("flag").count().collect())
    weights = [
        max(sizes.values()) / sizes[flag] if flag in sizes else 1.0 for flag in (0, 1)
    ]
    return F.when(F.col("flag") == 1, weights[1]).otherwise(weights[0])
