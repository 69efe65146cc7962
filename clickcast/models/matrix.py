"""Feature vectors for training and scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.numeric import typed_array
from clickcast.operators.joins import MAX_BROADCAST_ROWS, join_labels
from clickcast.runtime import checkpoint
from clickcast.schemas import MISSING

# Training scans the data once per tree level, so tasks must be large enough to amortize their
# startup cost. A small table gets a few small tasks; a large one as many full tasks as it needs.
MIN_USERS_PER_TASK = 10_000
MAX_USERS_PER_TASK = 250_000
MAX_SMALL_TASKS = 8
# Session config key that overrides ``MAX_USERS_PER_TASK``, to spread training over more cores.
USERS_PER_TASK_CONF = "spark.clickcast.usersPerTask"


def feature_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, with ``MISSING`` for null and non-finite values."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in columns)
    values = typed_array(
        f"coalesce(double({name}), {MISSING})" for name in quoted_names
    )
    # A check per column would make the generated method too large for the JVM to compile. Lambdas
    # are interpreted, so only rows with non-finite values use one. Spark orders NaN as the largest.
    sanitized = F.transform(
        values, lambda x: F.when(F.abs(x) < math.inf, x).otherwise(float(MISSING))
    )
    all_finite = F.greatest(F.array_max(values), -F.array_min(values)) < math.inf
    return F.when(all_finite, values).otherwise(sanitized)


def with_features(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column used as model input."""
    return users.withColumn("features", array_to_vector(feature_array(columns)))


def build_training_set(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Join users to labels and checkpoint them in a deterministic order for repeated fits.

    MLlib samples rows by position, so a fixed order makes training reproducible, even after
    executor loss or a restart on a cluster of a different size.
    """
    n_users = labels.count()
    n_small_tasks = min(MAX_SMALL_TASKS, math.ceil(n_users / MIN_USERS_PER_TASK))
    users_per_task = int(
        users.sparkSession.conf.get(USERS_PER_TASK_CONF, str(MAX_USERS_PER_TASK))
    )
    n_partitions = max(2, n_small_tasks, math.ceil(n_users / users_per_task))
    # Spark estimates any vector at a few bytes, so without a hint it would broadcast the features.
    labels = labels.hint("broadcast" if n_users <= MAX_BROADCAST_ROWS else "merge")
    train_df = join_labels(users, labels).repartition(n_partitions, "usrid")
    return checkpoint(train_df.sortWithinPartitions("usrid"))


def build_training_vectors(
    users: DataFrame, labels: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Run :func:`build_training_set` on ``columns`` as ``features``, plus any ``extra_exprs``."""
    vectors = with_features(users, columns).selectExpr(
        "usrid", *extra_exprs, "features"
    )
    return build_training_set(vectors, labels)


def max_concurrent_fits(users: DataFrame) -> int:
    """Return how many models to fit concurrently on the checkpointed ``users``.

    Each fit caches its own binned copy of the data in executor memory. Once the cores are
    saturated, more fits only spill those copies to disk, where every tree level must reread them.
    """
    two_wave_capacity = (
        2 * users.sparkSession.sparkContext.defaultParallelism * MAX_USERS_PER_TASK
    )
    return math.ceil(two_wave_capacity / max(users.count(), 1))
