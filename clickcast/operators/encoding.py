"""One-hot and count encodings that are consistent between training and scoring."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.numeric import (
    typed_array,
    bucketize,
    double_sql,
    finite_or_null,
)
from clickcast.functions.text import module_code
from clickcast.operators.cleaning import filter_clicks
from clickcast.period import Period
from clickcast.runtime import collect_bounded
from clickcast.schemas import CATEGORICAL

# Every vocabulary entry becomes a column, so exceeding this limit is treated as an input error.
# The limit can be overridden in the Spark session config.
MAX_VOCABULARY = 10_000
MAX_VOCABULARY_SETTING = "spark.clickcast.maxVocabulary"


@dataclass(frozen=True)
class Vocabulary:
    """The sorted category values and level-1 module codes that the training users have."""

    categories: Mapping[str, Sequence[float]] = field(default_factory=dict)
    modules: Sequence[str] = ()

    def indicators_of(self, attribute: str) -> dict[str, float]:
        """Map indicator columns to values, e.g. ``v5_2`` to the second-lowest value of ``v5``."""
        indexed_values = enumerate(self.categories[attribute], start=1)
        return {f"{attribute}_{index}": value for index, value in indexed_values}

    @property
    def indicator_columns(self) -> list[str]:
        """The indicator column names for all categorical attributes."""
        return [
            name
            for attribute in self.categories
            for name in self.indicators_of(attribute)
        ]

    @property
    def module_columns(self) -> dict[str, str]:
        """A mapping from count column name to module code."""
        return {module_column(code): code for code in self.modules}


def module_column(code: str) -> str:
    """Return the count column name for a level-1 module code.

    Spark column names are case-insensitive and treat dots as field separators, so any character
    other than a digit or lowercase letter is escaped as its hex code point. For example, ``Promo``
    becomes ``l1__50_romo``, which does not collide with ``l1_promo``.
    """
    return "l1_" + re.sub("[^0-9a-z]", lambda match: f"_{ord(match[0]):x}_", code)


def _max_vocabulary(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_VOCABULARY_SETTING, str(MAX_VOCABULARY)))


def learn_categories(
    profiles: DataFrame, attributes: Sequence[str] = CATEGORICAL
) -> dict[str, list[float]]:
    """Return the distinct finite values of each categorical attribute in ascending order."""
    values = profiles.unpivot([], list(attributes), "attribute", "value")
    distinct_values = values.filter(finite_or_null("value").isNotNull()).distinct()
    rows = collect_bounded(
        distinct_values, _max_vocabulary(profiles), "category values"
    )
    return {
        name: sorted(row.value for row in rows if row.attribute == name)
        for name in attributes
    }


def learn_modules(log: DataFrame, period: Period) -> list[str]:
    """Return the distinct level-1 module codes clicked in the period, sorted by code point."""
    codes = filter_clicks(log, period).select(
        module_code(F.col("evt_lbl"), 1).alias("code")
    )
    rows = collect_bounded(
        codes.dropna().distinct(), _max_vocabulary(log), "level-1 module codes"
    )
    return sorted(row.code for row in rows)


def one_hot(profiles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace categorical attributes with one-hot columns; null or unseen values are all zeros."""
    indicators = [
        f"int({attribute} <=> {double_sql(value)}) AS {name}"
        for attribute in vocabulary.categories
        for name, value in vocabulary.indicators_of(attribute).items()
    ]
    return profiles.selectExpr("*", *indicators).drop(*vocabulary.categories)


def bucket_indicators(
    df: DataFrame, column: str, edges: Sequence[float], prefix: str
) -> DataFrame:
    """Add one-hot columns ``<prefix>_1``, ... for ``column``'s buckets; nulls are all zeros."""
    bucket = bucketize(F.col(column), edges)
    bucket_ids = range(1, len(edges) + 2)
    return df.withColumns(
        {f"{prefix}_{n}": bucket.eqNullSafe(n).cast("int") for n in bucket_ids}
    )


def normalize_module_counts(users: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Divide each module count column by the user's total click count."""
    return users.withColumns(
        {c: F.expr(f"{c} / n_events") for c in vocabulary.module_columns}
    )


def index_encode_modules(
    users: DataFrame, columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Replace level-1 codes with their 1-based vocabulary index, or 0 for unseen codes."""
    codes = F.lit(list(vocabulary.modules)).cast("array<string>")
    return users.withColumns(
        {name: F.array_position(codes, F.col(name)) for name in columns}
    )


def pack_columns(
    df: DataFrame, columns: Sequence[str], output_col: str, element_type: str
) -> DataFrame:
    """Replace ``columns`` with one array column so that the schema does not depend on the data."""
    return df.withColumn(output_col, typed_array(columns, element_type)).drop(*columns)


def pack_indicators(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack each attribute's indicator columns into an array column such as ``v5_hot``."""
    for attribute in vocabulary.categories:
        df = pack_columns(
            df, list(vocabulary.indicators_of(attribute)), f"{attribute}_hot", "int"
        )
    return df


def pack_module_counts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack the module count columns into ``l1_counts``, which is null for users with no clicks."""
    packed = pack_columns(df, list(vocabulary.module_columns), "l1_counts", "bigint")
    return packed.withColumn(
        "l1_counts", F.expr("IF(n_events IS NULL, NULL, l1_counts)")
    )
