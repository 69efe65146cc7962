"""Data cleaning for click logs, profiles and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.clock import in_period, is_weekday, is_weekend
from clickcast.functions.numeric import double_sql, finite_or_null, finite_or_null_sql
from clickcast.functions.text import module_code
from clickcast.period import Period
from clickcast.schemas import ATTRIBUTES, LOG


def clean_log(log: DataFrame) -> DataFrame:
    """Add the three module levels and the calendar flags to every row of a log.

    Columns outside the log schema, such as source metadata, are preserved and placed first.
    """
    label = F.col("evt_lbl")
    click_date = F.col("occ_tim").cast("date")
    return log.select(
        *[name for name in log.columns if name not in LOG.names],
        "usrid",
        "evt_lbl",
        *[module_code(label, level).alias(f"s{level}") for level in (1, 2, 3)],
        F.dayofmonth(click_date).alias("day"),
        is_weekend(click_date).alias("is_weekend"),
        is_weekday(click_date).alias("is_wednesday"),
        "occ_tim",
        "tch_typ",
    )


def filter_clicks(log: DataFrame, period: Period) -> DataFrame:
    """Filter to rows with a non-null user ID and a timestamp within the period."""
    return log.filter(F.col("usrid").isNotNull() & in_period(F.col("occ_tim"), period))


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null so that missing values are represented consistently."""
    clean_exprs = {name: f"{finite_or_null_sql(name)} AS {name}" for name in ATTRIBUTES}
    return profiles.selectExpr(
        *[clean_exprs.get(name, name) for name in profiles.columns]
    )


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column mean and count them per row in ``n_missing``."""
    cleaned = df.withColumns({name: finite_or_null(name) for name in columns})
    means = cleaned.selectExpr(*[f"avg({name}) AS {name}" for name in columns]).first()
    imputed = {
        name: F.expr(f"coalesce({name}, {double_sql(means[name])})") for name in columns
    }
    n_missing = F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))
    return cleaned.withColumns({**imputed, "n_missing": n_missing})
