"""Parsers for module paths and raw text fields. Malformed input is parsed as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for user IDs, click timestamps and decimal numbers.
USER_ID_PATTERN = r"\A[0-9]{1,18}\z"
CLICK_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def module_path(path: Column, levels: int = 3) -> Column:
    """Return up to the first ``levels`` codes of a module path such as ``57-2774-4390``."""
    return F.slice(F.split(path, "-", levels + 1), 1, levels)


def module_code(path: Column, level: int) -> Column:
    """Return the code at the 1-based ``level`` of a module path, or null if empty or missing."""
    if level == 1:
        return null_if_empty(F.substring_index(path, "-", 1))
    return null_if_empty(F.get(F.split(path, "-"), level - 1))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def split_tsv_line(line: Column) -> Column:
    """Split a line on tabs after stripping at most one trailing carriage return."""
    stripped = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return F.split(stripped, "\t")


def parse_user_id(text: Column) -> Column:
    """Parse a user ID of 1 to 18 ASCII digits."""
    return F.when(text.rlike(USER_ID_PATTERN), text.try_cast("long"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(CLICK_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """Parse a purchase label of ``0`` or ``1``."""
    return F.when(text.isin("0", "1"), text.try_cast("int"))


def parse_numbers(texts: Column) -> Column:
    """Parse an array of decimal strings as finite doubles, allowing surrounding spaces."""
    numbers = F.transform(
        texts, lambda text: F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )
    return F.transform(numbers, lambda number: F.when(F.abs(number) < math.inf, number))
