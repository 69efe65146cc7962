"""Date and time expressions on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcast.period import Period

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Weekday numbers, with Monday as 0.
WEDNESDAY = 2
SATURDAY = 5

# Default lookback window, in days before the prediction date.
RECENT_DAYS = 2

# Maps each of the six day parts to its inclusive hour range.
DAY_PARTS = {1: (8, 11), 2: (12, 15), 3: (16, 19), 4: (20, 23), 5: (4, 7), 6: (0, 3)}


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_period(timestamp: Column, period: Period) -> Column:
    """Check whether ``timestamp`` is in ``period``, using a range to allow predicate pushdown."""
    return (timestamp >= start_of_day(period.start)) & (
        timestamp < start_of_day(period.as_of)
    )


def day_number(day: Column, start: date) -> Column:
    """Return the day number of ``day``, counting ``start`` as day 1."""
    return F.datediff(day, date_literal(start)) + 1


def days_until(day: Column, as_of: date) -> Column:
    """Return the number of days from ``day`` to the prediction date (1 for the day before)."""
    return F.datediff(date_literal(as_of), day)


def seconds_since(timestamp: Column, start: date) -> Column:
    """Return whole wall-clock seconds since ``start``. ``timestamp`` must not precede it."""
    return (timestamp - start_of_day(start)).cast("long")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop fractional seconds, avoiding the time zone conversion that ``date_trunc`` applies."""
    return start_of_day(date.min) + seconds_since(timestamp, date.min).cast(
        "interval second"
    )


def is_weekend(day: Column) -> Column:
    """Return 1 if ``day`` is a Saturday or Sunday, else 0."""
    return (F.weekday(day) >= SATURDAY).cast("int")


def is_weekday(day: Column, weekday: int = WEDNESDAY) -> Column:
    """Return 1 if ``day`` falls on the given day of the week, else 0."""
    return (F.weekday(day) == weekday).cast("int")


def is_in_last_days(day: Column, as_of: date, n_days: int = RECENT_DAYS) -> Column:
    """Return 1 if ``day`` is within the ``n_days`` days before the prediction date, else 0."""
    return days_until(day, as_of).between(1, n_days).cast("int")


def day_part(hour: Column) -> Column:
    """Map ``hour`` to its day part number in ``DAY_PARTS``."""
    return F.coalesce(
        *[F.when(hour.between(*hours), part) for part, hours in DAY_PARTS.items()]
    )
