"""The observation period: the date range of clicks used for a prediction."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to the prediction date ``as_of`` (exclusive)."""

    start: date
    as_of: date

    def __post_init__(self) -> None:
        if self.as_of <= self.start:
            raise ValueError(
                f"The prediction day {self.as_of} must follow the start {self.start}"
            )

    @property
    def days(self) -> int:
        """The length of the period in days."""
        return (self.as_of - self.start).days

    def weekly_cut_offs(self) -> list[date]:
        """Return the date after each full week of the period, ending with the prediction date."""
        day_offsets = range(7, self.days, 7)
        return [*[self.start + timedelta(offset) for offset in day_offsets], self.as_of]


MARCH_2018 = Period(start=date(2018, 3, 1), as_of=date(2018, 4, 1))
APRIL_2018 = Period(start=date(2018, 4, 1), as_of=date(2018, 5, 1))
