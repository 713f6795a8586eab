"""Epoch arithmetic and the inclusive reporting range.

Storage days (`day`, `hour`) are epoch seconds at a UTC midnight; activity times
(`event_time`, `last_active`) are epoch milliseconds. Dates are derived with exact
integer arithmetic so the session time zone never changes a result.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
DAY_MILLIS = 86_400_000

_EPOCH = _dt.date(1970, 1, 1)


def _as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def epoch_seconds(value: str | _dt.date) -> int:
    """Epoch seconds of the UTC midnight that begins a date."""
    return (_as_date(value) - _EPOCH).days * DAY_SECONDS


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates [start, end].

    `start_s` and `end_s` are the epoch seconds of the midnights that begin the
    first and the last day; `after_s` is the midnight after the last day.
    """

    start: _dt.date
    end: _dt.date

    @classmethod
    def of(cls, start: str | _dt.date, end: str | _dt.date) -> "DateRange":
        rng = cls(_as_date(start), _as_date(end))
        if rng.end < rng.start:
            raise ValueError(f"range ends before it starts: {rng.start} .. {rng.end}")
        return rng

    @property
    def start_s(self) -> int:
        return epoch_seconds(self.start)

    @property
    def end_s(self) -> int:
        return epoch_seconds(self.end)

    @property
    def after_s(self) -> int:
        return self.end_s + DAY_SECONDS

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def dates(self) -> list[_dt.date]:
        return [self.start + _dt.timedelta(days=i) for i in range(self.n_days)]

    def label(self) -> str:
        return f"{self.start.isoformat()}_{self.end.isoformat()}"


DEFAULT_RANGE = DateRange.of("2023-05-01", "2023-05-31")
ALL_DAYS = DateRange.of("1970-01-01", "9999-12-30")


def as_range(rng: DateRange | tuple | None) -> DateRange:
    """Accept a DateRange, a (start, end) pair or None (the default month)."""
    if rng is None:
        return DEFAULT_RANGE
    if isinstance(rng, DateRange):
        return rng
    start, end = rng
    return DateRange.of(start, end)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def day_number_of_seconds(c: Column | str) -> Column:
    return floor_div(c, DAY_SECONDS)


def day_number_of_millis(c: Column | str) -> Column:
    return floor_div(c, DAY_MILLIS)


def date_of_seconds(c: Column | str) -> Column:
    """UTC date of epoch seconds."""
    return F.date_from_unix_date(day_number_of_seconds(c).cast("int"))


def date_of_millis(c: Column | str) -> Column:
    """UTC date of epoch milliseconds."""
    return F.date_from_unix_date(day_number_of_millis(c).cast("int"))


def midnight_of_millis(c: Column | str) -> Column:
    """Epoch seconds of the UTC midnight that begins the day of epoch milliseconds."""
    return day_number_of_millis(c) * F.lit(DAY_SECONDS)


def seconds_of_date(c: Column | str) -> Column:
    """Epoch seconds of the UTC midnight of a date column."""
    return F.unix_date(_col(c)).cast("long") * F.lit(DAY_SECONDS)


# DuckDB text for checks: the UTC date of epoch seconds / milliseconds columns.
def date_of_seconds_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({col}) / 86400) AS INTEGER))"


def date_of_millis_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({col}) / 86400000) AS INTEGER))"
