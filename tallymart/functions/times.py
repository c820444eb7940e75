"""Arithmetic on timezone-naive UTC timestamps.

Spark's `date_trunc`, `unix_micros` and `timestamp_diff` convert through the session time zone,
which shifts timestamps in a daylight-saving gap. These helpers are independent of that setting.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from `start`'s month through `end`'s month."""
    indexes = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in indexes]


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def interval_literal(length: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL {length // MICROSECOND} MICROSECONDS")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), interval_literal(MICROSECOND)
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`s."""
    return micros_between(start, end) / (unit // MICROSECOND)


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned tumbling window of length `step`."""
    remainder = F.pmod(
        micros_between(timestamp_literal(EPOCH), ts), F.lit(step // MICROSECOND)
    )
    return _to_column(ts) - interval_literal(MICROSECOND) * remainder


def time_steps(start: Column | str, step: timedelta, count: Column | int) -> Column:
    """Return an array of `count` timestamps from `start`, `step` apart. `step` may be negative."""
    indexes = F.sequence(F.lit(0), F.lit(count) - 1)
    return F.transform(
        indexes, lambda index: _to_column(start) + interval_literal(step) * index
    )


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of `ts`."""
    return _to_column(ts).cast("date")


def midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of `day`."""
    return _to_column(day).cast("timestamp_ntz")


def ceil_to_date(ts: Column | str) -> Column:
    """Round `ts` up to a date. A timestamp at exactly midnight keeps its date."""
    return day_of(_to_column(ts) + interval_literal(DAY - MICROSECOND))


def month_of(ts: Column | str) -> Column:
    """Truncate `ts` to the first day of its month."""
    return F.trunc(day_of(ts), "month")


def date_key(ts: Column | str) -> Column:
    """Return the date dimension key for `ts` as a yyyyMMdd string."""
    day = day_of(ts)
    numeric_key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.lpad(numeric_key.cast("string"), 8, "0")


def month_key(ts: Column | str) -> Column:
    """Return the month of `ts` as a yyyyMM string."""
    return F.substring(date_key(ts), 1, 6)
