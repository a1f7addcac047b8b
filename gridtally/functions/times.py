"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


_MICROS_PER_HOUR = to_micros(timedelta(hours=1))
_MICROS_PER_DAY = to_micros(timedelta(days=1))
_EPOCH = date(1970, 1, 1)


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(ts_col, _MICROS_PER_DAY)} div {_MICROS_PER_DAY}))"
    )


def utc_hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros(ts_col, _MICROS_PER_HOUR)})")


def is_on_or_after_utc_date(ts_col: str, start_date: date) -> Column:
    """Return whether a timestamp is on or after ``start_date`` in UTC. Supports filter pushdown."""
    return F.expr(f"{ts_col} >= timestamp_micros({to_micros(start_date - _EPOCH)})")


def _floor_micros(ts_col: str, unit_micros: int) -> str:
    return f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {unit_micros}))"
