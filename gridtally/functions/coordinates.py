"""Validation of floating-point coordinates and their truncation to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def truncates_between(col_name: str, low: int, high: int) -> Column:
    """Return whether the coordinate, truncated toward zero, is in ``[low, high]``.

    The predicate uses the raw column so that it can be pushed down to skip Parquet row groups.
    It is false for NaN and infinite values.
    """
    lower_condition = f">= {low}D" if low > 0 else f"> {low - 1}D"
    upper_condition = f"<= {high}D" if high < 0 else f"< {high + 1}D"
    return F.expr(f"{col_name} {lower_condition} AND {col_name} {upper_condition}")


def truncate_to_int(col_name: str) -> Column:
    """Truncate the coordinate toward zero, returning null if it does not fit a 32-bit integer."""
    return F.when(
        truncates_between(col_name, INT_MIN, INT_MAX), F.expr(f"int({col_name})")
    )


def is_finite(col_name: str) -> Column:
    """Return whether the coordinate is finite. NaN fails because Spark orders it above infinity."""
    return F.expr(f"abs(double({col_name})) < double('Infinity')")
