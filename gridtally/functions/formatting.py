"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"

# Nine significant digits are enough to round-trip any 32-bit float.
_FLOAT_DIGITS = 9


def format_four_decimals(value: Column) -> Column:
    """Format the value to exactly four decimal places, rounding half-up. Nulls become ``null``."""
    return F.coalesce(value.cast("decimal(24, 4)").cast("string"), F.lit(NULL_TEXT))


def format_shortest_float(value: Column) -> Column:
    """Format a 32-bit float with the fewest digits that round-trip. Nulls become ``null``.

    Values below 0.001 or at least 10^7 use scientific notation (``5.0E-4``), as in a string cast.
    Before Java 19 that cast adds extra digits to some floats, so shorter candidates are tried.
    """
    patterns = F.lit([f"%.{precision}e" for precision in range(_FLOAT_DIGITS)])
    candidates = F.transform(
        patterns, lambda pattern: F.printf(pattern, value.cast("double"))
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.try_cast("float") == value
    )
    shortest = F.get(lossless, 0).cast("double").cast("string")
    default = value.cast("string")
    # Prefer the default cast when the lengths are equal, because it rounds half to even.
    shorter = F.when(F.length(shortest) < F.length(default), shortest)
    return F.coalesce(shorter, default, F.lit(NULL_TEXT))
