"""Length checks and splitting for text lines, following JVM string semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_longer_than(col_name: str, length: int) -> Column:
    """Return whether the line exceeds ``length`` UTF-16 code units (most emoji count as two).

    The check short-circuits, so only lines within the limit in code points are encoded.
    """
    return F.expr(
        f"length({col_name}) > {length} OR octet_length(encode({col_name}, 'UTF-16BE')) > {2 * length}"
    )


def split_comma_fields(col_name: str) -> Column:
    """Split the line on commas and drop trailing empty fields, with no quote handling or trimming.

    A line of only commas has no fields, while an empty line has one empty field.
    """
    stripped = f"trim(TRAILING ',' FROM {col_name})"
    return F.expr(
        f"if(startswith({col_name}, ',') AND {stripped} = '', array(), split({stripped}, ','))"
    )
