"""Composite key encoding for comparing rows across multiple string columns.

In a shuffle or a hash table, each string column takes eight bytes for its offset and length, and is
padded to a multiple of eight bytes. For short fields this overhead exceeds the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = "\x1f"


def encode_composite_key(col_names: Sequence[str]) -> Column:
    """Encode the columns as a single null-safe, collision-free string key.

    A null or an embedded separator would make field boundaries ambiguous. Such rows are prefixed
    with their field lengths instead, so their keys have more separators than any plain key.
    """
    is_unambiguous = ~F.concat(*col_names).contains(_SEPARATOR)
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(-1)).cast("string") for name in col_names
    ]
    length_prefixed = F.concat_ws(_SEPARATOR, *lengths, F.concat_ws("", *col_names))
    return F.when(is_unambiguous, F.concat_ws(_SEPARATOR, *col_names)).otherwise(
        length_prefixed
    )
