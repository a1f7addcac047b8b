"""Joins that handle skewed join keys.

The lookup side's size is estimated first. If it is small, it is broadcast to avoid shuffling the
large side. Otherwise both sides are shuffled, and hot keys are salted across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gridtally.session import get_shuffle_partitions
from gridtally.sources.scratch import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a broadcast hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 48

# Minimum row count for a key to be salted. Only the most frequent keys are salted, and any key
# excluded by that cap has at most 0.1% of the rows.
HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 1_000
_SAMPLE_SHARE = 0.001


def row_count_fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``max_rows`` rows fit the broadcast limit, assuming numeric columns."""
    return max_rows * (_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` rows of numeric columns fit the broadcast limit."""
    return F.broadcast(df) if row_count_fits_broadcast(df, max_rows) else df


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Scan a materialised table and add a broadcast hint if it fits the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key and that key's row count in ``count_col``.

    A hot key is salted only if it appears in the summary.
    """
    return join_stored_summary(df, checkpoint_dataframe(summary), key, count_col, how)


def join_stored_summary(
    df: DataFrame, summary: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Like `join_summary`, for a summary that is cheap to read several times."""
    if fits_broadcast(summary):
        return df.join(F.broadcast(summary), key, how)
    return salted_join(df, summary, key, find_hot_keys(summary, key, count_col), how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialised lookup table with few rows per key.

    Hot keys are estimated from a sample, which affects partition balance but never the result.
    """
    lookup, hot_keys = _plan_lookup_join(df, lookup, key)
    return salted_join(df, lookup, key, hot_keys, how)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows against ``keys_df``.

    ``keys_df`` is a materialised table whose only column is the join key.
    """
    (key,) = keys_df.columns
    keys_df, hot_keys = _plan_lookup_join(df, keys_df, key)
    return (
        salted_join(df, keys_df, key, hot_keys, "left_semi"),
        salted_join(df, keys_df, key, hot_keys, "left_anti"),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join, salting each hot key across all tasks.

    The salt comes from the input partition ID, so it also spreads duplicate rows and is stable
    across task retries. Lookup rows for a hot key are replicated for every salt value.
    ``also_on`` lists additional join keys, which do not affect salting.
    """
    if not hot_keys:
        return df.join(lookup, [key, *also_on], how)
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salt_count = F.when(F.isnull(key) | F.col(key).isin(*hot_keys), n_salts).otherwise(
        1
    )
    salted = df.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, *also_on, "_salt"], how).drop("_salt")


def find_hot_keys(counts: DataFrame, key: str, count_col: str) -> list:
    """Return the keys frequent enough to salt, given a table of row counts per key."""
    hot_key_counts = counts.where(f"{count_col} >= {HOT_KEY_ROWS}").orderBy(
        F.desc(count_col)
    )
    return [row[key] for row in hot_key_counts.select(key).take(_MAX_HOT_KEYS)]


def estimate_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate which keys are frequent enough to salt from a sample of ``df``."""
    sampled = df.select(key).sample(_SAMPLE_SHARE, seed=0)
    estimates = sampled.groupBy(key).agg((F.count("*") / _SAMPLE_SHARE).alias("n_rows"))
    return find_hot_keys(estimates, key, "n_rows")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised table, including nested values, fits `BROADCAST_BYTES`."""
    column_sizes = (
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    (total_bytes,) = df.agg(
        F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))
    ).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def _plan_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, list]:
    if fits_broadcast(lookup):
        return F.broadcast(lookup), []
    return lookup, estimate_hot_keys(df, key)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size as eight bytes plus any variable-length or nested data."""
    size = F.lit(0)
    if isinstance(dtype, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(dtype, StructType):
        size = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            size,
        )
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            size.cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        size = _estimate_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        size += _estimate_bytes(F.map_values(value), ArrayType(dtype.valueType))
    return F.coalesce(size, F.lit(0)).cast("long") + 8
