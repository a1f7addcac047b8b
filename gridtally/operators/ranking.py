"""Top-N and ranking operators that never sort a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.skew import join_summary
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe

SortOrder = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame, n: int, order_by: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, numbered from 1.

    Each task keeps only its local top ``n``, and only the final ``n`` rows are numbered.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order_by: SortOrder,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, numbered from 1.

    Spark pushes the ``row_number`` limit below the shuffle, so each task sends at most ``n`` rows
    per group, regardless of group size.
    If ``n`` exceeds Spark's window group limit threshold, each partition is limited explicitly.
    """
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        local_rank = F.row_number().over(
            Window.partitionBy(*keys, "_origin").orderBy(*order_by)
        )
        df = df.withColumn("_origin", F.spark_partition_id()).withColumn(
            rank_col, local_rank
        )
        df = df.where(f"{rank_col} <= {n}").drop("_origin", rank_col)
    group_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, group_rank).where(f"{rank_col} <= {n}")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Adding a per-partition
    offset, based on the sizes of the preceding partitions, makes the numbering global.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = checkpoint_dataframe(df.orderBy(*order_by).withColumns(index_cols))
    partition_stats = (
        indexed.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_row_id))
        next_row_number += row_count
    partition_offsets = from_rows(df.sparkSession, offsets, "_range int, _shift bigint")
    rows_with_offsets = indexed.join(F.broadcast(partition_offsets), "_range")
    return rows_with_offsets.select(
        *df.columns, F.expr("_serial + _shift").alias(rank_col)
    )


def with_descending_rank(
    df: DataFrame, value_col: str, key: str, rank_col: str = "rank"
) -> DataFrame:
    """Add a rank of 1 plus the number of rows with a greater non-null ``value_col``.

    Ties share a rank. ``key`` uniquely identifies a row, so many tasks can sort a large tie.
    """
    numbered = with_global_row_number(df, [F.desc(value_col), key], "_position")
    value_ranks = numbered.groupBy(value_col).agg(
        F.min("_position").alias(rank_col), F.count("*").alias("_tied")
    )
    return join_summary(numbered, value_ranks, value_col, "_tied").select(
        *df.columns, rank_col
    )
