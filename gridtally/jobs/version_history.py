"""Persisted transaction version history (SCD Type 2) for auditing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.feeds import VERSION_COLUMNS, has_transaction_id
from gridtally.operators.ranking import with_global_row_number
from gridtally.operators.skew import HOT_KEY_ROWS, join_summary, split_by_keys
from gridtally.sources.schemas import TRANSACTION_COLUMNS
from gridtally.sources.scratch import checkpoint_dataframe
from gridtally.sources.stored import SnapshotTable


def store_version_history(
    feed: DataFrame, table_path: str, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Store each delivery with its ``version`` number and validity period, and return the table.

    Replayed messages are deduplicated. A version is valid from its own ``booked_at`` to that of
    the next, and the latest is flagged ``is_current``. Transactions with more than
    ``hot_key_threshold`` messages use a distributed sort instead of a single-task window.
    """
    messages = feed.where(has_transaction_id()).select(
        *TRANSACTION_COLUMNS, *VERSION_COLUMNS
    )
    hot_keys = (
        messages.groupBy("trans_id")
        .count()
        .where(f"count > {hot_key_threshold}")
        .drop("count")
    )
    hot_rows, regular_rows = split_by_keys(messages, checkpoint_dataframe(hot_keys))
    numbered = _number_versions_by_window(regular_rows.distinct()).unionByName(
        _number_versions_by_global_sort(hot_rows.distinct())
    )
    history = numbered.selectExpr(
        "trans_id",
        "int(version) AS revision",
        "delivery_id",
        *TRANSACTION_COLUMNS[1:],
        "booked_at AS valid_from",
        "next.booked_at AS valid_to",
        "next IS NULL AS is_current",
    )
    table = SnapshotTable(
        feed.sparkSession, table_path, history.schema.toNullable().toDDL()
    )
    table.publish(history)
    # Stored tables reserve the "version" column for their own versioning.
    return table.read().withColumnRenamed("revision", "version")


def _number_versions_by_window(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("trans_id").orderBy(*VERSION_COLUMNS)
    next_version = F.lead(F.struct("booked_at")).over(window)
    return versions.withColumns(
        {"version": F.row_number().over(window), "next": next_version}
    )


def _number_versions_by_global_sort(versions: DataFrame) -> DataFrame:
    """Number versions with a global sort, using joins to find the first and next version."""
    ranked = with_global_row_number(
        versions, ["trans_id", *VERSION_COLUMNS], "position"
    )
    next_versions = ranked.selectExpr(
        "trans_id", "position - 1 AS position", "struct(booked_at) next"
    )
    first_positions = ranked.groupBy("trans_id").agg(
        F.expr("min(position) first"), F.expr("count(*) n")
    )
    return (
        join_summary(ranked, first_positions, "trans_id", "n")
        .join(next_versions, ["trans_id", "position"], "left")
        .selectExpr(*versions.columns, "position - first + 1 AS version", "next")
    )
