"""Ingestion of raw files into Parquet tables, without a shuffle. A rerun overwrites the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.lines import add_line_numbers
from gridtally.operators.points import truncate_points
from gridtally.sources.files import (
    read_checked_transactions,
    read_line_blocks,
    read_points,
)
from gridtally.sources.stored import SnapshotTable


def ingest_transactions(
    spark: SparkSession, location: str, table_path: str
) -> DataFrame:
    """Write each record as five string columns and a ``malformed`` flag, and return the table."""
    return _write_table(read_checked_transactions(spark, location), table_path)


def ingest_points(spark: SparkSession, location: str, table_path: str) -> DataFrame:
    """Write each row as ``file_id`` and integer ``x`` and ``y``, and return the table.

    Coordinates that cannot be converted to integers become null. Out-of-bounds points are kept.
    """
    return _write_table(truncate_points(read_points(spark, location)), table_path)


def ingest_lines(spark: SparkSession, location: str, table_path: str) -> DataFrame:
    """Write each line of the text files with ``file_id`` and ``line_no``, and return the table."""
    return _write_table(add_line_numbers(read_line_blocks(spark, location)), table_path)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path, df.schema.toDDL())
    table.publish(df)
    return table.read()
