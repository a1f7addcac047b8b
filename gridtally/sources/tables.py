"""Parquet input tables, each stored as the file or directory ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gridtally.sources import schemas

# Maximum input size per micro-batch, which bounds the work lost when a query is stopped.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and newly added files with its declared schema."""
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    pattern = f"{tables_dir}/{{{name}.parquet}}"
    return build_file_stream_reader(
        spark, schemas.TABLES[name], bytes_per_batch
    ).parquet(pattern)


def build_file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of age.

    By default Spark silently skips files with timestamps more than a week old, which can include
    moved or backfilled files.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch)
