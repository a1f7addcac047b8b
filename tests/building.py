"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import schemas
from gridtally.sources.generated import from_rows

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_points_df(spark: SparkSession, points: Iterable[Sequence]) -> DataFrame:
    return from_rows(spark, points, schemas.POINTS)


def make_counts_df(
    spark: SparkSession, counts: Mapping[tuple[int, int], int]
) -> DataFrame:
    rows = [(ix, iy, count) for (ix, iy), count in counts.items()]
    return from_rows(spark, rows, "ix int, iy int, point_count bigint")


def make_transactions_df(
    spark: SparkSession, amounts: Mapping[str | None, Sequence[str | None]]
) -> DataFrame:
    """Build a DataFrame with one single-item transaction for each amount of each customer."""
    pairs = [
        (customer, amount) for customer, values in amounts.items() for amount in values
    ]
    rows = [
        (str(i), customer, amount, "1", "x")
        for i, (customer, amount) in enumerate(pairs)
    ]
    return from_rows(spark, rows, schemas.TRANSACTIONS)


def write_part(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    columns = (column.split() for column in schemas.TABLES[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(
    tables_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables, leaving a table empty if no rows are given for it."""
    for table in schemas.TABLES:
        write_part(tables_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(tables_dir)


def write_files(base_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of file name to lines."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def corrupt_parquet_files(base_dir: Path) -> None:
    """Overwrite a test's Parquet files with invalid bytes so that any job reading them fails."""
    paths = list(base_dir.rglob("*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"spoilt for the test")
