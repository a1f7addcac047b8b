"""DataFrames built from in-memory values or generated from a seed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.grid import PLANE_SIDE

DEFAULT_SEED = 42


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from in-memory rows with the given schema.

    Rows are transferred via Arrow, so Spark knows their size and needs no Python workers to read.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def from_integers(spark: SparkSession, values: Iterable[int]) -> DataFrame:
    """Create a DataFrame with a single ``value`` column from in-memory integers."""
    return from_rows(spark, ((value,) for value in values), "value int")


def generate_uniform_points(
    spark: SparkSession,
    n_points: int,
    x_range: int = PLANE_SIDE,
    y_range: int = PLANE_SIDE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate uniformly random integer points ``(point_id, x, y)`` in ``[0, range)`` per axis.

    Each coordinate is a hash of the seed, the axis and the point ID. Unlike ``rand``, this is
    deterministic regardless of partitioning.
    """
    coordinates = [
        F.pmod(F.xxhash64(F.lit(f"{seed}:{axis}"), "id"), F.lit(extent))
        .cast("int")
        .alias(axis)
        for axis, extent in (("x", x_range), ("y", y_range))
    ]
    return spark.range(n_points).select(F.col("id").alias("point_id"), *coordinates)
