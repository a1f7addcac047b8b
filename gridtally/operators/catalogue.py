"""Validation of grid settings and enumeration of their cells.

A setting is a row with ``x_range``, ``y_range``, ``cell_size`` and ``numbering``, the tabular form
of a `Grid`. Other columns, such as an id, pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.grid import X_MAJOR, Y_MAJOR, Grid, GridPerRow
from gridtally.operators.groups import spread

# Cells are generated in square blocks of this side length, distributed across partitions.
BLOCK_SIDE = 128

_REJECTION_REASON = f"""
    CASE WHEN x_range IS NULL OR y_range IS NULL OR cell_size IS NULL OR numbering IS NULL
             THEN 'missing_value'
         WHEN least(x_range, y_range, cell_size) <= 0 THEN 'not_positive'
         WHEN try_mod(x_range, cell_size) != 0 OR try_mod(y_range, cell_size) != 0
             THEN 'not_divisible'
         WHEN x_range = cell_size AND y_range = cell_size THEN 'single_cell'
         WHEN numbering NOT IN ('{X_MAJOR}', '{Y_MAJOR}') THEN 'unknown_numbering'
    END"""


def rejected_settings(settings: DataFrame) -> DataFrame:
    """Return the invalid settings, each with its first failed check as ``reason``."""
    return settings.withColumn("reason", F.expr(_REJECTION_REASON)).where(
        "reason IS NOT NULL"
    )


def filter_valid_settings(settings: DataFrame) -> DataFrame:
    """Return the valid settings, adding the columns required by `GridPerRow`."""
    return (
        settings.where(f"{_REJECTION_REASON} IS NULL")
        .selectExpr(
            "*",
            "int(x_range div nullif(cell_size, 0)) AS nx",
            "int(y_range div nullif(cell_size, 0)) AS ny",
        )
        .selectExpr(
            "*",
            f"if(numbering = '{X_MAJOR}', ny, 1) AS x_stride",
            f"if(numbering = '{X_MAJOR}', 1, nx) AS y_stride",
        )
    )


def generate_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return ``ix`` and ``iy`` for every cell in the grid."""
    cells = spark.range(grid.n_cells)
    return cells.selectExpr(
        f"int(id div {grid.ny}) AS ix", f"int(id % {grid.ny}) AS iy"
    )


def build_cell_catalogue(settings: DataFrame) -> DataFrame:
    """Return every ``cell`` of each valid setting, with bounds ``x1``, ``y1``, ``x2``, ``y2``."""
    return _explode_settings_to_cells(settings).selectExpr(
        *settings.columns,
        "cell",
        "ix * cell_size AS x1",
        "iy * cell_size AS y1",
        "(ix + 1) * cell_size AS x2",
        "(iy + 1) * cell_size AS y2",
    )


def build_adjacency(settings: DataFrame) -> DataFrame:
    """Return every ``cell`` of each valid setting, with ``n_neighbours`` and ``neighbours``."""
    grid = GridPerRow()
    return _explode_settings_to_cells(settings).select(
        *settings.columns,
        "cell",
        grid.degree().alias("n_neighbours"),
        grid.neighbour_labels().alias("neighbours"),
    )


def _explode_settings_to_cells(settings: DataFrame) -> DataFrame:
    blocks = (
        filter_valid_settings(settings)
        .selectExpr("*", f"explode(sequence(0, nx - 1, {BLOCK_SIDE})) AS left")
        .selectExpr("*", f"explode(sequence(0, ny - 1, {BLOCK_SIDE})) AS low")
    )
    max_offset = BLOCK_SIDE - 1
    return (
        spread(blocks, blocks.columns)
        .selectExpr(
            "*",
            f"explode(sequence(left, left + least({max_offset}, nx - 1 - left))) AS ix",
        )
        .selectExpr(
            "*",
            f"explode(sequence(low, low + least({max_offset}, ny - 1 - low))) AS iy",
        )
        .withColumn("cell", GridPerRow().label())
    )
