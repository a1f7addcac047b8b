"""Filter points by location and assign them to grid cells.

Points have the columns ``x`` and ``y``, which every operator truncates toward zero. Other columns
pass through. Only `count_by_location` triggers a shuffle.
"""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.coordinates import truncate_to_int, truncates_between
from gridtally.grid import PLANE_SIDE, Geometry, Grid


class Box(NamedTuple):
    """A bounding box defined by its lower and upper corners. All bounds are inclusive."""

    x1: int
    y1: int
    x2: int
    y2: int


PLANE = Box(0, 0, PLANE_SIDE, PLANE_SIDE)


def truncate_points(points: DataFrame) -> DataFrame:
    """Truncate both coordinates to integers. Non-finite or overflowing values become null."""
    return points.withColumns({"x": truncate_to_int("x"), "y": truncate_to_int("y")})


def filter_within_box(points: DataFrame, box: Box) -> DataFrame:
    """Keep the points inside the bounding box or on its boundary."""
    in_bounds = truncates_between("x", box.x1, box.x2) & truncates_between(
        "y", box.y1, box.y2
    )
    return truncate_points(points.where(in_bounds))


def count_by_location(points: DataFrame, box: Box = PLANE) -> DataFrame:
    """Return the ``point_count`` for each distinct integer location in the bounding box.

    The output row count is bounded by the box's area, regardless of input size.
    """
    return (
        filter_within_box(points, box)
        .groupBy("x", "y")
        .agg(F.count("*").alias("point_count"))
    )


def assign_cells(
    points: DataFrame, grid: Geometry, on_invalid: Literal["skip", "raise"] = "skip"
) -> DataFrame:
    """Assign each point to a single cell, adding the cell indices ``ix`` and ``iy``.

    A point on a shared edge belongs to the higher cell. A point less than one cell out of bounds is
    clamped to the border cell. Points further out, null or NaN are skipped or fail the job.
    """
    is_valid = grid.accepts()
    if on_invalid == "raise":
        error_message = F.format_string("the point (%s, %s) fits no cell", "x", "y")
        is_valid = F.isnull(F.assert_true(is_valid, error_message))
    elif on_invalid != "skip":
        raise ValueError(f"on_invalid must be 'skip' or 'raise', not {on_invalid!r}")
    return truncate_points(points.where(is_valid)).withColumns(grid.cell_of_point())


def assign_touching_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Explode each point into one row per cell it touches, with that cell's ``ix`` and ``iy``.

    A point touches two cells on a shared edge and four on a shared corner; ``shared`` flags these
    points. Out-of-bounds points are dropped.
    """
    on_x_line = f"x % {grid.cell_size} = 0 AND x NOT IN (0, {grid.x_range})"
    on_y_line = f"y % {grid.cell_size} = 0 AND y NOT IN (0, {grid.y_range})"
    return (
        filter_within_box(points, Box(0, 0, grid.x_range, grid.y_range))
        .withColumns(grid.cell_of_point())
        .selectExpr(
            "*", f"explode_outer(if({on_x_line}, array(0, -1), array(0))) AS _dx"
        )
        .selectExpr(
            "*", f"explode_outer(if({on_y_line}, array(0, -1), array(0))) AS _dy"
        )
        .selectExpr(
            *points.columns,
            "ix + _dx AS ix",
            "iy + _dy AS iy",
            f"({on_x_line}) OR ({on_y_line}) AS shared",
        )
    )
