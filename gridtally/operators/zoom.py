"""Multi-resolution counts: a pyramid of fixed cell sizes and a density-adaptive quadtree."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.grid import PLANE_SIDE, Grid
from gridtally.operators.points import Box, filter_within_box
from gridtally.operators.skew import broadcast_if_small
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe

PYRAMID_CELL_SIZES = (20, 100, 500, 2500, 10_000)

# Quadtree levels computed per pass over the points, using 4^7 counters per node being split.
LEVELS_PER_PASS = 7


def build_count_pyramid(
    counts: DataFrame, grid: Grid, cell_sizes: Sequence[int] = PYRAMID_CELL_SIZES
) -> DataFrame:
    """Roll up a grid's cell counts into coarser cells for each ``cell_size``.

    ``fine_cells`` is the number of occupied input cells aggregated into a row, and
    ``peak_count`` is their maximum count.
    """
    if any(size <= 0 or size % grid.cell_size for size in cell_sizes):
        raise ValueError(
            f"cell sizes must be multiples of {grid.cell_size}: {cell_sizes}"
        )
    return (
        counts.withColumn("cell_size", F.explode(F.lit(sorted(set(cell_sizes)))))
        .groupBy(
            "cell_size",
            F.expr(f"int(ix * {grid.cell_size} div cell_size) AS ix"),
            F.expr(f"int(iy * {grid.cell_size} div cell_size) AS iy"),
        )
        .agg(
            F.sum("point_count").alias("point_count"),
            F.count("*").alias("fine_cells"),
            F.max("point_count").alias("peak_count"),
        )
    )


def build_adaptive_cells(
    points: DataFrame,
    n_parts: int = 500,
    side: int = PLANE_SIDE,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Build a quadtree whose leaves hold at most ``1 / n_parts`` of the points or cannot be split.

    Returns the bounds, ``depth`` and ``point_count`` of each non-empty leaf. Lower bounds are
    inclusive and upper bounds exclusive; points on the plane's upper boundary are clamped inside.
    """
    in_bounds = filter_within_box(points, Box(0, 0, side, side))
    nodes, capacity = _build_quadtree_nodes(in_bounds, n_parts, side, levels_per_pass)
    intervals = {
        "x": _interval_at_depth(side, "ix", "depth"),
        "y": _interval_at_depth(side, "iy", "depth"),
        "parent_x": _interval_at_depth(side, "shiftright(ix, 1)", "depth - 1"),
        "parent_y": _interval_at_depth(side, "shiftright(iy, 1)", "depth - 1"),
    }
    return (
        nodes.withColumns(intervals)
        .where("least(parent_x.size, parent_y.size) >= 2")
        .where(f"point_count <= {capacity} OR least(x.size, y.size) < 2")
        .selectExpr(
            "x.low AS x1",
            "y.low AS y1",
            "x.low + x.size AS x2",
            "y.low + y.size AS y2",
            "depth",
            "point_count",
        )
    )


def _build_quadtree_nodes(
    points: DataFrame, n_parts: int, side: int, levels_per_pass: int
) -> tuple[DataFrame, int]:
    """Return the root and all children of over-capacity nodes, along with the node capacity.

    Split positions do not depend on the data, so each pass counts points several levels down and
    rolls those counts up to the intermediate levels. Fewer than ``n_parts`` nodes can remain over
    capacity after a pass, and only their points are processed in the next one.
    """
    max_depth = (side - 1).bit_length()
    paths = _encode_quadtree_paths(points, side, max_depth)
    node_dfs, capacity = [], 0
    for start_depth in range(0, max_depth, levels_per_pass):
        end_depth = min(start_depth + levels_per_pass, max_depth)
        paths = paths.withColumns(
            _ancestor_box(max_depth - end_depth, "path_x", "path_y")
        )
        nodes = checkpoint_dataframe(_count_levels(paths, start_depth, end_depth))
        if start_depth == 0:
            root = nodes.where("depth = 0").first()
            capacity = root.point_count // n_parts if root else 0
        node_dfs.append(nodes.where(f"depth = 0 OR parent_count > {capacity}"))
        frontier = nodes.where(
            f"depth = {end_depth} AND point_count > {capacity}"
        ).select("ix", "iy")
        if end_depth == max_depth or frontier.isEmpty():
            break
        paths = paths.join(
            broadcast_if_small(frontier, n_parts), ["ix", "iy"], "left_semi"
        )
    return reduce(DataFrame.union, node_dfs), capacity


def _encode_quadtree_paths(points: DataFrame, side: int, depth: int) -> DataFrame:
    """Encode each coordinate as a path with one bit per split, set for the upper half.

    The leading d bits of a path are the index of the point's node at depth d.
    """
    edges = [0, side]
    for _ in range(depth):
        midpoints = [(low + high) // 2 for low, high in pairwise(edges)]
        edges = sorted(edges + midpoints)
    paths = [
        (coord, bisect_right(edges, min(coord, side - 1)) - 1)
        for coord in range(side + 1)
    ]
    lookup = broadcast_if_small(
        from_rows(points.sparkSession, paths, "at int, path int"), len(paths)
    )
    return (
        points.join(lookup.toDF("x", "path_x"), "x")
        .join(lookup.toDF("y", "path_y"), "y")
        .select("path_x", "path_y")
    )


def _ancestor_box(
    levels: int | str, ix: str = "ix", iy: str = "iy"
) -> dict[str, Column]:
    return {
        "ix": F.expr(f"shiftright({ix}, {levels})"),
        "iy": F.expr(f"shiftright({iy}, {levels})"),
    }


def _count_levels(points: DataFrame, start: int, end: int) -> DataFrame:
    """Count points per node at depths in ``(start, end]``, plus the root if ``start`` is 0.

    The points must already be assigned to nodes at depth ``end``.
    """
    sibling_window = Window.partitionBy("depth", *_ancestor_box(1).values())
    return (
        points.groupBy("ix", "iy")
        .count()
        .withColumn(
            "depth", F.expr(f"explode(sequence({start + 1 if start else 0}, {end}))")
        )
        .withColumns(_ancestor_box(f"{end} - depth"))
        .groupBy("depth", "ix", "iy")
        .agg(F.sum("count").alias("point_count"))
        .withColumn("parent_count", F.sum("point_count").over(sibling_window))
    )


def _interval_at_depth(side: int, index: str, depth: str) -> Column:
    """Return the lower bound ``low`` and ``size`` of interval ``index`` after ``depth`` splits."""
    return F.expr(f"""aggregate(
            transform(array_repeat(0, {depth}), (_, step) -> getbit({index}, {depth} - 1 - step)),
            named_struct('low', 0, 'size', {side}),
            (span, upper) -> named_struct(
                'low', span.low + upper * shiftright(span.size, 1),
                'size', shiftright(span.size + upper, 1)))""")
