"""K-means clustering of point coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.grid import PLANE_SIDE
from gridtally.models.kmeans import compute_group_means, refine_centres
from gridtally.operators.points import PLANE, filter_within_box
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe

_AXES = ("x", "y")
# Pre-aggregation patches per side of each initial square. Patches must be much smaller than a
# cluster, or centres that have converged on the patches shift again when refined on the points.
_PATCHES_PER_SQUARE = 125
_SCHEMA = "centre_id int, centre_x double, centre_y double, point_count bigint, squared_error double"


def fit_cluster_centres(
    points: DataFrame, k: int = 16, max_shift: float = 40.0
) -> DataFrame:
    """Return ``k`` cluster centres, ordered by x and y, with their point count and squared error.

    Centres are initialised from a uniform grid of squares and refined locally until each is within
    ``max_shift`` of its cluster mean. Most iterations run on a fixed number of pre-aggregated
    patches. Only the final refinement, usually a single iteration, rescans the points.
    """
    weighted = filter_within_box(points, PLANE).select(*_AXES, F.lit(1).alias("weight"))
    squares_per_side = math.isqrt(k)
    patches = checkpoint_dataframe(
        weighted.groupBy(*_square_indices(squares_per_side * _PATCHES_PER_SQUARE))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight"))
        .select(*weighted.columns)
    )
    initial_centres = compute_group_means(
        patches, _AXES, _square_indices(squares_per_side)
    )
    coarse_clusters = refine_centres(
        patches, _AXES, initial_centres, k, 0.75 * max_shift
    )
    clusters = refine_centres(
        weighted, _AXES, [c.centre for c in coarse_clusters], k, max_shift
    )
    rows = [(i, *c.centre, c.weight, c.squared_error) for i, c in enumerate(clusters)]
    return from_rows(points.sparkSession, rows, _SCHEMA)


def _square_indices(per_side: int) -> list[Column]:
    """Return a point's column and row indices in a grid of ``per_side`` squares per side."""
    return [
        F.expr(f"least(int({a} * {per_side} / {PLANE_SIDE}), {per_side - 1})")
        for a in _AXES
    ]
