"""Distance-based density and clustering, independent of cell boundaries.

Points are first aggregated by distinct integer location. Each location then checks a fixed number
of offsets within the radius, regardless of point density, and point pairs are never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import PLANE_SIDE
from gridtally.operators.components import label_connected_sites
from gridtally.operators.groups import Columns
from gridtally.operators.points import Box, count_by_location
from gridtally.operators.tiles import NO_ROW, Lattice, Tile, map_tiles
from gridtally.sources.scratch import checkpoint_dataframe

RADIUS = 5
# Work per location is quadratic in the radius, and large radii make margins larger than the tiles.
MAX_RADIUS = 32

# Tile side times radius. Keeps a full tile at about five million lookups, regardless of radius.
_TILE_BUDGET = 1280
_NO_CLUSTER = np.iinfo(np.int64).max


def count_within_radius(
    points: DataFrame, radius: int = RADIUS, lattice: Lattice | None = None
) -> DataFrame:
    """Count points at each location (``point_count``) and others in range (``nearby_count``).

    ``nearest_distance`` is the distance to the closest other location within ``radius``, or null.
    """
    lattice = lattice or _plane_lattice(radius)
    locations = count_by_location(
        points, Box(0, 0, lattice.width - 1, lattice.height - 1)
    )
    schema = (
        "x int, y int, point_count bigint, nearby_count bigint, nearest_distance double"
    )
    count_neighbours = partial(_count_nearby, steps=_offsets_within_radius(radius))
    counts = map_tiles(locations, lattice, radius, count_neighbours, schema)
    nearest_distance = F.expr("if(nearby_count > 0, nearest_distance, NULL)")
    return counts.withColumn("nearest_distance", nearest_distance)


def cluster_by_density(
    points: DataFrame,
    radius: int = RADIUS,
    min_points: int = 4,
    min_one_in: int = 100_000,
    lattice: Lattice | None = None,
) -> DataFrame:
    """Cluster locations with DBSCAN, assigning each a ``role`` and a ``cluster_id``.

    A ``core`` location has at least ``min_points``, and at least ``1 / min_one_in`` of all points,
    within the radius. Connected cores form a cluster whose ID is their minimum ``x * height + y``.
    A ``border`` location takes the lowest cluster ID within the radius; ``noise`` has a null ID.
    """
    steps = _offsets_within_radius(radius)
    lattice = lattice or _plane_lattice(radius)
    counts = checkpoint_dataframe(
        count_within_radius(points, radius, lattice).drop("nearest_distance")
    )
    n_points = counts.agg(F.sum("point_count")).first()[0] or 0
    is_core = (
        f"point_count + nearby_count >= {max(min_points, -(-n_points // min_one_in))}"
    )

    site_id = f"bigint(x) * {lattice.height} + y AS site_id"
    cores = label_connected_sites(
        counts.where(is_core).selectExpr("x", "y", site_id), lattice, steps
    )
    non_cores = counts.where(f"NOT {is_core}").select("x", "y", F.lit(_NO_CLUSTER))
    clustered = map_tiles(
        cores.select("x", "y", "group_id").union(non_cores),
        lattice,
        radius,
        partial(_assign_border_points, steps=steps),
        "x int, y int, is_core boolean, cluster_id bigint",
    )
    return clustered.selectExpr(
        "x",
        "y",
        f"if(is_core, 'core', if(cluster_id = {_NO_CLUSTER}, 'noise', 'border')) AS role",
        f"nullif(cluster_id, {_NO_CLUSTER}) AS cluster_id",
    )


def _plane_lattice(radius: int) -> Lattice:
    tile_side = max(_TILE_BUDGET // max(radius, RADIUS), 1)
    return Lattice(("x", "y"), PLANE_SIDE + 1, PLANE_SIDE + 1, tile_side)


def _offsets_within_radius(radius: int) -> np.ndarray:
    """Return all non-zero ``(dx, dy)`` offsets within the radius, sorted by ascending distance."""
    if not 1 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be 1 to {MAX_RADIUS}; scale the points down for more"
        )
    span = range(-radius, radius + 1)
    offsets = [
        (dx, dy)
        for dx in span
        for dy in span
        if 0 < dx * dx + dy * dy <= radius * radius
    ]
    return np.array(sorted(offsets, key=lambda offset: offset[0] ** 2 + offset[1] ** 2))


def _count_nearby(tile: Tile, steps: np.ndarray) -> Columns:
    neighbour_idx = tile.rows_at(steps, of=tile.own)
    exists = neighbour_idx != NO_ROW
    return tile.take(tile.own, "x", "y", "point_count") | {
        "nearby_count": np.where(
            exists, tile.columns["point_count"][neighbour_idx], 0
        ).sum(axis=1),
        "nearest_distance": np.sqrt(np.square(steps).sum(axis=1))[
            exists.argmax(axis=1)
        ],
    }


def _assign_border_points(tile: Tile, steps: np.ndarray) -> Columns:
    cluster_ids = tile.columns["group_id"]
    is_core = cluster_ids != _NO_CLUSTER
    is_unassigned = tile.own & ~is_core
    neighbour_idx = tile.rows_at(steps, of=is_unassigned)
    labels = cluster_ids.copy()
    labels[is_unassigned] = np.where(
        neighbour_idx != NO_ROW, cluster_ids[neighbour_idx], _NO_CLUSTER
    ).min(axis=1)
    in_tile = tile.own
    return tile.take(in_tile, "x", "y") | {
        "is_core": is_core[in_tile],
        "cluster_id": labels[in_tile],
    }
