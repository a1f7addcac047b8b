"""Exact k-nearest-neighbour search over known locations, with no distance limit.

The plane is partitioned into horizontal strips. For each x coordinate, the only candidates outside
a strip are the ``k`` closest known locations above it and the ``k`` closest below. A task receives
its strip plus these candidates, so the plane's size bounds its input regardless of volume or skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gridtally.grid import PLANE_SIDE
from gridtally.operators.groups import Columns, map_groups
from gridtally.operators.points import Box, count_by_location

STRIP_HEIGHT = 200

_PLANE = Box(0, 0, PLANE_SIDE, PLANE_SIDE)
_QUERY_BATCH_SIZE = 2**15
_NO_MATCH = np.iinfo(np.int64).max
_MATCHES_SCHEMA = "x int, y int, rank int, known_x int, known_y int, distance double, known_count bigint"


def find_nearest_locations(
    points: DataFrame,
    known_points: DataFrame,
    k: int = 3,
    strip_height: int = STRIP_HEIGHT,
) -> DataFrame:
    """Find and ``rank`` the ``k`` nearest ``known_points`` locations per location in ``points``.

    A location is a point on the plane truncated to integers. Ties are broken by ascending
    ``known_x``, then ``known_y``. ``known_count`` is the number of known points at the match.
    """
    over_clause = "OVER (PARTITION BY x ORDER BY y)"
    strip_ranges = count_by_location(known_points, _PLANE).selectExpr(
        "*",
        f"lag(y, {k}, 0) {over_clause} div {strip_height} AS lowest",
        f"lead(y, {k}, {PLANE_SIDE}) {over_clause} div {strip_height} AS highest",
    )
    candidates = strip_ranges.selectExpr(
        "x", "y", "point_count", "explode(sequence(lowest, highest)) strip"
    )
    queries = count_by_location(points, _PLANE).selectExpr(
        "x", "y", "0L", f"y div {strip_height}"
    )
    return map_groups(
        candidates.union(queries),
        ["strip"],
        partial(_match_strip, k=k),
        _MATCHES_SCHEMA,
    )


def _match_strip(strip: Columns, k: int) -> Columns:
    x = strip["x"].astype(np.int64)
    y = strip["y"].astype(np.int64)
    counts = strip["point_count"]
    sort_idx = np.lexsort((y, x))
    known_idx = sort_idx[counts[sort_idx] > 0]
    query_idx = sort_idx[counts[sort_idx] == 0]
    batches = np.array_split(query_idx, len(query_idx) // _QUERY_BATCH_SIZE + 1)
    top_k = np.vstack(
        [
            _sweep_nearest(x[batch], y[batch], x[known_idx], y[known_idx], k)
            for batch in batches
        ]
    )
    rows, ranks = np.nonzero(top_k != _NO_MATCH)
    source_idx = query_idx[rows]
    match_idx = known_idx[top_k[rows, ranks] & 0xFFFFFFFF]
    return {
        "x": x[source_idx],
        "y": y[source_idx],
        "rank": ranks + 1,
        "known_x": x[match_idx],
        "known_y": y[match_idx],
        "distance": np.sqrt(top_k[rows, ranks] >> 32),
        "known_count": counts[match_idx],
    }


def _sweep_nearest(
    x: np.ndarray, y: np.ndarray, known_x: np.ndarray, known_y: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's ``k`` nearest matches, packed as ``squared_distance << 32 | index``.

    All queries sweep outward through the occupied grid columns, first right and then left. A query
    stops once the next column is further away than its current worst match.
    """
    unique_x = np.unique(known_x)
    keys = known_x << 32 | known_y
    top_k = np.full((len(x), k), _NO_MATCH)
    for step in (1, -1):
        rows = np.arange(len(x))
        cursors = np.searchsorted(unique_x, x) + min(step, 0)
        while len(rows) and len(unique_x):
            sweep_x = unique_x.take(cursors, mode="clip")
            in_range = (sweep_x - x[rows]) ** 2 <= top_k[rows, -1] >> 32
            active = in_range & (cursors >= 0) & (cursors < len(unique_x))
            rows = rows[active]
            cursors = cursors[active] + step
            sweep_x = sweep_x[active, None]
            candidate_idx = np.searchsorted(
                keys, sweep_x << 32 | y[rows, None]
            ) + np.arange(-k, k)
            clipped_idx = np.clip(candidate_idx, 0, len(keys) - 1)
            squared_dist = (sweep_x - x[rows, None]) ** 2 + (
                known_y[clipped_idx] - y[rows, None]
            ) ** 2
            is_valid = (clipped_idx == candidate_idx) & (
                known_x[clipped_idx] == sweep_x
            )
            matches = np.where(is_valid, squared_dist << 32 | clipped_idx, _NO_MATCH)
            top_k[rows] = np.sort(np.hstack([top_k[rows], matches]))[:, :k]
    return top_k
