"""Trace the outline of each dense region as a polygon with holes, using marching squares.

An outline passes through the midpoints of the region's boundary edges. It connects diagonally
adjacent cells without self-intersecting and turns stair-stepped edges into straight lines. The
polygon contains a cell's centre if and only if that cell is in the region.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.grid import Grid
from gridtally.operators.components import find_component_roots
from gridtally.operators.groups import Columns, map_groups
from gridtally.operators.regions import compute_region_totals
from gridtally.operators.tiles import CELL_TILE_SIDE
from gridtally.sources.scratch import checkpoint_dataframe

# Outlines are at least 0.35 cells from any cell centre and twice that from each other, so a
# tolerance of up to a third of a cell preserves both containment and ring nesting.
SAFE_TOLERANCE = 1 / 3

# The four cells at a grid corner, counterclockwise from the south-west, are bits 0 to 3 of its
# mask. These are the midpoints of the edge following each cell, in half cells from the corner.
_EDGE_MIDPOINTS = ((0, -1), (1, 0), (0, 1), (-1, 0))
_FULL_CORNER_MASK = 0b1111
# The corners of a cell as (x offset, y offset, the cell's bit in that corner's mask).
_CELL_CORNERS = "array((1, 1, 1), (0, 1, 2), (0, 0, 4), (1, 0, 8))"

# Vertices are in half-cell units. A ring's ID is one of its vertices; an arc's is its first vertex.
_ARCS_SCHEMA = (
    "region string, first bigint, last bigint, xs array<bigint>, ys array<bigint>"
)
_RING_POSITIONS_SCHEMA = "region string, first bigint, ring bigint, place bigint"


def trace_region_outlines(
    cells: DataFrame,
    grid: Grid,
    tolerance: float = SAFE_TOLERANCE,
    tile_side: int = CELL_TILE_SIDE,
) -> DataFrame:
    """Return one row per ``region`` from `find_dense_regions`, with its polygon as WKT.

    The exterior ring is counterclockwise and holes are clockwise. The simplified outline deviates
    from the original by at most ``tolerance`` cells.

    Outlines are traced and simplified per tile, so a large region is distributed over many tasks.
    Only the endpoints of arcs that cross tile boundaries are grouped to identify the rings.
    """
    if not 0 <= tolerance <= SAFE_TOLERANCE:
        raise ValueError(
            "a tolerance above a third of a cell can collapse or tangle outlines"
        )
    border_corners = (
        cells.select("*", F.inline(F.expr(_CELL_CORNERS)).alias("dx", "dy", "bit"))
        .groupBy("region", F.expr("ix + dx AS x"), F.expr("iy + dy AS y"))
        .agg(F.bit_or("bit").alias("mask"))
        .where(f"mask != {_FULL_CORNER_MASK}")
        .selectExpr("*", f"x div {tile_side} AS tile_x", f"y div {tile_side} AS tile_y")
    )
    segments = border_corners.select(
        "*", F.explode(_segments_for_mask("mask")).alias("s")
    ).selectExpr(
        "region",
        "tile_x",
        "tile_y",
        "2L * x + s[0] AS x1",
        "2L * y + s[1] AS y1",
        "2L * x + s[2] AS x2",
        "2L * y + s[3] AS y2",
    )
    trace = partial(_trace_tile, tolerance=2 * tolerance)
    arcs = checkpoint_dataframe(
        map_groups(segments, ["tile_x", "tile_y"], trace, _ARCS_SCHEMA)
    )
    return compute_region_totals(cells).join(
        _build_polygons(_assemble_rings(arcs), grid.cell_size), "region"
    )


def simplify(path: np.ndarray, tolerance: float) -> np.ndarray:
    """Simplify an open or closed path using Douglas-Peucker, preserving both endpoints."""
    keep_mask = np.zeros(len(path), dtype=bool)
    keep_mask[[0, -1]] = True
    spans = [(0, len(path) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        chord = path[last] - path[first]
        offsets = path[first + 1 : last] - path[first]
        projections = np.clip(offsets @ chord / max(chord @ chord, 1), 0, 1)
        distances = np.hypot(*(offsets - projections[:, None] * chord).T)
        if distances.max() > tolerance + 1e-9:
            farthest = first + 1 + int(distances.argmax())
            keep_mask[farthest] = True
            spans += [(first, farthest), (farthest, last)]
    return path[keep_mask]


def _segments_for_mask(mask_col: str) -> Column:
    """Return one segment per run of exterior cells at a corner, with the region on its left."""

    def build_segments_sql(bits: int) -> str:
        inside = [bool(bits >> (cell % 4) & 1) for cell in range(8)]
        segments = (
            _EDGE_MIDPOINTS[cell]
            + _EDGE_MIDPOINTS[(inside.index(True, cell + 1) - 1) % 4]
            for cell in range(4)
            if inside[cell] and not inside[cell + 1]
        )
        return f"array({', '.join(f'array{segment}' for segment in segments)})"

    return F.expr(
        f"array({', '.join(map(build_segments_sql, range(_FULL_CORNER_MASK + 1)))})[{mask_col}]"
    )


def _trace_tile(segments: Columns, tolerance: float) -> Columns:
    """Trace and simplify a tile's closed rings and the arcs of rings that cross its boundary."""
    starts, ends = (
        np.column_stack([segments[f"x{n}"], segments[f"y{n}"]]) for n in (1, 2)
    )
    start_ids, end_ids = (
        vertices[:, 0] << 32 | vertices[:, 1] for vertices in (starts, ends)
    )
    heads, positions = _chain_segments(start_ids, end_ids)
    sort_idx = np.lexsort((positions, heads))
    arcs = np.split(sort_idx, np.flatnonzero(positions[sort_idx] == 0)[1:])
    paths = [
        simplify(np.vstack([starts[arc], ends[arc[-1]]]), tolerance) for arc in arcs
    ]
    return {
        "region": [segments["region"][arc[0]] for arc in arcs],
        "first": [start_ids[arc[0]] for arc in arcs],
        "last": [end_ids[arc[-1]] for arc in arcs],
        "xs": [path[:, 0] for path in paths],
        "ys": [path[:, 1] for path in paths],
    }


def _assemble_rings(arcs: DataFrame) -> DataFrame:
    """Merge arcs into one row per region and ``ring``, with a closed path in ``xs`` and ``ys``."""

    def assign_ring_positions(endpoints: Columns) -> Columns:
        heads, positions = _chain_segments(endpoints["first"], endpoints.pop("last"))
        return endpoints | {"ring": endpoints["first"][heads], "place": positions}

    open_arcs = arcs.where("first != last").select("region", "first", "last")
    ring_positions = map_groups(
        open_arcs, ["region"], assign_ring_positions, _RING_POSITIONS_SCHEMA
    )
    concat_sql = "concat(slice({0}[0], 1, 1), flatten(transform({0}, v -> slice(v, 2, size(v)))))"
    return (
        arcs.join(ring_positions, ["region", "first"], "left")
        .groupBy("region", F.coalesce("ring", "first").alias("ring"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "xs", "ys"))).alias("arcs"))
        .selectExpr(
            "region",
            "ring",
            *(f"{concat_sql.format(f'arcs.{v}')} {v}" for v in ("xs", "ys")),
        )
    )


def _build_polygons(rings: DataFrame, cell_size: int) -> DataFrame:
    """Build WKT polygons. Only the exterior ring has a positive signed area, so it sorts first."""
    shoelace = "(total, i) -> total + (xs[i] + xs[i + 1] - 2 * xs[0]) * double(ys[i + 1] - ys[i])"
    format_coord = f"replace(string({{}} * {cell_size} * 0.5), '.0', '')".format
    ring_geometries = rings.selectExpr(
        "region",
        "ring",
        "size(xs) - 1 AS n_vertices",
        f"aggregate(sequence(0, size(xs) - 2), 0D, {shoelace}) * {cell_size**2} / 8 AS area",
        f"zip_with(xs, ys, (x, y) -> {format_coord('x')} || ' ' || {format_coord('y')}) AS points",
    )
    rings_sql = "sort_array(collect_list(struct(-area, ring, array_join(points, ', ') AS text))).text"
    return ring_geometries.groupBy("region").agg(
        F.expr("int(count(*) - 1) AS n_holes"),
        F.expr("int(sum(n_vertices)) AS n_vertices"),
        F.sum("area").alias("area"),
        F.expr(f"'POLYGON ((' || array_join({rings_sql}, '), (') || '))' AS wkt"),
    )


def _chain_segments(
    start_ids: np.ndarray, end_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link segments end to start and return each one's path head and position within the path.

    A closed path starts at its smallest vertex ID. Positions are computed by pointer jumping.
    """
    sort_idx = np.argsort(start_ids)
    start_ids, end_ids, segment_idx = (
        start_ids[sort_idx],
        end_ids[sort_idx],
        np.arange(len(start_ids)),
    )
    next_idx = np.minimum(np.searchsorted(start_ids, end_ids), len(start_ids) - 1)
    has_next = start_ids[next_idx] == end_ids
    prev_idx = segment_idx.copy()
    prev_idx[next_idx[has_next]] = segment_idx[has_next]
    roots = find_component_roots(len(segment_idx), segment_idx, prev_idx)
    cycle_roots = np.setdiff1d(roots, roots[~has_next])
    prev_idx[cycle_roots] = cycle_roots

    positions = (prev_idx != segment_idx).astype(np.int64)
    while not np.array_equal(prev_idx[prev_idx], prev_idx):
        positions = positions + positions[prev_idx]
        prev_idx = prev_idx[prev_idx]
    inverse_idx = np.argsort(sort_idx)
    return sort_idx[prev_idx][inverse_idx], positions[inverse_idx]
