"""Smoothing and flood fill over neighbouring cells for a fixed number of iterations.

After n iterations a cell depends only on cells within distance n, so all iterations run inside
tiles with a halo of width n and need only one shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gridtally.grid import BLOCK_OFFSETS, NEIGHBOUR_OFFSETS, Grid, cell_label
from gridtally.operators.density import compute_relative_density
from gridtally.operators.groups import Columns
from gridtally.operators.hotspots import TOP_CELLS, get_top_cells
from gridtally.operators.skew import broadcast_if_small
from gridtally.operators.tiles import CELL_TILE_SIDE, NO_ROW, Lattice, Tile, map_tiles
from gridtally.sources.scratch import checkpoint_dataframe

_UNREACHED = np.iinfo(np.int64).max


def smooth_counts(
    counts: DataFrame, grid: Grid, steps: int = 10, tile_side: int = CELL_TILE_SIDE
) -> DataFrame:
    """Return ``point_count`` and ``smoothed`` for every cell with a positive smoothed count.

    In each step, a cell distributes one ninth of its value to each neighbour and retains the
    rest, so the total is conserved.
    """
    schema = "ix int, iy int, point_count bigint, smoothed double"
    lattice = Lattice.of_cells(grid, tile_side)
    return map_tiles(counts, lattice, steps, partial(_smooth_tile, steps=steps), schema)


def compute_hotspot_catchments(
    counts: DataFrame,
    grid: Grid,
    k: int = TOP_CELLS,
    max_hops: int = 25,
    tile_side: int = CELL_TILE_SIDE,
) -> DataFrame:
    """Assign each ``cell`` to the nearest of the top ``k`` hotspots within ``max_hops``.

    Paths cross occupied cells only, and unreachable cells are omitted. ``hops`` is the shortest
    path length to ``hotspot``. Ties go to the hotspot with the lowest cell number.
    """
    counts = checkpoint_dataframe(counts)
    hotspots = get_top_cells(compute_relative_density(counts, grid), grid, k)
    sources = broadcast_if_small(
        hotspots.select("ix", "iy", grid.number().alias("source")), k
    )
    initial_state = counts.join(sources, ["ix", "iy"], "left").selectExpr(
        "ix", "iy", f"coalesce(source, {_UNREACHED}) AS source"
    )
    reached = map_tiles(
        initial_state,
        Lattice.of_cells(grid, tile_side),
        max_hops,
        partial(_flood_fill_tile, max_hops=max_hops),
        "ix int, iy int, source bigint, hops int",
    )
    return reached.select(
        grid.label().alias("cell"), "hops", cell_label("source").alias("hotspot")
    )


def _smooth_tile(tile: Tile, steps: int) -> Columns:
    counts = tile.raster(tile.columns["point_count"])
    values = counts.astype(float)
    # A boundary cell retains the fraction for each missing neighbour. The window's other edges
    # also act as boundaries, but that error cannot cross the halo within `steps` iterations.
    missing_neighbours = len(BLOCK_OFFSETS) - _block_sums(np.ones(tile.shape))
    for _ in range(steps):
        values = (_block_sums(values) + missing_neighbours * values) / len(
            BLOCK_OFFSETS
        )
    mask = np.zeros(tile.shape, dtype=bool)
    mask[tile.own_window] = values[tile.own_window] > 0
    ix, iy = (np.argwhere(mask) + tile.origin).T
    return {"ix": ix, "iy": iy, "point_count": counts[mask], "smoothed": values[mask]}


def _block_sums(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1)
    partial_sums = padded[:-2] + padded[1:-1] + padded[2:]
    return partial_sums[:, :-2] + partial_sums[:, 1:-1] + partial_sums[:, 2:]


def _flood_fill_tile(tile: Tile, max_hops: int) -> Columns:
    """Run a multi-source breadth-first search from all hotspots in the window."""
    source = tile.columns["source"].copy()
    hops = np.zeros(len(source), dtype=np.int32)
    neighbours = tile.rows_at(np.array(NEIGHBOUR_OFFSETS))
    frontier = np.flatnonzero(source != _UNREACHED)
    for hop in range(1, max_hops + 1):
        targets = neighbours[frontier]
        is_new = (targets != NO_ROW) & (source[targets] == _UNREACHED)
        np.minimum.at(
            source, targets[is_new], np.repeat(source[frontier], is_new.sum(axis=1))
        )
        frontier = np.unique(targets[is_new])
        hops[frontier] = hop
    reached = tile.own & (source != _UNREACHED)
    return tile.take(reached, "ix", "iy") | {
        "source": source[reached],
        "hops": hops[reached],
    }
