"""Local computations on square tiles of a lattice, each with a halo of neighbouring rows.

A lattice is a table with at most one row per integer coordinate pair, such as cell counts or
location counts, so tile size is bounded regardless of the number of points. When a result depends
only on rows within a given radius, a halo of that width makes each tile's result exact. Iterative
neighbourhood operations then need one shuffle in total instead of one per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import Grid
from gridtally.operators.groups import Columns, map_groups

NO_ROW = -1
CELL_TILE_SIDE = 128

_TILE_KEYS = ("tile_x", "tile_y")


@dataclass(frozen=True)
class Lattice:
    """Tile layout for a table with coordinate columns in ``[0, width)`` and ``[0, height)``."""

    axes: tuple[str, str]
    width: int
    height: int
    tile_side: int

    @classmethod
    def of_cells(cls, grid: Grid, tile_side: int = CELL_TILE_SIDE) -> Lattice:
        """Create a lattice over a grid's cells."""
        return cls(("ix", "iy"), grid.nx, grid.ny, tile_side)


class Tile:
    """Column data for one tile and its halo. ``own`` is a mask selecting the non-halo rows.

    ``x`` and ``y`` are row coordinates within a window of size ``shape`` whose lower corner is
    at ``origin``. The window covers the tile and its halo, clipped to the lattice bounds.
    """

    def __init__(self, columns: Columns, lattice: Lattice, halo: int) -> None:
        tile_index = np.array([columns[key][0] for key in _TILE_KEYS])
        corner = tile_index * lattice.tile_side
        end = np.minimum(
            corner + lattice.tile_side + halo, (lattice.width, lattice.height)
        )
        positions = np.column_stack([columns[axis] for axis in lattice.axes])
        self.columns = columns
        self.own = (positions // lattice.tile_side == tile_index).all(axis=1)
        self.origin = np.maximum(corner - halo, 0)
        self.shape = tuple(end - self.origin)
        self.x, self.y = (positions - self.origin).T
        self.own_window = tuple(
            slice(lo, lo + lattice.tile_side) for lo in corner - self.origin
        )

    def take(self, rows: np.ndarray, *names: str) -> Columns:
        """Return the named columns for the selected rows."""
        return {name: self.columns[name][rows] for name in names}

    def raster(
        self, values: np.ndarray, fill_value: int = 0, pad: int = 0
    ) -> np.ndarray:
        """Rasterise one value per row onto the window, padded by ``pad`` on every side."""
        raster = np.full(np.add(self.shape, 2 * pad), fill_value, dtype=values.dtype)
        raster[self.x + pad, self.y + pad] = values
        return raster

    def rows_at(
        self, steps: np.ndarray, of: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the row index, or `NO_ROW`, at each offset in ``steps`` from the rows ``of``."""
        pad = np.abs(steps).max()
        indices = self.raster(np.arange(len(self.x), dtype=np.int32), NO_ROW, pad)
        stride = indices.shape[1]
        starts = (self.x[of] + pad) * stride + self.y[of] + pad
        return indices.take(starts[:, None] + steps @ (stride, 1))


def map_tiles(
    df: DataFrame,
    lattice: Lattice,
    halo: int,
    func: Callable[[Tile], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile that has a row inside it or within distance ``halo``."""
    for key, axis, extent in zip(
        _TILE_KEYS, lattice.axes, (lattice.width, lattice.height)
    ):
        first_tile = f"greatest({axis} - {halo}L, 0) div {lattice.tile_side}"
        last_tile = f"least({axis} + {halo}L, {extent - 1}) div {lattice.tile_side}"
        df = df.withColumn(key, F.expr(f"explode(sequence({first_tile}, {last_tile}))"))
    return map_groups(
        df, _TILE_KEYS, lambda columns: func(Tile(columns, lattice, halo)), schema
    )
