"""Column expressions for the geometry of a grid of square cells.

A cell is identified by its zero-based column ``ix`` and row ``iy``. Its number, label and
neighbours are all computed from these indices, so no lookup table is needed to assign a point to
a cell or to find a neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PLANE_SIDE = 10_000
LABEL_PREFIX = "grid_"
X_MAJOR = "x_major"
Y_MAJOR = "y_major"

# Offsets of the 3 x 3 block centred on a cell, in the order that neighbours are reported.
# An offset's index in this tuple is its "slot".
BLOCK_OFFSETS = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
NEIGHBOUR_OFFSETS = tuple(offset for offset in BLOCK_OFFSETS if offset != (0, 0))
CENTRE_SLOT = BLOCK_OFFSETS.index((0, 0))


def cell_label(number_col: str) -> Column:
    """Return the ``grid_N`` label for the cell number in ``number_col``."""
    return F.expr(f"concat('{LABEL_PREFIX}', {number_col})")


class Geometry:
    """Expressions over the columns ``x``, ``y`` of a point or ``ix``, ``iy`` of a cell.

    The five grid parameters are integers in a `Grid` and column names in a `GridPerRow`, so every
    operator supports both a single grid and multiple grids at once.
    """

    cell_size: int | str
    nx: int | str
    ny: int | str
    x_stride: int | str
    y_stride: int | str

    def accepts(self) -> Column:
        """Return whether a point is inside the grid or less than one cell beyond its border.

        The bounds are integers, so the predicate gives the same result before and after
        truncation and can be pushed down to the scan. NaN yields false, and null yields null.
        """
        size = f"double({self.cell_size})"
        return F.expr(
            f"x > -{size} AND x < ({self.nx} + 1D) * {size} "
            f"AND y > -{size} AND y < ({self.ny} + 1D) * {size}"
        )

    def cell_of_point(self) -> dict[str, Column]:
        """Return ``ix`` and ``iy`` for an accepted integer point, clamped to the grid bounds."""
        return {
            "ix": F.expr(f"int(least(x div {self.cell_size}, {self.nx} - 1))"),
            "iy": F.expr(f"int(least(y div {self.cell_size}, {self.ny} - 1))"),
        }

    def has_cell(self) -> Column:
        """Return whether ``ix`` and ``iy`` are within the grid bounds."""
        return F.expr(self._has_cell("ix", "iy"))

    def number(self) -> Column:
        """Return the one-based cell number."""
        return F.expr(self._number("ix", "iy"))

    def label(self) -> Column:
        """Return the cell label, such as ``grid_22``."""
        return F.expr(self._label("ix", "iy"))

    def degree(self) -> Column:
        """Return the number of neighbours: 8 in the interior, 5 on an edge, 3 at a corner."""
        return F.expr(
            f"(1 + int(ix > 0) + int(ix < {self.nx} - 1))"
            f" * (1 + int(iy > 0) + int(iy < {self.ny} - 1)) - 1"
        )

    def neighbours(self) -> Column:
        """Return the neighbours as an array of ``(slot, cell)``, ordered by ``ix``, then ``iy``."""
        structs = ", ".join(
            f"named_struct('slot', {BLOCK_OFFSETS.index(offset)}, 'cell', {self._label_at(offset)})"
            for offset in NEIGHBOUR_OFFSETS
        )
        return F.expr(f"filter(array({structs}), entry -> entry.cell IS NOT NULL)")

    def neighbour_labels(self) -> Column:
        """Return the slash-separated neighbour labels, ordered by ``ix``, then ``iy``."""
        return F.expr(
            f"concat_ws('/', {', '.join(map(self._label_at, NEIGHBOUR_OFFSETS))})"
        )

    def _has_cell(self, ix: str, iy: str) -> str:
        return f"{ix} >= 0 AND {ix} < {self.nx} AND {iy} >= 0 AND {iy} < {self.ny}"

    def _number(self, ix: str, iy: str) -> str:
        return f"bigint({ix}) * {self.x_stride} + bigint({iy}) * {self.y_stride} + 1"

    def _label(self, ix: str, iy: str) -> str:
        return f"concat('{LABEL_PREFIX}', {self._number(ix, iy)})"

    def _label_at(self, offset: tuple[int, int]) -> str:
        ix, iy = f"ix + {offset[0]}", f"iy + {offset[1]}"
        return f"if({self._has_cell(ix, iy)}, {self._label(ix, iy)}, NULL)"


@dataclass(frozen=True)
class Grid(Geometry):
    """A grid of square cells covering the rectangle from the origin to ``x_range``, ``y_range``.

    With ``x_major`` numbering, y varies fastest; with ``y_major``, x varies fastest.
    """

    x_range: int = PLANE_SIDE
    y_range: int = PLANE_SIDE
    cell_size: int = 500
    numbering: str = X_MAJOR

    def __post_init__(self) -> None:
        if min(self.x_range, self.y_range, self.cell_size) <= 0:
            raise ValueError(f"ranges and cell size must be positive: {self}")
        if self.x_range % self.cell_size or self.y_range % self.cell_size:
            raise ValueError(f"the cell size must divide both ranges: {self}")
        if self.n_cells < 2:
            raise ValueError(
                f"a grid of one cell has no neighbours to compare with: {self}"
            )
        if self.numbering not in (X_MAJOR, Y_MAJOR):
            raise ValueError(f"numbering must be {X_MAJOR!r} or {Y_MAJOR!r}: {self}")

    @property
    def nx(self) -> int:
        return self.x_range // self.cell_size

    @property
    def ny(self) -> int:
        return self.y_range // self.cell_size

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny

    @property
    def x_stride(self) -> int:
        return self.ny if self.numbering == X_MAJOR else 1

    @property
    def y_stride(self) -> int:
        return 1 if self.numbering == X_MAJOR else self.nx


class GridPerRow(Geometry):
    """A grid whose parameters are read per row from the columns listed in `COLUMNS`."""

    COLUMNS = ("cell_size", "nx", "ny", "x_stride", "y_stride")
    cell_size, nx, ny, x_stride, y_stride = COLUMNS


# Standard grids for the hotspot reports, with 400 and 250,000 cells respectively.
COARSE_GRID = Grid(cell_size=500, numbering=X_MAJOR)
FINE_GRID = Grid(cell_size=20, numbering=Y_MAJOR)
