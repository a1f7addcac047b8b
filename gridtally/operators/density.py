"""Point counts per cell, and density relative to neighbouring cells.

Points are counted first using map-side partial aggregation, so dense cells cause no skew and later
stages scale with the number of occupied cells rather than points. Neighbour aggregates are then
computed by exploding each count to its adjacent cells, which needs no join or lookup table.

``by`` names additional grouping columns, such as a day or a grid's dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import BLOCK_OFFSETS, CENTRE_SLOT, Geometry, Grid
from gridtally.operators.points import assign_cells, assign_touching_cells
from gridtally.sources.scratch import checkpoint_dataframe

_BLOCK_OFFSETS_SQL = ", ".join(
    f"named_struct('slot', {slot}, 'dx', {dx}, 'dy', {dy})"
    for slot, (dx, dy) in enumerate(BLOCK_OFFSETS)
)


class EmptyNeighbourError(ValueError):
    """Raised when an occupied cell has an empty neighbour but all neighbours must be occupied."""


def cell_counts(points: DataFrame, grid: Geometry, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``point_count`` of each occupied cell (``ix``, ``iy``)."""
    return (
        assign_cells(points, grid)
        .groupBy(*by, "ix", "iy")
        .agg(F.count("*").alias("point_count"))
    )


def count_points_touching_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Count points like `cell_counts`, but include each point in every cell it touches.

    ``shared_count`` is the number of a cell's points that are also counted in other cells.
    """
    return (
        assign_touching_cells(points, grid)
        .groupBy("ix", "iy")
        .agg(
            F.count("*").alias("point_count"),
            F.count_if("shared").alias("shared_count"),
        )
    )


def with_cell_label(cells: DataFrame, grid: Geometry) -> DataFrame:
    """Replace ``ix`` and ``iy`` with the ``cell`` label, as the first column."""
    return cells.select(grid.label().alias("cell"), "*").drop("ix", "iy")


def explode_to_neighbourhood(cells: DataFrame, grid: Geometry) -> DataFrame:
    """Explode each row into one row for its own cell and one per neighbour.

    ``ix`` and ``iy`` become the target cell. ``slot``, ``dx`` and ``dy`` give the offset to it.
    """
    return (
        cells.selectExpr("*", f"inline(array({_BLOCK_OFFSETS_SQL}))")
        .withColumns({"ix": F.expr("ix + dx"), "iy": F.expr("iy + dy")})
        .where(grid.has_cell())
    )


def add_neighbour_totals(
    counts: DataFrame, grid: Geometry, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``neighbour_total``, the sum of the neighbours' ``point_count``.

    Empty cells adjacent to an occupied cell also get a row. All non-key columns must be counts,
    and are 0 for those cells.
    """
    keys = [*by, "ix", "iy"]
    centre_counts = [
        F.expr(f"sum(if(slot = {CENTRE_SLOT}, {name}, 0)) AS {name}")
        for name in counts.columns
        if name not in keys
    ]
    neighbour_total = F.expr(
        f"sum(if(slot = {CENTRE_SLOT}, 0, point_count)) AS neighbour_total"
    )
    return (
        explode_to_neighbourhood(counts, grid)
        .groupBy(*keys)
        .agg(*centre_counts, neighbour_total)
    )


def compute_relative_density(
    counts: DataFrame,
    grid: Geometry,
    by: Sequence[str] = (),
    single_precision: bool = False,
) -> DataFrame:
    """Add the relative density index ``rdi``: a cell's count divided by its ``neighbour_mean``.

    The mean is rounded down to an integer and counts empty neighbours as 0. The index is null when
    the mean is 0. With ``single_precision`` the division is done in 32-bit floats.
    """
    rdi = (
        "float(try_divide(float(point_count), float(neighbour_mean)))"
        if single_precision
        else "try_divide(point_count, neighbour_mean)"
    )
    return (
        add_neighbour_totals(counts, grid, by)
        .where("point_count > 0")
        .withColumn("n_neighbours", grid.degree())
        .selectExpr("*", "neighbour_total div n_neighbours AS neighbour_mean")
        .selectExpr(*counts.columns, "neighbour_mean", f"{rdi} AS rdi")
    )


def compute_point_density(
    points: DataFrame, grid: Grid, single_precision: bool = False
) -> DataFrame:
    """Count points per occupied cell and apply `compute_relative_density`."""
    return compute_relative_density(
        cell_counts(points, grid), grid, single_precision=single_precision
    )


def build_neighbour_edges(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per occupied ``cell`` and ``neighbour``, with ``neighbour_count`` (0 if empty).

    ``position`` is the neighbour's zero-based index, ordered by ``ix`` and then ``iy``.
    """
    counts = checkpoint_dataframe(counts).withColumn("cell", grid.label())
    edges = counts.select(
        "cell",
        "point_count",
        F.posexplode(grid.neighbours().cell).alias("position", "neighbour"),
    )
    neighbour_counts = counts.selectExpr(
        "cell AS neighbour", "point_count AS neighbour_count"
    )
    joined = edges.join(neighbour_counts, "neighbour", "left")
    return joined.selectExpr(
        *edges.columns, "zeroifnull(neighbour_count) AS neighbour_count"
    )


def find_cells_with_empty_neighbours(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return the occupied cells that have empty neighbours.

    Includes ``n_neighbours``, ``n_empty`` and ``first_empty``.
    """
    # Relative to the target cell, the source cell is in the opposite slot.
    source_slot = f"{len(BLOCK_OFFSETS) - 1} - slot"
    return (
        explode_to_neighbourhood(counts, grid)
        .groupBy("ix", "iy")
        .agg(
            F.expr(f"sum(if(slot = {CENTRE_SLOT}, point_count, 0)) AS point_count"),
            F.expr(f"bit_or(shiftleft(1, {source_slot})) AS occupied_slots"),
        )
        .withColumns({"n_neighbours": grid.degree(), "around": grid.neighbours()})
        .selectExpr(
            "ix",
            "iy",
            "point_count",
            "n_neighbours",
            "n_neighbours + 1 - bit_count(occupied_slots) AS n_empty",
            "get(filter(around, n -> getbit(occupied_slots, n.slot) = 0), 0).cell AS first_empty",
        )
        .where("point_count > 0 AND n_empty > 0")
    )


def require_occupied_neighbours(counts: DataFrame, grid: Grid) -> None:
    """Raise `EmptyNeighbourError` for the first occupied cell that has an empty neighbour."""
    violations = find_cells_with_empty_neighbours(counts, grid).withColumn(
        "cell", grid.label()
    )
    first = violations.orderBy(grid.number()).first()
    if first is not None:
        raise EmptyNeighbourError(
            f"{first.cell} has the empty neighbour {first.first_empty}"
        )


def add_gi_star_scores(counts: DataFrame, grid: Grid) -> DataFrame:
    """Add ``block_count`` and its Getis-Ord Gi* ``z_score`` to each occupied cell.

    The score is the number of standard deviations by which the cell's 3 x 3 block total exceeds the
    expected total of as many random cells, including empty ones. It is null if all counts are equal.
    """
    counts = checkpoint_dataframe(counts)
    exact_count = F.col("point_count").cast("decimal(18, 0)")
    sums = counts.agg(F.sum(exact_count), F.sum(exact_count * exact_count)).first()
    total, sum_of_squares = (int(value or 0) for value in sums)
    n = grid.n_cells
    mean = total / n
    variance = (n * sum_of_squares - total**2) / n**2
    return (
        add_neighbour_totals(counts, grid)
        .where("point_count > 0")
        .withColumn("width", (grid.degree() + 1).cast("double"))
        .selectExpr(
            "ix",
            "iy",
            "point_count",
            "point_count + neighbour_total AS block_count",
            f"""try_divide(
                point_count + neighbour_total - {mean}D * width,
                sqrt({variance}D * width * ({n} - width) / {n - 1})) AS z_score""",
        )
    )
