"""Hotspot reports listing the cells with the highest relative density and their neighbours.

The point CSV files are scanned once to count both the points per cell and the rejected rows (those
that map to no cell). All later steps use the aggregated counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.formatting import format_shortest_float
from gridtally.grid import COARSE_GRID, FINE_GRID, Grid
from gridtally.operators.density import (
    compute_relative_density,
    require_occupied_neighbours,
)
from gridtally.operators.hotspots import (
    TOP_CELLS,
    format_as_labelled_list,
    format_as_slash_lists,
    get_hotspot_neighbours,
)
from gridtally.operators.points import truncate_points
from gridtally.sources.files import read_points
from gridtally.sources.filesystem import require_new_path
from gridtally.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

# Line format for the fine report: cell, relative density index (RDI) and labelled neighbours.
REPORT_LINE = "GRID: %s RDI: %s || Neighbours: %s"


class RejectedRowsError(ValueError):
    """Raised when the number of rows that map to no cell exceeds the allowed maximum."""


@dataclass(frozen=True)
class HotspotReport:
    """Hotspots in rank order, with the accepted and rejected input row counts."""

    hotspots: DataFrame
    accepted_rows: int
    rejected_rows: int


def run_coarse_report(
    spark: SparkSession,
    location: str,
    output: str,
    grid: Grid = COARSE_GRID,
    k: int = TOP_CELLS,
    max_rejected: int | None = None,
) -> HotspotReport:
    """Report the hotspots with their neighbours' density indices to four decimal places.

    Writes one CSV file in rank order to ``output``, which must not exist. Rows that map to no cell
    are dropped; more than ``max_rejected`` (unlimited by default) raises `RejectedRowsError`.
    """
    require_new_path(spark, output)
    counts, n_accepted, n_rejected = _count_points(spark, location, grid, max_rejected)
    neighbours = get_hotspot_neighbours(compute_relative_density(counts, grid), grid, k)
    hotspots = checkpoint_dataframe(format_as_slash_lists(neighbours))
    hotspots.write.csv(output, header=True)
    return HotspotReport(hotspots, n_accepted, n_rejected)


def run_fine_report(
    spark: SparkSession,
    location: str,
    output: str,
    grid: Grid = FINE_GRID,
    k: int = TOP_CELLS,
    strict: bool = False,
    max_rejected: int | None = None,
) -> HotspotReport:
    """Report the hotspots in single precision, with a labelled list of their neighbours.

    Writes one text file to ``output``, which must not exist, with a `REPORT_LINE` per cell in rank
    order. With ``strict``, raises `EmptyNeighbourError` if an occupied cell has an empty neighbour.
    See `run_coarse_report` for ``max_rejected``.
    """
    require_new_path(spark, output)
    counts, n_accepted, n_rejected = _count_points(spark, location, grid, max_rejected)
    if strict:
        require_occupied_neighbours(counts, grid)
    density = compute_relative_density(counts, grid, single_precision=True)
    hotspots = checkpoint_dataframe(
        format_as_labelled_list(get_hotspot_neighbours(density, grid, k))
    )
    line = F.format_string(
        REPORT_LINE, "cell", format_shortest_float(F.col("rdi")), "neighbours_rdi"
    )
    hotspots.select(line).write.text(output)
    return HotspotReport(hotspots, n_accepted, n_rejected)


def _count_points(
    spark: SparkSession, location: str, grid: Grid, max_rejected: int | None
) -> tuple[DataFrame, int, int]:
    """Return the per-cell point counts and the accepted and rejected row counts."""
    is_accepted = grid.accepts()
    cell_cols = [
        F.when(is_accepted, index).alias(name)
        for name, index in grid.cell_of_point().items()
    ]
    points = truncate_points(read_points(spark, location))
    counts = checkpoint_dataframe(
        points.groupBy(*cell_cols).agg(F.count("*").alias("point_count"))
    )
    n_accepted, n_rejected = counts.selectExpr(
        "coalesce(sum(point_count) FILTER (WHERE ix IS NOT NULL), 0)",
        "coalesce(sum(point_count) FILTER (WHERE ix IS NULL), 0)",
    ).first()
    if max_rejected is not None and n_rejected > max_rejected:
        raise RejectedRowsError(
            f"{n_rejected} rows fit no cell, and at most {max_rejected} may"
        )
    level = logging.WARNING if n_rejected else logging.INFO
    log.log(
        level,
        "%s: %d points counted, %d rows rejected",
        location,
        n_accepted,
        n_rejected,
    )
    return counts.where("ix IS NOT NULL"), n_accepted, n_rejected
