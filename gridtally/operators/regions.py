"""Find dense regions: connected components of dense cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import NEIGHBOUR_OFFSETS, Grid, cell_label
from gridtally.operators.components import label_connected_sites
from gridtally.operators.skew import join_summary
from gridtally.operators.tiles import CELL_TILE_SIDE, Lattice
from gridtally.sources.scratch import checkpoint_dataframe


def find_dense_regions(
    counts: DataFrame,
    grid: Grid,
    times_mean: float = 2,
    tile_side: int = CELL_TILE_SIDE,
) -> DataFrame:
    """Return each dense cell with its ``region``, the label of the region's lowest-numbered cell.

    A cell is dense if its count is at least ``times_mean`` times the mean count of occupied cells.
    Dense cells that share an edge or a corner (8-connectivity) belong to the same region.
    """
    counts = checkpoint_dataframe(counts)
    n_occupied, n_points = counts.agg(F.count("*"), F.sum("point_count")).first()
    dense_cells = counts.where(
        f"CAST(point_count AS DECIMAL(18, 0)) * {n_occupied} >= {times_mean} * {n_points or 0}BD"
    )
    sites = dense_cells.withColumn("site_id", grid.number())
    components = label_connected_sites(
        sites, Lattice.of_cells(grid, tile_side), np.array(NEIGHBOUR_OFFSETS)
    )
    return components.select(*counts.columns, cell_label("group_id").alias("region"))


def compute_region_totals(cells: DataFrame) -> DataFrame:
    """Compute ``region_cells`` and ``region_points`` for each region from `find_dense_regions`."""
    return cells.groupBy("region").agg(
        F.count("*").alias("region_cells"), F.sum("point_count").alias("region_points")
    )


def with_region_totals(cells: DataFrame) -> DataFrame:
    """Join the totals from `compute_region_totals` onto each dense cell."""
    return join_summary(cells, compute_region_totals(cells), "region", "region_cells")
