"""Queries for grid definitions and the point density of ``xy_points`` per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID, FINE_GRID
from gridtally.jobs.validation import report_rejected_settings
from gridtally.operators import catalogue
from gridtally.operators.density import (
    cell_counts,
    find_cells_with_empty_neighbours,
    with_cell_label,
    build_neighbour_edges,
    compute_point_density,
)
from gridtally.operators.hotspots import rank_all_cells
from gridtally.operators.spreading import smooth_counts
from gridtally.operators.zoom import build_adaptive_cells, build_count_pyramid
from gridtally.plans import duckdb_views as views
from gridtally.sources.scratch import new_scratch_path
from gridtally.sources.tables import read_table

_CELLS_CTE = f"""{views.USABLE_SETTINGS_CTE},
cells AS (
    SELECT grid_id, cell_size, 'grid_' || (i + 1) AS cell,
           if(numbering = 'x_major', i // ny, i % nx)::INT AS ix,
           if(numbering = 'x_major', i % ny, i // nx)::INT AS iy
    FROM (SELECT *, unnest(range(nx::BIGINT * ny)) AS i FROM usable))"""


def _read_xy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xy_points")


def _read_grid_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_settings")


def grid_cell_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cell bounds for each valid grid setting and report the rejected settings."""
    settings = _read_grid_settings(spark, tables_dir)
    report_rejected_settings(settings, new_scratch_path(spark, "rejected-settings"))
    return catalogue.build_cell_catalogue(settings).select(
        "grid_id", "cell", "x1", "y1", "x2", "y2"
    )


GRID_CELL_CATALOGUE_SQL = f"""
WITH {_CELLS_CTE}
SELECT grid_id, cell, ix * cell_size AS x1, iy * cell_size AS y1,
       x1 + cell_size AS x2, y1 + cell_size AS y2
FROM cells"""


def grid_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ordered adjacency list of every cell for each valid grid setting."""
    adjacency = catalogue.build_adjacency(_read_grid_settings(spark, tables_dir))
    return adjacency.select("grid_id", "cell", "n_neighbours", "neighbours")


GRID_ADJACENCY_SQL = f"""
WITH {_CELLS_CTE}, {views.NEIGHBOUR_OFFSETS_CTE}
SELECT grid_id, c.cell, count(*)::INT AS n_neighbours,
       string_agg(o.cell, '/' ORDER BY ix, iy) AS neighbours
FROM (SELECT grid_id, cell, ix + dx AS ix, iy + dy AS iy FROM cells, steps) c
JOIN cells o USING (grid_id, ix, iy) GROUP BY grid_id, c.cell"""


def grid_adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the edges from occupied fine cells to their neighbours, with both point counts."""
    return build_neighbour_edges(
        cell_counts(_read_xy_points(spark, tables_dir), FINE_GRID), FINE_GRID
    )


GRID_ADJACENCY_EDGES_SQL = f"""
WITH {views.point_density(FINE_GRID)}
SELECT cell, point_count,
       (row_number() OVER (PARTITION BY cell ORDER BY jx, jy) - 1)::INT AS position,
       neighbour, neighbour_count
FROM pairs"""


def grid_density_coarse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each occupied coarse cell's count, neighbours, neighbour mean and relative density."""
    density = compute_point_density(_read_xy_points(spark, tables_dir), COARSE_GRID)
    cells = with_cell_label(
        density.withColumn("neighbours", COARSE_GRID.neighbour_labels()), COARSE_GRID
    )
    return cells.select("cell", "point_count", "neighbours", "neighbour_mean", "rdi")


GRID_DENSITY_COARSE_SQL = f"""
WITH {views.point_density(COARSE_GRID)}
SELECT cell, point_count, neighbours, neighbour_mean, rdi FROM density"""


def grid_density_fine_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all occupied fine cells by their single-precision relative density."""
    density = compute_point_density(
        _read_xy_points(spark, tables_dir), FINE_GRID, single_precision=True
    )
    ranked = rank_all_cells(density, FINE_GRID)
    return ranked.select("cell", "point_count", "neighbour_mean", "rdi", "rank")


GRID_DENSITY_FINE_RANKED_SQL = f"""
WITH {views.point_density(FINE_GRID, precision="FLOAT")}
SELECT cell, point_count, neighbour_mean, rdi, rank::BIGINT AS rank FROM density"""


def grid_empty_neighbour_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find occupied fine cells with an empty neighbour, which would make the strict report fail."""
    counts = cell_counts(_read_xy_points(spark, tables_dir), FINE_GRID)
    return with_cell_label(
        find_cells_with_empty_neighbours(counts, FINE_GRID), FINE_GRID
    )


GRID_EMPTY_NEIGHBOUR_AUDIT_SQL = f"""
WITH {views.point_density(FINE_GRID)}
SELECT cell, point_count, count(*)::INT AS n_neighbours,
       count(*) FILTER (neighbour_count = 0)::INT AS n_empty,
       first(neighbour ORDER BY jx, jy) FILTER (neighbour_count = 0) AS first_empty
FROM pairs GROUP BY cell, point_count HAVING n_empty > 0"""


def grid_count_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate point counts at five nested cell sizes for a zoomable map."""
    return build_count_pyramid(
        cell_counts(_read_xy_points(spark, tables_dir), FINE_GRID), FINE_GRID
    )


GRID_COUNT_PYRAMID_SQL = f"""
WITH {views.counts(FINE_GRID)}
SELECT cell_size, ix // (cell_size // 20) AS ix, iy // (cell_size // 20) AS iy,
       sum(point_count)::BIGINT AS point_count, count(*) AS fine_cells,
       max(point_count) AS peak_count
FROM counts, unnest([20, 100, 500, 2500, 10000]) s(cell_size) GROUP BY 1, 2, 3"""


def grid_density_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth the fine cell counts with ten diffusion iterations to produce a heat map."""
    counts = cell_counts(_read_xy_points(spark, tables_dir), FINE_GRID)
    return with_cell_label(smooth_counts(counts, FINE_GRID), FINE_GRID)


GRID_DENSITY_SMOOTHING_SQL = f"""
WITH RECURSIVE {views.counts(FINE_GRID)},
heat AS (
    SELECT 0 AS step, ix::BIGINT AS ix, iy::BIGINT AS iy, point_count::DOUBLE AS value FROM counts
    UNION ALL
    SELECT step + 1, if(passes, ix + dx, ix), if(passes, iy + dy, iy), sum(value / 9)
    FROM (SELECT *, ix + dx BETWEEN 0 AND 499 AND iy + dy BETWEEN 0 AND 499 AS passes
          FROM heat, range(-1, 2) a(dx), range(-1, 2) b(dy) WHERE step < 10)
    GROUP BY 1, 2, 3)
SELECT 'grid_' || {views.number(FINE_GRID)} AS cell, coalesce(point_count, 0) AS point_count,
       value AS smoothed
FROM heat LEFT JOIN counts USING (ix, iy) WHERE step = 10"""


def adaptive_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an adaptive quadtree grid by splitting cells that exceed the point capacity."""
    return build_adaptive_cells(_read_xy_points(spark, tables_dir))


ADAPTIVE_GRID_CELLS_SQL = f"""
WITH RECURSIVE {views.LOCATIONS_CTE},
placed AS (
    SELECT least(x, 9999) AS x, least(y, 9999) AS y,
           0 AS x1, 0 AS y1, 10000 AS x2, 10000 AS y2, 0 AS depth
    FROM plane
    UNION ALL
    SELECT x, y, if(x < mx, x1, mx), if(y < my, y1, my), if(x < mx, mx, x2), if(y < my, my, y2),
           depth + 1
    FROM (SELECT *, (x1 + x2) // 2 AS mx, (y1 + y2) // 2 AS my,
                 count(*) OVER (PARTITION BY x1, y1) AS held
          FROM placed)
    WHERE 500 * held > (SELECT count(*) FROM plane) AND x2 - x1 >= 2 AND y2 - y1 >= 2)
SELECT x1, y1, x2, y2, depth, count(*) AS point_count FROM placed GROUP BY x1, y1, x2, y2, depth
HAVING NOT (500 * count(*) > (SELECT count(*) FROM plane) AND x2 - x1 >= 2 AND y2 - y1 >= 2)"""
