"""Queries that detect and analyse hotspots, the cells densest relative to their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID, FINE_GRID
from gridtally.operators import hotspots
from gridtally.operators.density import (
    cell_counts,
    with_cell_label,
    compute_point_density,
    compute_relative_density,
    add_gi_star_scores,
    count_points_touching_cells,
)
from gridtally.operators.episodes import find_crowding_episodes
from gridtally.plans import duckdb_views as views
from gridtally.sources.tables import read_table


def _read_xy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xy_points")


def grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the coarse hotspot report from the ``xy_points`` table instead of input files."""
    density = compute_point_density(_read_xy_points(spark, tables_dir), COARSE_GRID)
    return hotspots.format_as_slash_lists(
        hotspots.get_hotspot_neighbours(density, COARSE_GRID)
    )


GRID_HOTSPOTS_SQL = f"WITH {views.slash_list_report(COARSE_GRID)} SELECT * FROM report"


def grid_hotspots_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fine hotspot report from the ``xy_points`` table instead of input files."""
    density = compute_point_density(
        _read_xy_points(spark, tables_dir), FINE_GRID, single_precision=True
    )
    return hotspots.format_as_labelled_list(
        hotspots.get_hotspot_neighbours(density, FINE_GRID)
    )


GRID_HOTSPOTS_LABELLED_SQL = (
    f"WITH {views.labelled_list_report(FINE_GRID)} SELECT * FROM report"
)


def hotspots_all_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 50 hotspots per valid grid setting, to compare cell sizes and extents."""
    settings = read_table(spark, tables_dir, "grid_settings")
    return hotspots.rank_hotspots_per_setting(
        _read_xy_points(spark, tables_dir), settings
    )


HOTSPOTS_ALL_GRIDS_SQL = f"""
WITH {views.USABLE_SETTINGS_CTE}, {views.NEIGHBOUR_OFFSETS_CTE},
counts AS (
    SELECT grid_id, nx, ny, numbering,
           least(greatest(floor(trunc(x::DOUBLE) / cell_size), 0), nx - 1)::BIGINT AS ix,
           least(greatest(floor(trunc(y::DOUBLE) / cell_size), 0), ny - 1)::BIGINT AS iy,
           count(*) AS point_count
    FROM xy_points, usable
    WHERE trunc(x) > -cell_size AND trunc(x) < x_range::DOUBLE + cell_size
      AND trunc(y) > -cell_size AND trunc(y) < y_range::DOUBLE + cell_size
    GROUP BY ALL),
density AS (
    SELECT c.grid_id, c.point_count,
           1 + if(c.numbering = 'x_major', c.ix * c.ny + c.iy, c.iy * c.nx + c.ix) AS n,
           c.point_count / nullif(coalesce(sum(o.point_count), 0) // count(*), 0) AS rdi
    FROM (SELECT *, ix + dx AS jx, iy + dy AS jy FROM counts, steps) c
    LEFT JOIN counts o ON o.grid_id = c.grid_id AND o.ix = jx AND o.iy = jy
    WHERE jx BETWEEN 0 AND c.nx - 1 AND jy BETWEEN 0 AND c.ny - 1 GROUP BY 1, 2, 3)
SELECT grid_id,
       row_number() OVER (PARTITION BY grid_id ORDER BY rdi DESC NULLS LAST, n)::INT AS rank,
       'grid_' || n AS cell, point_count, rdi
FROM density QUALIFY rank <= 50"""


def hotspots_shared_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 50 coarse hotspots, counting boundary points in every cell they touch."""
    counts = count_points_touching_cells(
        _read_xy_points(spark, tables_dir), COARSE_GRID
    )
    top_cells = hotspots.get_top_cells(
        compute_relative_density(counts, COARSE_GRID), COARSE_GRID
    )
    return top_cells.select("rank", "cell", "point_count", "shared_count", "rdi")


HOTSPOTS_SHARED_BORDERS_SQL = f"""
WITH {views.TOUCHING_CTE},
counts AS (SELECT ix, iy, n, cell, count(*) AS point_count FROM touching GROUP BY ALL),
{views.density(COARSE_GRID)},
shared AS (
    SELECT cell, count(*) FILTER (cells_here > 1) AS shared_count
    FROM (SELECT cell, count(DISTINCT cell) OVER (PARTITION BY x, y) AS cells_here FROM touching)
    GROUP BY cell)
SELECT rank, cell, point_count, shared_count, rdi
FROM density JOIN shared USING (cell) WHERE rank <= 50"""


def hotspot_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three fine cells by point count in each of the top 50 coarse hotspots."""
    return hotspots.drill_down(
        _read_xy_points(spark, tables_dir), COARSE_GRID, FINE_GRID
    )


HOTSPOT_DRILLDOWN_SQL = f"""
WITH {views.point_density(COARSE_GRID)},
fine AS (
    SELECT cell, count(*) AS fine_count,
           500 * least(greatest(y // 20, 0), 499) + least(greatest(x // 20, 0), 499) + 1 AS m
    FROM located GROUP BY ALL)
SELECT rank, cell,
       row_number() OVER (PARTITION BY cell ORDER BY fine_count DESC, m)::INT AS fine_rank,
       'grid_' || m AS fine_cell, fine_count, fine_count / point_count AS share
FROM density JOIN fine USING (cell) WHERE rank <= 50 QUALIFY fine_rank <= 3"""


def points_in_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points in the top 50 fine hotspots."""
    return hotspots.get_hotspot_points(_read_xy_points(spark, tables_dir), FINE_GRID)


POINTS_IN_HOTSPOTS_SQL = f"""
WITH {views.point_density(FINE_GRID)}
SELECT x, y, cell, rank FROM located JOIN density USING (cell) WHERE rank <= 50"""


def hotspot_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of each occupied fine cell's neighbourhood."""
    counts = cell_counts(_read_xy_points(spark, tables_dir), FINE_GRID)
    return with_cell_label(add_gi_star_scores(counts, FINE_GRID), FINE_GRID)


HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH {views.point_density(FINE_GRID)},
overall AS (
    SELECT avg(coalesce(point_count, 0)) AS m, stddev_pop(coalesce(point_count, 0)) AS s
    FROM range(1, 250001) r(n) LEFT JOIN counts USING (n)),
blocks AS (
    SELECT cell, point_count, (point_count + sum(neighbour_count))::BIGINT AS block_count,
           count(*) + 1 AS w
    FROM pairs GROUP BY cell, point_count)
SELECT cell, point_count, block_count,
       (block_count - m * w) / nullif(s * sqrt((250000 * w - w * w) / 249999), 0) AS z_score
FROM blocks, overall"""


def hotspot_random_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the top 50 coarse relative densities with a uniform random baseline of equal size."""
    return hotspots.compare_to_random_baseline(
        cell_counts(_read_xy_points(spark, tables_dir), COARSE_GRID), COARSE_GRID
    )


def hotspot_daily_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each day's top 50 coarse hotspots in ``point_feed`` with their previous-day ranks."""
    return hotspots.rank_daily_hotspots(
        read_table(spark, tables_dir, "point_feed"), COARSE_GRID
    )


HOTSPOT_DAILY_SHIFT_SQL = f"""
WITH readings AS (
    SELECT DISTINCT reading_id, x, y, observed_at,
           make_timestamp(epoch_us(observed_at))::DATE AS day
    FROM point_feed WHERE observed_at IS NOT NULL),
{views.counts(COARSE_GRID, "readings", by="day")}, {views.density(COARSE_GRID, by="day")}
SELECT d.day, d.rank, d.cell, d.point_count, d.rdi, p.rank AS previous_rank
FROM density d LEFT JOIN density p ON p.cell = d.cell AND p.day = d.day - 1 WHERE d.rank <= 50"""


def crowd_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods in ``point_feed`` when a coarse cell far exceeded its expected point count."""
    return find_crowding_episodes(read_table(spark, tables_dir, "point_feed"))


CROWD_EPISODES_SQL = f"""
WITH readings AS (
    SELECT DISTINCT reading_id, x, y, observed_at,
           floor(epoch_us(observed_at) / 3600e6)::BIGINT AS hour
    FROM point_feed WHERE observed_at IS NOT NULL),
{views.counts(COARSE_GRID, "readings", by="hour")},
crowded AS (
    SELECT *, sum(point_count) OVER () AS total,
           sum(point_count) OVER (PARTITION BY cell)
           * sum(point_count) OVER (PARTITION BY hour) AS product
    FROM counts QUALIFY point_count >= 3 AND point_count * total >= 3 * product),
starts AS (SELECT cell, hour FROM crowded EXCEPT SELECT cell, hour + 1 FROM crowded)
SELECT c.cell, make_timestamp(s.hour * 3600000000) AS started_at,
       make_timestamp((max(c.hour) + 1) * 3600000000) AS ended_at,
       sum(c.point_count)::BIGINT AS point_count, sum(product / total) AS expected_count,
       max(c.point_count) AS peak_count
FROM crowded c ASOF JOIN starts s ON c.cell = s.cell AND c.hour >= s.hour
GROUP BY c.cell, s.hour"""
