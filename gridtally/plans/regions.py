"""Queries that cluster the cells or locations of ``xy_points`` into regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import FINE_GRID
from gridtally.operators.basins import find_peak_basins
from gridtally.operators.density import cell_counts, with_cell_label
from gridtally.operators.outlines import trace_region_outlines
from gridtally.operators.proximity import cluster_by_density
from gridtally.operators.regions import find_dense_regions, with_region_totals
from gridtally.operators.spreading import compute_hotspot_catchments
from gridtally.plans import duckdb_views as views
from gridtally.sources.tables import read_table


def _compute_fine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_counts(read_table(spark, tables_dir, "xy_points"), FINE_GRID)


def dense_cell_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group dense fine cells into regions (connected components) and add per-region totals."""
    cells = with_region_totals(
        find_dense_regions(_compute_fine_counts(spark, tables_dir), FINE_GRID)
    )
    columns = ["cell", "point_count", "region", "region_cells", "region_points"]
    return with_cell_label(cells, FINE_GRID).select(*columns)


DENSE_CELL_REGIONS_SQL = f"""
WITH RECURSIVE {views.counts(FINE_GRID)}, {views.NEIGHBOUR_OFFSETS_CTE},
dense AS (
    SELECT * FROM counts QUALIFY point_count * count(*) OVER () >= 2 * sum(point_count) OVER ()),
links AS MATERIALIZED (
    SELECT a.n AS source, b.n AS target
    FROM (SELECT n, ix + dx AS ix, iy + dy AS iy FROM dense, steps) a JOIN dense b USING (ix, iy)),
reach AS (
    SELECT n, n AS origin FROM dense WHERE n NOT IN (SELECT target FROM links WHERE source < target)
    UNION
    SELECT target, origin FROM reach JOIN links ON source = n WHERE target > origin),
regions AS (SELECT n, 'grid_' || min(origin) AS region FROM reach GROUP BY n)
SELECT cell, point_count, region, count(*) OVER (PARTITION BY region) AS region_cells,
       sum(point_count) OVER (PARTITION BY region)::BIGINT AS region_points
FROM dense JOIN regions USING (n)"""


def dense_region_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each region of dense fine cells to a simplified polygon with holes for mapping."""
    return trace_region_outlines(
        find_dense_regions(_compute_fine_counts(spark, tables_dir), FINE_GRID),
        FINE_GRID,
    )


def hotspot_basins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each occupied fine cell to a local peak by hill climbing (watershed segmentation)."""
    return find_peak_basins(_compute_fine_counts(spark, tables_dir), FINE_GRID)


HOTSPOT_BASINS_SQL = f"""
WITH RECURSIVE {views.counts(FINE_GRID)},
choices AS MATERIALIZED (
    SELECT a.n, first(b.n ORDER BY b.point_count DESC, b.n) AS choice
    FROM (SELECT n, ix + dx AS ix, iy + dy AS iy
          FROM counts, range(-1, 2) p(dx), range(-1, 2) q(dy)) a
    JOIN counts b USING (ix, iy) GROUP BY a.n),
descent AS (
    SELECT n, 'grid_' || n AS peak, 0 AS moves FROM choices WHERE choice = n
    UNION ALL
    SELECT c.n, peak, moves + 1 FROM descent d JOIN choices c ON c.choice = d.n AND c.n != d.n)
SELECT cell, point_count, peak, moves,
       sum(point_count) OVER (PARTITION BY peak)::BIGINT AS basin_points
FROM counts JOIN descent USING (n)"""


def hotspot_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 50 fine hotspots' catchments: cells within 25 hops through occupied cells."""
    return compute_hotspot_catchments(
        _compute_fine_counts(spark, tables_dir), FINE_GRID
    )


HOTSPOT_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE {views.point_density(FINE_GRID)},
links AS MATERIALIZED (SELECT cell, neighbour FROM pairs WHERE neighbour_count > 0),
walks AS (
    SELECT cell, 0 AS hops, n AS origin FROM density WHERE rank <= 50
    UNION ALL
    SELECT neighbour, hops + 1, min(origin) FROM walks JOIN links USING (cell)
    WHERE hops < 25 GROUP BY 1, 2)
SELECT cell, min(hops) AS hops, 'grid_' || arg_min(origin, hops) AS hotspot
FROM walks GROUP BY cell"""


def point_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hotspots of arbitrary shape by density-based clustering (DBSCAN) of the points."""
    return cluster_by_density(read_table(spark, tables_dir, "xy_points"))


POINT_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {views.LOCATIONS_CTE},
near AS MATERIALIZED (
    SELECT id, 10001 * x::BIGINT + y AS other, point_count
    FROM (SELECT 10001 * x::BIGINT + y AS id, x + dx AS x, y + dy AS y
          FROM locations, range(-5, 6) p(dx), range(-5, 6) q(dy) WHERE dx * dx + dy * dy <= 25)
    JOIN locations USING (x, y)),
cores AS MATERIALIZED (
    SELECT id FROM near GROUP BY id
    HAVING sum(point_count) >= greatest(4, (SELECT count(*) FROM plane) / 100000)),
links AS MATERIALIZED (
    SELECT id, other FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
clusters(id, cluster_id) USING KEY (id) AS (
    SELECT id, id FROM cores
    UNION ALL
    SELECT l.other, min(c.cluster_id)
    FROM clusters c JOIN links l USING (id) JOIN recurring.clusters known ON known.id = l.other
    WHERE c.cluster_id < known.cluster_id GROUP BY l.other)
SELECT (n.id // 10001)::INT AS x, (n.id % 10001)::INT AS y,
       CASE WHEN bool_or(c.id = n.id) THEN 'core' WHEN count(c.id) > 0 THEN 'border'
            ELSE 'noise' END AS role,
       min(c.cluster_id) AS cluster_id
FROM near n LEFT JOIN clusters c ON c.id = n.other GROUP BY n.id"""
