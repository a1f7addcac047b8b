"""Queries that filter, label, validate and count the points in ``xy_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID
from gridtally.jobs.validation import validate_points
from gridtally.operators.boxes import summarise_boxes
from gridtally.operators.nearest import find_nearest_locations
from gridtally.operators.points import (
    Box,
    assign_cells,
    assign_touching_cells,
    filter_within_box,
)
from gridtally.operators.proximity import count_within_radius
from gridtally.plans import duckdb_views as views
from gridtally.sources.generated import generate_uniform_points
from gridtally.sources.scratch import new_scratch_path
from gridtally.sources.tables import read_table

STUDY_AREA = Box(2000, 3000, 4000, 5000)


def _read_xy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xy_points")


def random_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate a reproducible uniform random baseline with the same row count as ``xy_points``."""
    return generate_uniform_points(spark, _read_xy_points(spark, tables_dir).count())


def points_in_box(
    spark: SparkSession, tables_dir: str, box: Box = STUDY_AREA
) -> DataFrame:
    """Return the points within a bounding box, including its boundary."""
    return filter_within_box(_read_xy_points(spark, tables_dir), box)


POINTS_IN_BOX_SQL = f"""
WITH {views.LOCATIONS_CTE}
SELECT * FROM plane WHERE x BETWEEN 2000 AND 4000 AND y BETWEEN 3000 AND 5000"""


def points_assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point to a single coarse cell."""
    point_cells = assign_cells(_read_xy_points(spark, tables_dir), COARSE_GRID)
    return point_cells.select("x", "y", COARSE_GRID.label().alias("cell"))


POINTS_ASSIGN_CELLS_SQL = (
    f"WITH {views.counts(COARSE_GRID)} SELECT x, y, cell FROM located"
)


def points_touching_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point to every coarse cell that it touches."""
    point_cells = assign_touching_cells(_read_xy_points(spark, tables_dir), COARSE_GRID)
    return point_cells.select("x", "y", COARSE_GRID.label().alias("cell"))


POINTS_TOUCHING_CELLS_SQL = f"WITH {views.TOUCHING_CTE} SELECT x, y, cell FROM touching"


def point_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count points by validation status for each standard grid and quarantine invalid points."""
    return validate_points(
        _read_xy_points(spark, tables_dir), new_scratch_path(spark, "point-quarantine")
    )


POINT_VALIDATION_SUMMARY_SQL = """
WITH sizes AS (SELECT unnest([500, 20]) AS cell_size),
statuses AS (SELECT unnest(['missing', 'not_finite', 'outside', 'folded', 'inside']) AS status),
judged AS (
    SELECT cell_size, least(trunc(x), trunc(y)) AS low, greatest(trunc(x), trunc(y)) AS high,
           CASE WHEN x IS NULL OR y IS NULL THEN 'missing'
                WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'not_finite'
                WHEN low <= -cell_size OR high >= 10000 + cell_size THEN 'outside'
                WHEN low < 0 OR high >= 10000 THEN 'folded'
                ELSE 'inside' END AS status
    FROM xy_points, sizes)
SELECT cell_size, status, count(judged.status) AS point_count
FROM sizes CROSS JOIN statuses LEFT JOIN judged USING (cell_size, status) GROUP BY ALL"""


def box_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count and centroid of the points in each bounding box of ``search_boxes``."""
    return summarise_boxes(
        _read_xy_points(spark, tables_dir),
        read_table(spark, tables_dir, "search_boxes"),
    )


BOX_POINT_COUNTS_SQL = """
SELECT box_id, count(x) AS point_count, avg(x) AS mean_x, avg(y) AS mean_y
FROM search_boxes
LEFT JOIN (SELECT trunc(x::DOUBLE) AS x, trunc(y::DOUBLE) AS y FROM xy_points)
  ON x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2
GROUP BY box_id"""


def location_radius_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each location's nearby point count and nearest-neighbour distance within radius 5."""
    return count_within_radius(_read_xy_points(spark, tables_dir))


LOCATION_RADIUS_COUNTS_SQL = f"""
WITH {views.LOCATIONS_CTE},
reach AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS distance
    FROM locations, range(-5, 6) a(dx), range(-5, 6) b(dy) WHERE distance > 0 AND distance <= 5)
SELECT r.x, r.y, r.point_count, coalesce(sum(o.point_count), 0)::BIGINT AS nearby_count,
       min(distance) FILTER (o.x IS NOT NULL) AS nearest_distance
FROM reach r LEFT JOIN locations o ON o.x = r.x + dx AND o.y = r.y + dy GROUP BY ALL"""


def feed_nearest_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the three nearest ``xy_points`` locations for each location in ``point_feed``."""
    feed, reference_points = (
        read_table(spark, tables_dir, name) for name in ("point_feed", "xy_points")
    )
    return find_nearest_locations(feed, reference_points)


FEED_NEAREST_LOCATIONS_SQL = f"""
WITH {views.LOCATIONS_CTE},
wanted AS (
    SELECT DISTINCT trunc(x)::INT AS x, trunc(y)::INT AS y FROM point_feed
    WHERE trunc(x) BETWEEN 0 AND 10000 AND trunc(y) BETWEEN 0 AND 10000),
nearest AS (
    SELECT w.x, w.y, min(((w.x - k.x) * (w.x - k.x) + (w.y - k.y) * (w.y - k.y)) * 10000000000
                         + k.x * 100000 + k.y, 3) AS codes
    FROM wanted w, locations k GROUP BY ALL),
matches AS (SELECT x, y, generate_subscripts(codes, 1) AS rank, unnest(codes) AS code FROM nearest)
SELECT m.x, m.y, rank::INT AS rank, k.x AS known_x, k.y AS known_y,
       sqrt(code // 10000000000) AS distance, point_count AS known_count
FROM matches m JOIN locations k ON k.x * 100000 + k.y = code % 10000000000"""
