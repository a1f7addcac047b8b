"""Queries that run a streaming job over a table's available data and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID
from gridtally.plans import duckdb_views as views
from gridtally.sources.scratch import new_scratch_path
from gridtally.sources.tables import stream_table
from gridtally.streaming.distinct_lines import DistinctLineStream
from gridtally.streaming.hotspots import HotspotStream
from gridtally.streaming.hourly_counts import HourlyCountStream
from gridtally.streaming.rarely_high import RarelyHighStream
from gridtally.streaming.runner import await_queries


def stream_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally compute the top 50 coarse hotspots from the ``xy_points`` stream."""
    job = HotspotStream(spark, new_scratch_path(spark, "hotspot-stream"))
    await_queries(job.start(stream_table(spark, tables_dir, "xy_points")))
    return job.result()


STREAM_HOTSPOTS_SQL = f"""
WITH {views.point_density(COARSE_GRID)}
SELECT rank, cell, point_count, rdi FROM density WHERE rank <= 50"""


def stream_hourly_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ``point_feed`` readings per hour and coarse cell, dropping duplicates and late data."""
    job = HourlyCountStream(spark, new_scratch_path(spark, "hourly-count-stream"))
    await_queries(job.start(stream_table(spark, tables_dir, "point_feed")))
    return job.result()


STREAM_HOURLY_CELL_COUNTS_SQL = f"""
WITH readings AS (
    SELECT DISTINCT reading_id, x, y, make_timestamp(epoch_us(observed_at)) AS observed
    FROM point_feed
    WHERE epoch_us(arrived_at) - epoch_us(observed_at) BETWEEN -300000000 AND 7200000000),
{views.counts(COARSE_GRID, "readings")}
SELECT date_trunc('hour', observed) AS hour_start, cell, count(*) AS point_count
FROM located GROUP BY ALL"""


def stream_rarely_high_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rarely-high customers in the ``txn_feed`` stream, handling replays and corrections."""
    job = RarelyHighStream(spark, new_scratch_path(spark, "rarely-high-stream"))
    await_queries(job.start(stream_table(spark, tables_dir, "txn_feed")))
    return job.result()


STREAM_RARELY_HIGH_CUSTOMERS_SQL = f"""
WITH {views.CURRENT_VERSIONS_CTE}, {views.parsed_amounts("current_versions")}
SELECT cust_id, count(*) FILTER (amount >= 200) AS low_count,
       count(*) FILTER (amount >= 600) AS high_count
FROM priced WHERE cust_id IS NOT NULL GROUP BY cust_id
HAVING high_count > 0 AND 5 * high_count < low_count"""


def stream_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each distinct line of ``txn_file_lines`` on first arrival, excluding the placeholder."""
    job = DistinctLineStream(spark, new_scratch_path(spark, "distinct-line-stream"))
    await_queries(job.start(stream_table(spark, tables_dir, "txn_file_lines")))
    return job.result()


STREAM_DISTINCT_LINES_SQL = (
    "SELECT DISTINCT line FROM txn_file_lines WHERE line != 'some_value'"
)
