"""Queries that write a table to the shared scratch directory and read the results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID, FINE_GRID
from gridtally.jobs.density_store import DensityStore
from gridtally.jobs.point_store import PointStore
from gridtally.jobs.transaction_store import TransactionStore
from gridtally.jobs.version_history import store_version_history
from gridtally.operators.points import Box
from gridtally.plans import duckdb_views as views
from gridtally.plans.points import STUDY_AREA
from gridtally.sources.scratch import new_scratch_path
from gridtally.sources.tables import read_table


def _build_point_store(spark: SparkSession, tables_dir: str) -> PointStore:
    store = PointStore(spark, new_scratch_path(spark, "point-store"))
    store.replace(read_table(spark, tables_dir, "xy_points"))
    return store


def points_store_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the points partitioned by coarse cell and return the store's index."""
    return _build_point_store(spark, tables_dir).index()


POINTS_STORE_BY_CELL_SQL = f"""
WITH {views.counts(COARSE_GRID)}
SELECT cell, count(*) AS point_count,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM located GROUP BY cell"""


def points_in_box_from_store(
    spark: SparkSession, tables_dir: str, box: Box = STUDY_AREA
) -> DataFrame:
    """Partition the points by coarse cell and query ``box``, scanning only overlapping cells."""
    return _build_point_store(spark, tables_dir).points_in(box)


POINTS_IN_BOX_FROM_STORE_SQL = f"""
WITH {views.counts(COARSE_GRID)}
SELECT x, y, cell FROM located WHERE x BETWEEN 2000 AND 4000 AND y BETWEEN 3000 AND 5000"""


def txn_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the new and corrected transactions in ``txn_feed`` and return the merged table."""
    store = TransactionStore(spark, new_scratch_path(spark, "transaction-store"))
    store.load(read_table(spark, tables_dir, "txn_records"))
    store.merge(read_table(spark, tables_dir, "txn_feed"))
    store.compact()
    return store.transactions()


TXN_FEED_UPSERT_SQL = f"""
WITH {views.CURRENT_VERSIONS_CTE}
SELECT trans_id, cust_id, transaction_amount, num_of_items, descr, delivery_id FROM current_versions
UNION ALL
SELECT *, NULL FROM txn_records ANTI JOIN current_versions USING (trans_id)"""


def grid_density_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored fine density of ``xy_points`` after daily merges from ``point_feed``."""
    store = DensityStore(spark, new_scratch_path(spark, "density-store"))
    store.create(read_table(spark, tables_dir, "xy_points"))
    store.merge(read_table(spark, tables_dir, "point_feed"))
    return store.density()


GRID_DENSITY_REFRESH_SQL = f"""
WITH all_points AS (
    SELECT x, y, 0 AS from_feed FROM xy_points
    UNION ALL
    SELECT x, y, 1 FROM (SELECT DISTINCT reading_id, x, y, observed_at FROM point_feed)),
{views.point_density(FINE_GRID, "all_points")},
added AS (SELECT cell, sum(from_feed)::BIGINT AS added_count FROM located GROUP BY cell)
SELECT cell, point_count, added_count, rdi FROM density JOIN added USING (cell)"""


def txn_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return every version in ``txn_feed`` with its validity interval (SCD Type 2)."""
    feed = read_table(spark, tables_dir, "txn_feed")
    return store_version_history(feed, new_scratch_path(spark, "version-history"))


TXN_VERSION_HISTORY_SQL = """
SELECT trans_id, (row_number() OVER in_order)::INT AS version, delivery_id, cust_id,
       transaction_amount, num_of_items, descr, booked_at AS valid_from,
       lead(booked_at) OVER in_order AS valid_to,
       lead(delivery_id) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT ON (delivery_id) * FROM txn_feed WHERE trans_id != '')
WINDOW in_order AS (PARTITION BY trans_id ORDER BY booked_at NULLS FIRST, delivery_id)"""
