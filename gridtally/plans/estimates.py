"""Approximate queries that run in a single inexpensive pass with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.grid import COARSE_GRID
from gridtally.operators import sampling, sketches
from gridtally.operators.density import with_cell_label
from gridtally.sources.tables import read_table


def txn_amount_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate amount percentiles per basket size to help choose the report's thresholds."""
    return sketches.estimate_amount_quantiles(read_table(spark, tables, "txn_records"))


def txn_distinct_customers_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct customers per basket size for amounts of at least 200 and 600."""
    return sketches.estimate_distinct_customers(
        read_table(spark, tables, "txn_records")
    )


def txn_heavy_customers_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter customers whose transaction volume skews per-customer results."""
    return sketches.find_heavy_hitter_customers(
        read_table(spark, tables, "txn_records")
    )


def cell_distinct_locations_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct locations per coarse cell to distinguish dense areas from duplicates."""
    points = read_table(spark, tables, "xy_points")
    return with_cell_label(
        sketches.estimate_distinct_locations(points, COARSE_GRID), COARSE_GRID
    )


def grid_density_sampled(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the coarse density table from a 10% random sample of the points."""
    points = read_table(spark, tables, "xy_points")
    return with_cell_label(
        sampling.estimate_density_from_sample(points, COARSE_GRID), COARSE_GRID
    )


def points_sample_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Sample up to 100 points per coarse cell, with sampling weights, for plotting."""
    points = read_table(spark, tables, "xy_points")
    return with_cell_label(sampling.sample_per_cell(points, COARSE_GRID), COARSE_GRID)
