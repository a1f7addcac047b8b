"""A density table that is updated incrementally, without rescanning historical points."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.times import utc_date
from gridtally.grid import FINE_GRID, Grid
from gridtally.operators import feeds
from gridtally.operators.density import (
    cell_counts,
    with_cell_label,
    compute_relative_density,
)
from gridtally.operators.points import assign_cells
from gridtally.sources import schemas
from gridtally.sources.stored import AppendTable, SnapshotTable, VersionedTable

_READINGS_SCHEMA = f"{schemas.READINGS}, arrived_on date, period int"
_INCREMENTS_SCHEMA = "arrived_on date, ix int, iy int, added_count bigint"
_COUNTS_SCHEMA = "ix int, iy int, point_count bigint, added_count bigint"
_DENSITY_SCHEMA = "cell string, point_count bigint, added_count bigint, rdi double"


class DensityStore:
    """Stores the cell density of a base set of points plus all subsequently merged readings.

    New readings are first appended to a ledger, which is used to deduplicate redeliveries. It is
    partitioned by observation date, and a merge reads only the partitions present in its feed. New
    readings are then counted by arrival date and cell, and the increments added to the cell counts.
    Each table is published under the source version it has processed, so merges are idempotent
    and an interrupted merge is completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str, grid: Grid = FINE_GRID) -> None:
        self._grid = grid
        self._ledger = AppendTable(spark, f"{path}/readings", _READINGS_SCHEMA)
        self._increments = AppendTable(spark, f"{path}/increments", _INCREMENTS_SCHEMA)
        self._counts = SnapshotTable(spark, f"{path}/cell_counts", _COUNTS_SCHEMA)
        self._density = SnapshotTable(spark, f"{path}/density", _DENSITY_SCHEMA)

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return bool(self._counts.versions())

    def create(self, points: DataFrame) -> None:
        """Initialise the store with the density of the base points."""
        if self.exists():
            raise FileExistsError("the density store has its base points already")
        self._counts.publish(
            cell_counts(points, self._grid).selectExpr("*", "0L AS added_count")
        )
        self._publish_density()

    def merge(self, feed: DataFrame) -> None:
        """Merge new readings from the feed, as one increment per UTC arrival date."""
        if not self.exists():
            raise FileNotFoundError("create the density store before merging into it")
        version = max(self._ledger.versions(), default=0) + 1
        self._ledger.publish(self._new_readings(feed), version, partition_by=["period"])
        readings = assign_cells(
            _read_pending_rows(self._increments, self._ledger), self._grid
        )
        increments = readings.groupBy("arrived_on", "ix", "iy").count()
        self._increments.publish(
            increments.withColumnRenamed("count", "added_count"), version
        )
        self._add_to_counts(_read_pending_rows(self._counts, self._increments), version)
        self._publish_density()

    def density(self) -> DataFrame:
        """Return ``point_count``, ``added_count`` and ``rdi`` for each occupied ``cell``.

        ``added_count`` is the number of points that came from merged readings.
        """
        return self._density.read()

    def _new_readings(self, feed: DataFrame) -> DataFrame:
        observed_day = feeds.observed_period_id(timedelta(days=1))
        existing = self._ledger.read_partitions(
            "period", feeds.list_periods(feed, observed_day)
        )
        first_arrival = F.min(utc_date("arrived_at")).alias("arrived_on")
        readings = feed.groupBy(*feeds.READING_COLUMNS).agg(first_arrival)
        new_readings = feeds.unknown_readings(readings, existing).withColumn(
            "period", observed_day
        )
        return new_readings.hint("rebalance", "period")

    def _add_to_counts(self, increments: DataFrame, version: int) -> None:
        deltas = increments.selectExpr(
            "ix", "iy", "added_count AS point_count", "added_count"
        )
        sums = (
            F.expr(f"sum({name}) AS {name}") for name in ("point_count", "added_count")
        )
        counts = self._counts.read().union(deltas).groupBy("ix", "iy").agg(*sums)
        self._counts.publish(counts, version)

    def _publish_density(self) -> None:
        version = self._counts.versions()[-1]
        if version not in self._density.versions():
            cells = with_cell_label(
                compute_relative_density(self._counts.read(), self._grid), self._grid
            )
            density = cells.select("cell", "point_count", "added_count", "rdi")
            self._density.publish(density, version)


def _read_pending_rows(target: VersionedTable, source: AppendTable) -> DataFrame:
    """Read the rows of all source versions newer than the target's latest version."""
    last_applied = max(target.versions(), default=0)
    return source.read_versions(
        [version for version in source.versions() if version > last_applied]
    )
