"""Point storage partitioned by cell, so that spatial queries can use partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.grid import COARSE_GRID, LABEL_PREFIX, Grid
from gridtally.operators.points import Box, assign_cells, filter_within_box
from gridtally.session import get_shuffle_partitions
from gridtally.sources.stored import SnapshotTable


class PointStore:
    """A table of ``x``, ``y`` and ``cell``, partitioned by grid cell."""

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid = COARSE_GRID
    ) -> None:
        self._grid = grid
        self._table = SnapshotTable(spark, path, "x int, y int, cell string")

    def replace(self, points: DataFrame) -> None:
        """Overwrite the store with the points that map to a cell.

        Points are evenly range-partitioned by cell and coordinates. This produces few files, each
        covering a narrow coordinate range, while spreading skewed cells or locations across tasks.
        """
        n_partitions = get_shuffle_partitions(points.sparkSession)
        sorted_points = (
            assign_cells(points, self._grid)
            .select("x", "y", self._grid.label().alias("cell"))
            .withColumn("origin", F.spark_partition_id())
            .repartitionByRange(n_partitions, "cell", "x", "y", "origin")
            .drop("origin")
            .sortWithinPartitions("cell", "x", "y")
        )
        self._table.publish(sorted_points, partition_by=["cell"])

    def points(self) -> DataFrame:
        """Return all stored points. Filtering on ``cell`` reads only the matching partitions."""
        return self._table.read()

    def points_in(self, box: Box) -> DataFrame:
        """Return the points in a bounding box, reading only partitions that could contain them."""
        grid = self._grid
        cell_index = f"(bigint(substr(cell, {len(LABEL_PREFIX) + 1})) - 1)"

        def build_axis_filter(low: int, high: int, stride: int, n: int) -> str:
            first, last = (
                min(max(bound // grid.cell_size, 0), n - 1) for bound in (low, high)
            )
            return f"{cell_index} div {stride} % {n} BETWEEN {first} AND {last}"

        x_filter = build_axis_filter(box.x1, box.x2, grid.x_stride, grid.nx)
        y_filter = build_axis_filter(box.y1, box.y2, grid.y_stride, grid.ny)
        return filter_within_box(self.points().where(x_filter).where(y_filter), box)

    def index(self) -> DataFrame:
        """Return the ``point_count`` and the bounding box of the points in each stored cell."""
        return (
            self.points()
            .groupBy("cell")
            .agg(
                F.count("*").alias("point_count"),
                F.min("x").alias("min_x"),
                F.min("y").alias("min_y"),
                F.max("x").alias("max_x"),
                F.max("y").alias("max_y"),
            )
        )
