"""A continuously updated hotspot ranking over a stream of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.grid import COARSE_GRID, Grid
from gridtally.operators.density import cell_counts, compute_relative_density
from gridtally.operators.hotspots import TOP_CELLS, get_top_cells
from gridtally.sources.stored import SnapshotTable
from gridtally.streaming import runner

_SCHEMA = "rank int, cell string, point_count bigint, rdi double"


class HotspotStream:
    """Counts points per cell and publishes an updated ranking after every micro-batch.

    The state is bounded at one counter per occupied cell, however long the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        grid: Grid = COARSE_GRID,
        k: int = TOP_CELLS,
    ) -> None:
        self._spark = spark
        self._folder = job_dir
        self._ranking = SnapshotTable(spark, f"{job_dir}/ranking", _SCHEMA)
        self._grid = grid
        self._k = k

    def start(
        self, points: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the query on a stream with ``x`` and ``y`` columns."""
        counts = cell_counts(points, self._grid)
        writer = counts.writeStream.outputMode("complete").foreachBatch(self._publish)
        with runner.limit_state_partitions(self._spark, self._grid.n_cells):
            return runner.start(self._spark, self._folder, every, ranking=writer)

    def result(self) -> DataFrame:
        """Return the latest ranking."""
        return self._ranking.read()

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        ranking = get_top_cells(
            compute_relative_density(counts, self._grid), self._grid, self._k
        )
        self._ranking.publish(
            ranking.select("rank", "cell", "point_count", "rdi"), batch_id
        )
