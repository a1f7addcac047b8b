"""Streaming counts of point readings per hour and cell."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.times import utc_hour_start
from gridtally.grid import COARSE_GRID, Grid
from gridtally.operators import feeds
from gridtally.operators.points import assign_cells
from gridtally.sources import schemas
from gridtally.sources.filesystem import FileSystem
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe
from gridtally.sources.stored import AppendTable, RollingTable
from gridtally.streaming import runner

_COUNTS_SCHEMA = "hour_start timestamp, cell string, point_count bigint"
_LEDGER_SCHEMA = f"{schemas.READINGS}, batch bigint"


class HourlyCountStream:
    """Counts each on-time reading once and quarantines messages that are not on time.

    Timeliness depends on a message's event and arrival timestamps, not on processing time, so the
    counts are independent of stream order. Counted readings are recorded in a deduplication ledger
    partitioned by event hour, and each micro-batch reads only the partitions for its own hours.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, grid: Grid = COARSE_GRID
    ) -> None:
        self._spark = spark
        self._folder = job_dir
        self._ledger = f"{job_dir}/readings"
        self._counts = RollingTable(
            spark, f"{job_dir}/counts", _COUNTS_SCHEMA, _sum_per_hour_and_cell
        )
        self._set_aside = AppendTable(
            spark, f"{job_dir}/not_on_time", schemas.TABLES["point_feed"]
        )
        self._grid = grid

    def start(self, feed: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the query on a stream of point feed messages."""
        writer = feed.writeStream.foreachBatch(self._take_in)
        return runner.start(self._spark, self._folder, every, counts=writer)

    def result(self) -> DataFrame:
        """Return ``point_count`` per UTC ``hour_start`` and ``cell``, current hour included."""
        return self._counts.read()

    def not_on_time(self) -> DataFrame:
        """Return the quarantined messages, unchanged."""
        return self._set_aside.read()

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently: a replay ignores its own earlier ledger entries."""
        messages = checkpoint_dataframe(messages)
        self._set_aside.publish(messages.where(~feeds.is_on_time()), batch_id)

        valid = messages.where(feeds.is_on_time() & self._grid.accepts())
        hour = feeds.observed_period_id(timedelta(hours=1))
        seen = self._read_ledger(feeds.list_periods(valid, hour)).where(
            f"batch < {batch_id}"
        )
        unseen = checkpoint_dataframe(
            feeds.unknown_readings(feeds.deduplicate_readings(valid), seen)
        )
        entries = unseen.withColumns(
            {"period": hour, "batch": F.lit(batch_id).cast("long")}
        )
        entries.hint("rebalance", "period").write.parquet(
            self._ledger, "append", "period"
        )

        increments = assign_cells(unseen, self._grid).select(
            utc_hour_start("observed_at").alias("hour_start"),
            self._grid.label().alias("cell"),
            F.lit(1).alias("point_count"),
        )
        self._counts.add(increments, batch_id)

    def _read_ledger(self, periods: list[int]) -> DataFrame:
        partition_dirs = (f"{self._ledger}/period={period}" for period in periods)
        existing_dirs = list(
            filter(FileSystem(self._spark, self._ledger).exists, partition_dirs)
        )
        if not existing_dirs:
            return from_rows(self._spark, [], _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*existing_dirs)


def _sum_per_hour_and_cell(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "cell").agg(
        F.sum("point_count").alias("point_count")
    )
