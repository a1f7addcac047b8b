"""Streaming deduplication of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.operators.lines import PLACEHOLDER, exclude_value
from gridtally.sources.stored import AppendTable
from gridtally.streaming import runner


class DistinctLineStream:
    """Appends each distinct line, except the placeholder, to the output table exactly once.

    Duplicates can arrive arbitrarily far apart, so the state holds every line seen and is on disk.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, placeholder: str = PLACEHOLDER
    ) -> None:
        self._spark = spark
        self._folder = job_dir
        self._lines = AppendTable(spark, f"{job_dir}/lines", "line string")
        self._placeholder = placeholder

    def start(self, lines: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the query on a stream with a ``line`` column."""
        new_lines = runner.deduplicate_stream(
            exclude_value(lines.select("line"), self._placeholder)
        )
        writer = new_lines.writeStream.outputMode("update").foreachBatch(
            self._lines.publish
        )
        with runner.use_rocksdb_state_store(self._spark):
            return runner.start(self._spark, self._folder, every, lines=writer)

    def result(self) -> DataFrame:
        """Return all distinct lines emitted so far."""
        return self._lines.read()
