"""Running amount statistics over a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.operators.transactions import LOW_THRESHOLD, amount_stats
from gridtally.sources.stored import SnapshotTable
from gridtally.streaming import runner

_SCHEMA = (
    "num_of_items string, n_transactions bigint, total_transaction_amount double, "
    "amount_average double, min_value double, max_value double"
)


class AmountStatsStream:
    """Publishes statistics for amounts at or above ``threshold`` after every micro-batch.

    The state is one row of exact sums per basket size, so totals do not depend on batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, threshold: float = LOW_THRESHOLD
    ) -> None:
        self._spark = spark
        self._folder = job_dir
        self._stats = SnapshotTable(spark, f"{job_dir}/stats", _SCHEMA)
        self._threshold = threshold

    def start(
        self, transactions: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the query on a stream of transactions."""
        stats = amount_stats(transactions, self._threshold).drop(
            "min_amount", "max_amount"
        )
        writer = stats.writeStream.outputMode("complete").foreachBatch(
            self._stats.publish
        )
        with runner.limit_state_partitions(self._spark):
            return runner.start(self._spark, self._folder, every, stats=writer)

    def result(self) -> DataFrame:
        """Return the latest statistics per ``num_of_items``."""
        return self._stats.read()
