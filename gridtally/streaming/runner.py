"""Shared helpers for streaming query lifecycle and state management."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridtally.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from gridtally.sources.filesystem import FileSystem

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_STATE_PARTITIONS = 8
_KEYS_PER_STATE_PARTITION = 100_000


def start(
    spark: SparkSession, job_dir: str, every: str | None, **writers: DataStreamWriter
) -> list[StreamingQuery]:
    """Start all of a job's queries or none. Each resumes from its checkpoint under ``job_dir``.

    With a trigger interval such as ``"1 minute"``, the queries run until stopped. Without one, they
    process all available input and then terminate.
    """
    fs = FileSystem(spark, job_dir)
    # Without the checkpoint, batch IDs would restart at 0 and new input would look like a replay.
    if fs.glob(job_dir, "*/version=*") and not fs.exists(f"{job_dir}/checkpoint"):
        raise FileNotFoundError(
            f"{job_dir} holds results but no checkpoint; use a new folder"
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    with ExitStack() as on_failure:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint/{name}")
            queries.append(writer.trigger(**trigger).start())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Store state in RocksDB rather than on the heap for queries started in this context.

    A state store provider already configured on the session takes precedence.
    """
    return _override_conf(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER,
    )


def limit_state_partitions(
    spark: SparkSession, expected_keys: int = 0
) -> AbstractContextManager[None]:
    """Limit the number of state partitions for queries started in this context.

    Every partition commits files in every micro-batch, which is wasteful for a few hundred keys.
    """
    limit = max(_MIN_STATE_PARTITIONS, expected_keys // _KEYS_PER_STATE_PARTITION)
    return _override_conf(
        spark, SHUFFLE_PARTITIONS_KEY, str(min(limit, get_shuffle_partitions(spark)))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation merges them
    before the shuffle, and a row is new exactly when all its occurrences share one batch timestamp.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .where("first_batch = last_batch")
        .select(*stream.columns)
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. A query keeps the config it was started with."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
