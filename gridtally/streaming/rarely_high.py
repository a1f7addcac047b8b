"""Incrementally maintained list of rarely-high customers over a feed with corrections."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.amounts import try_parse_amount
from gridtally.operators.customers import STANDARD_RULE, RarelyHighRule
from gridtally.operators.feeds import VERSION_COLUMNS, has_transaction_id
from gridtally.sources.stored import RollingTable
from gridtally.streaming import runner

_COUNTS_SCHEMA = "cust_id string, low_count bigint, high_count bigint"
_MIN_LONG = -(2**63)


class RarelyHighStream:
    """Counts only the latest version of each transaction, however late it arrives.

    A correction can change an amount or reassign it to another customer. Spark's keyed state holds
    each transaction's versions, and a newer version retracts the previous one's counts and adds
    its own. A micro-batch therefore updates only the transactions it contains.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, rule: RarelyHighRule = STANDARD_RULE
    ) -> None:
        self._spark = spark
        self._folder = job_dir
        self._counts = RollingTable(
            spark, f"{job_dir}/counts", _COUNTS_SCHEMA, _sum_per_customer
        )
        self._rule = rule

    def start(self, feed: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the query on a stream of transaction feed messages."""
        parsed = feed.where(has_transaction_id()).withColumn(
            "amount", try_parse_amount()
        )
        versions = parsed.selectExpr(
            f"coalesce(unix_micros(booked_at), {_MIN_LONG}L) AS booked_at",
            "delivery_id",
            "cust_id",
            f"if(amount >= {self._rule.low}, 1L, 0L) AS low_count",
            f"if(amount >= {self._rule.high}, 1L, 0L) AS high_count",
            "trans_id",
        )
        deltas = _compute_count_deltas(
            versions.mapInPandas(_keep_latest_per_batch, versions.schema)
        )
        writer = deltas.writeStream.outputMode("update").foreachBatch(self._counts.add)
        with runner.use_rocksdb_state_store(self._spark):
            return runner.start(self._spark, self._folder, every, counts=writer)

    def result(self) -> DataFrame:
        """Return customers that currently match the rule, with ``low_count`` and ``high_count``."""
        return self._counts.read().where(self._rule.selects())


def _keep_latest_per_batch(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest versions per pandas batch before the shuffle to limit skew and state size."""
    for pdf in parts:
        yield pdf.sort_values(list(VERSION_COLUMNS)).drop_duplicates(
            "trans_id", keep="last"
        )


def _compute_count_deltas(versions: DataFrame) -> DataFrame:
    """Compute each micro-batch's count increments and retractions. Requires update mode.

    State is kept in an aggregation, since a Python state function would be called once per
    transaction. Aggregations do not expose their previous value, so each version is tagged with its
    batch timestamp (stable across restarts): the latest from another batch is the one last counted.
    """

    def build_delta(version: Column, sign: int) -> Column:
        signed_counts = (
            (sign * version[name]).alias(name) for name in ("low_count", "high_count")
        )
        return F.struct(version["cust_id"].alias("cust_id"), *signed_counts)

    version = F.struct(*VERSION_COLUMNS, "cust_id", "low_count", "high_count")
    prior_versions = F.filter(
        "seen", lambda entry: entry["batch_time"] != F.col("this_batch")
    )
    return (
        versions.withColumns({"version": version, "batch_time": F.current_timestamp()})
        .groupBy("trans_id")
        .agg(F.collect_set(F.struct("version", "batch_time")).alias("seen"))
        .withColumn("this_batch", F.current_timestamp())
        .select(
            F.array_max("seen")["version"].alias("latest"),
            F.array_max(prior_versions)["version"].alias("counted"),
        )
        .where("NOT latest <=> counted")
        .select(
            F.inline(
                F.array(
                    build_delta(F.col("latest"), 1), build_delta(F.col("counted"), -1)
                )
            )
        )
    )


def _sum_per_customer(counts: DataFrame) -> DataFrame:
    return (
        counts.where("cust_id IS NOT NULL")
        .groupBy("cust_id")
        .agg(
            F.sum("low_count").alias("low_count"),
            F.sum("high_count").alias("high_count"),
        )
        .where("low_count != 0 OR high_count != 0")
    )
