"""Versioned Parquet tables with atomic commits.

Rows are written to a hidden staging directory, which is then renamed to ``version=N``. Readers
never see partial writes, an interrupted job leaves the table unchanged, and nothing is ever
deleted. Like a streaming checkpoint, a table requires atomic renames and one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.filesystem import FileSystem
from gridtally.sources.generated import from_rows

# Compaction interval: every Nth version of a rolling table is a full snapshot.
FULL_VERSION_EVERY = 16

_VERSION_PREFIX = "version="
_VERSION_PATH = re.compile(rf"{_VERSION_PREFIX}([0-9]+)(?:/(.+))?")


class VersionedTable:
    """A table stored as numbered versions in one directory and read with an explicit schema."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str) -> None:
        self.folder = table_dir
        self._spark = spark
        self._schema = schema
        self._files = FileSystem(spark, table_dir)

    def versions(self, before: int | None = None) -> list[int]:
        """List published versions in ascending order, optionally only those below ``before``."""
        published = (version for version, _ in self._list(f"{_VERSION_PREFIX}*"))
        return [version for version in published if before is None or version < before]

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows of the given versions."""
        return self._read(list(map(self._location, versions)))

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write the DataFrame as ``version``, which defaults to the next version.

        Existing versions are never overwritten, so replaying a micro-batch is idempotent.
        The DataFrame is still evaluated, because that is what commits the streaming state.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        target_dir = self._location(version)
        if self._files.exists(target_dir):
            df.write.format("noop").mode("append").save()
            return
        staging_dir = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir, partitionBy=list(partition_by))
        self._files.rename(staging_dir, target_dir)

    def _location(self, version: int) -> str:
        return f"{self.folder}/{_VERSION_PREFIX}{version}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return from_rows(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self.folder)
        return reader.parquet(*paths).drop("version")

    def _list(self, pattern: str) -> list[tuple[int, str]]:
        """List matching paths as sorted (version, path within the version) pairs."""
        matches = map(_VERSION_PATH.fullmatch, self._files.glob(self.folder, pattern))
        return sorted((int(match[1]), match[2] or "") for match in matches if match)


class SnapshotTable(VersionedTable):
    """A table in which each version replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.read_versions(self.versions()[-1:])


class AppendTable(VersionedTable):
    """A table in which each version appends rows."""

    def read(self) -> DataFrame:
        """Read the rows of all versions."""
        return self.read_versions(self.versions())

    def read_partitions(self, column: str, values: Iterable[int]) -> DataFrame:
        """Read the partitions where ``column`` is one of ``values``, pruning all others."""
        targets = {f"{column}={value}" for value in values}
        listing = self._list(f"{_VERSION_PREFIX}*/{column}=*")
        return self._read(
            [f"{self._location(v)}/{name}" for v, name in listing if name in targets]
        )


class RollingTable(VersionedTable):
    """An aggregate table that a stream updates incrementally, without a rewrite per micro-batch.

    Most versions are single-batch deltas that are merged on read by ``combine``. Its result must
    not depend on how the rows are split into batches, as is true of sums and maxima.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        combine: Callable[..., DataFrame],
    ) -> None:
        super().__init__(spark, table_dir, schema)
        self._combine = combine

    def add(self, df: DataFrame, version: int) -> None:
        """Add a micro-batch, with its batch ID as ``version``."""
        if version % FULL_VERSION_EVERY == 0:
            df = df.unionByName(self.pieces(before=version))
        self.publish(self._combine(df), version)

    def pieces(self, before: int | None = None) -> DataFrame:
        """Read the latest full snapshot and subsequent deltas without merging them."""
        versions = self.versions(before)
        latest_snapshot = max(
            (v for v in versions if v % FULL_VERSION_EVERY == 0), default=0
        )
        return self.read_versions([v for v in versions if v >= latest_snapshot])

    def read(self) -> DataFrame:
        """Read the full table, merging the latest snapshot with its deltas."""
        return self._combine(self.pieces())
