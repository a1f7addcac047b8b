"""Persisted transaction table, upserted from the feed of new and corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.feeds import current_versions, has_transaction_id
from gridtally.operators.skew import join_lookup
from gridtally.sources import schemas
from gridtally.sources.stored import AppendTable, SnapshotTable

_SCHEMA = f"{schemas.TRANSACTIONS}, delivery_id bigint, booked_at timestamp"


class TransactionStore:
    """Merge-on-read transaction table that tracks each row's source ``delivery_id``, if any.

    A merge writes only the latest versions in the feed, so its cost is independent of table size.
    Merged changes are visible to readers immediately, and `compact` applies them to a new snapshot
    to remove the read overhead.

    Feed rows retain their booking time, so a late-arriving older version cannot overwrite them.
    Merges are idempotent and independent of batching and order. An interrupted merge or compaction
    leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        # Snapshots and changes share a version sequence: a snapshot supersedes all earlier changes.
        self._snapshots = SnapshotTable(spark, f"{base_path}/transactions", _SCHEMA)
        self._changes = AppendTable(spark, f"{base_path}/changes", _SCHEMA)
        self._quarantine = AppendTable(
            spark, f"{base_path}/quarantine", schemas.TABLES["txn_feed"]
        )

    def exists(self) -> bool:
        """Return whether any data has been loaded or merged."""
        return self._next_version() > 0

    def load(self, transactions: DataFrame) -> None:
        """Overwrite the table with the given transactions."""
        null_version_exprs = (
            "bigint(NULL) AS delivery_id",
            "timestamp(NULL) AS booked_at",
        )
        snapshot = transactions.selectExpr(
            *schemas.TRANSACTION_COLUMNS, *null_version_exprs
        )
        self._snapshots.publish(snapshot, self._next_version())

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest version of each transaction, replacing all stored rows with its ID.

        Messages without a transaction ID are quarantined.
        """
        invalid = feed.where(~has_transaction_id()).distinct()
        self._quarantine.publish(
            invalid.join(self.quarantined(), "delivery_id", "left_anti")
        )
        self._changes.publish(
            current_versions(feed.drop("arrived_at")), self._next_version()
        )

    def compact(self) -> None:
        """Write a new snapshot with all pending changes applied."""
        if self._pending_changes():
            self._snapshots.publish(self._current_rows(), self._next_version())

    def transactions(self) -> DataFrame:
        """Return the current rows with the five transaction columns and ``delivery_id``."""
        return self._current_rows().drop("booked_at")

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages, without duplicates."""
        return self._quarantine.read()

    def _current_rows(self) -> DataFrame:
        """Return the latest snapshot with pending changes applied.

        Only feed rows can supersede a change, so the Parquet scan for competing versions skips
        all other rows.
        """
        snapshot = self._snapshots.read()
        pending = self._pending_changes()
        if not pending:
            return snapshot
        changes = self._changes.read_versions(pending)
        changed_ids = changes.select("trans_id")
        unchanged = join_lookup(snapshot, changed_ids, "trans_id", "left_anti")
        # Filter before the join, because Spark does not push predicates below the salt column.
        feed_rows = snapshot.where("delivery_id IS NOT NULL")
        candidates = changes.unionByName(
            join_lookup(feed_rows, changed_ids, "trans_id", "left_semi")
        )
        return unchanged.unionByName(current_versions(candidates))

    def _pending_changes(self) -> list[int]:
        latest_snapshot = max(self._snapshots.versions(), default=-1)
        return [
            version for version in self._changes.versions() if version > latest_snapshot
        ]

    def _next_version(self) -> int:
        return (
            max(self._snapshots.versions() + self._changes.versions(), default=-1) + 1
        )
