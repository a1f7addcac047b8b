"""Deduplication, versioning and lateness rules for the point and transaction feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.times import to_micros

# Deduplication key: messages that match on these columns are the same reading.
READING_COLUMNS = ("reading_id", "x", "y", "observed_at")
# How far a sender's clock may run ahead, and how long a reading may take to arrive.
MAX_CLOCK_LEAD = timedelta(minutes=5)
MAX_DELAY = timedelta(hours=2)

# Ledger period IDs wrap around at this value, which bounds the distinct periods in a feed.
_PERIOD_CYCLE = 100_000

# Sort key for the versions of a transaction. Null timestamps sort first.
VERSION_COLUMNS = ("booked_at", "delivery_id")


def deduplicate_readings(feed: DataFrame) -> DataFrame:
    """Return the distinct point readings in the feed."""
    return feed.select(*READING_COLUMNS).distinct()


def unknown_readings(readings: DataFrame, known: DataFrame) -> DataFrame:
    """Return the readings not in ``known``, using a null-safe anti join."""
    condition = F.expr(
        " AND ".join(f"new.{name} <=> old.{name}" for name in READING_COLUMNS)
    )
    return readings.alias("new").join(known.alias("old"), condition, "left_anti")


def observed_period_id(length: timedelta) -> Column:
    """Return the ID of the time bucket containing ``observed_at``. Never null."""
    period = f"zeroifnull(unix_micros(observed_at) div {to_micros(length)})"
    return F.expr(f"int(pmod({period}, {_PERIOD_CYCLE}))")


def list_periods(feed: DataFrame, period: Column) -> list[int]:
    """Collect the distinct values of an `observed_period_id` column in the feed."""
    return [period_id for (period_id,) in feed.select(period).distinct().collect()]


def is_on_time() -> Column:
    """Check whether a reading's arrival delay is within the allowed range. Never null."""
    delay = F.expr("try_subtract(unix_micros(arrived_at), unix_micros(observed_at))")
    return F.coalesce(
        delay.between(-to_micros(MAX_CLOCK_LEAD), to_micros(MAX_DELAY)), F.lit(False)
    )


def has_transaction_id() -> Column:
    """Check whether a message has a non-empty transaction ID. Never null."""
    return F.expr("trans_id IS NOT NULL AND trans_id != ''")


def current_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per transaction, dropping messages without a transaction ID.

    The max aggregate is unaffected by ordering and duplicates, and allows partial aggregation
    before the shuffle.
    """
    payload_cols = [
        name for name in messages.columns if name not in ("trans_id", *VERSION_COLUMNS)
    ]
    return (
        messages.where(has_transaction_id())
        .groupBy("trans_id")
        .agg(F.max(F.struct(*VERSION_COLUMNS, *payload_cols)).alias("latest"))
        .select("trans_id", "latest.*")
    )
