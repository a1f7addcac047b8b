"""Spark session setup and default configuration for gridtally jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up intermediate checkpoints when the DataFrames that use them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes planning five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``.

    The library does not require this particular session: results do not depend on the time zone
    or on ANSI mode.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(extra_conf or {})}
    )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
