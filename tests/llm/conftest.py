from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def without_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Disable AQE so tests can inspect partitions without Spark coalescing or splitting them."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
