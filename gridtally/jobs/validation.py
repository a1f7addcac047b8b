"""Validate points and grid settings, and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridtally.grid import COARSE_GRID, FINE_GRID, Grid
from gridtally.operators.audits import (
    POINT_STATUSES,
    REJECTED_STATUSES,
    with_point_status,
)
from gridtally.operators.catalogue import rejected_settings
from gridtally.sources.generated import from_rows

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "cell_size int, status string, point_count bigint"


def validate_points(
    points: DataFrame, quarantine: str, grids: Sequence[Grid] = (COARSE_GRID, FINE_GRID)
) -> DataFrame:
    """Count points by ``cell_size`` and ``status``, reporting 0 for statuses that do not occur.

    Rows that cannot be assigned to a cell are written unchanged to the new directory
    ``quarantine``, once per rejecting grid, with that grid's ``cell_size`` and the ``status``.
    """
    if len({grid.cell_size for grid in grids}) < len(grids):
        raise ValueError(
            "grids are told apart by their cell size, so the sizes must differ"
        )
    summary_keys = [
        (grid.cell_size, status) for grid in grids for status in POINT_STATUSES
    ]
    count_exprs = (
        F.expr(
            f"count_if(cell_size = {size} AND status = '{status}') AS {status}_{size}"
        )
        for size, status in summary_keys
    )
    # Observe the counts before the quarantine filter, so counting and writing share one scan.
    observation = Observation()
    classified = with_point_status(points, grids).observe(observation, *count_exprs)
    classified.where(F.col("status").isin(*REJECTED_STATUSES)).write.parquet(quarantine)

    counts = observation.get
    summary = [
        (size, status, counts[f"{status}_{size}"]) for size, status in summary_keys
    ]
    return from_rows(points.sparkSession, summary, _SUMMARY_SCHEMA)


def report_rejected_settings(settings: DataFrame, output_path: str) -> int:
    """Write invalid settings with their ``reason`` to a new directory and return the row count."""
    observation = Observation()
    rejected_settings(settings).observe(
        observation, F.count("*").alias("n")
    ).write.parquet(output_path)
    n_rejected = observation.get["n"]
    if n_rejected:
        log.warning("%d grid settings were rejected; see %s", n_rejected, output_path)
    return n_rejected
