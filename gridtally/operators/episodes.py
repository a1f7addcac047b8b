"""Crowding episodes: consecutive hours in which a cell's count far exceeds its expected count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.times import utc_hour_start
from gridtally.grid import COARSE_GRID, Grid
from gridtally.operators.feeds import deduplicate_readings
from gridtally.operators.points import assign_cells
from gridtally.operators.skew import broadcast_if_small
from gridtally.sources.scratch import checkpoint_dataframe


def find_crowding_episodes(
    feed: DataFrame, grid: Grid = COARSE_GRID, min_count: int = 3, factor: int = 3
) -> DataFrame:
    """Return one row per ``cell`` and run of consecutive UTC hours in which it is crowded.

    A cell's expected count is the hourly total times the cell's share of all readings. The cell is
    crowded if it has at least ``min_count`` readings and at least ``factor`` times the expected
    count. Resent readings are deduplicated, and those with a null timestamp are dropped.
    """
    readings = assign_cells(
        deduplicate_readings(feed.where("observed_at IS NOT NULL")), grid
    )
    hour = (
        (F.unix_seconds(utc_hour_start("observed_at")) / 3600)
        .cast("long")
        .alias("hour")
    )
    counts = checkpoint_dataframe(
        readings.groupBy("ix", "iy", hour).agg(F.count("*").alias("n"))
    )
    (total,) = counts.selectExpr("zeroifnull(sum(n))").first()
    cell_totals = counts.groupBy("ix", "iy").agg(F.sum("n").alias("in_cell"))
    hourly_totals = counts.groupBy("hour").agg(F.sum("n").alias("in_hour"))

    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    crowded = (
        counts.where(f"n >= {min_count}")
        .join(broadcast_if_small(cell_totals, grid.n_cells), ["ix", "iy"])
        .join(hourly_totals, "hour")
        .where(
            f"{to_decimal('n')} * {total} >= {to_decimal('in_cell')} * in_hour * {factor}"
        )
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("ix", "iy").orderBy("hour")
    )
    episodes = crowded.withColumn("run", run_id).groupBy(
        "ix", "iy", "run", grid.label().alias("cell")
    )
    return episodes.agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("started_at"),
        F.timestamp_seconds((F.max("hour") + 1) * 3600).alias("ended_at"),
        F.sum("n").alias("point_count"),
        F.expr(
            f"try_divide(sum(double(in_cell) * in_hour), {total}) AS expected_count"
        ),
        F.max("n").alias("peak_count"),
    ).drop("ix", "iy", "run")
