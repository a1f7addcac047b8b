"""Basin detection: group cells by the local peak that hill climbing on the counts reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import CENTRE_SLOT, Grid, cell_label
from gridtally.operators.density import explode_to_neighbourhood
from gridtally.operators.skew import join_lookup, join_summary
from gridtally.sources.scratch import checkpoint_dataframe


def find_peak_basins(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return each occupied ``cell`` with its ``peak``, the ``moves`` to it and ``basin_points``.

    Each move goes to the highest-count cell in the 3 x 3 neighbourhood, with ties broken by lowest
    cell number. A peak is a cell that is its own target.
    """
    paths = _follow_to_peaks(_find_first_moves(counts, grid))
    basin_totals = paths.groupBy("target").agg(
        F.count("*").alias("basin_cells"), F.sum("point_count").alias("basin_points")
    )
    return join_summary(paths, basin_totals, "target", "basin_cells").select(
        cell_label("number").alias("cell"),
        "point_count",
        cell_label("target").alias("peak"),
        "moves",
        "basin_points",
    )


def _find_first_moves(counts: DataFrame, grid: Grid) -> DataFrame:
    """Return each occupied cell's ``number`` with the ``target`` of its first move."""
    candidates = explode_to_neighbourhood(
        counts.withColumn("sender", grid.number()), grid
    )
    return (
        candidates.groupBy(grid.number().alias("number"))
        .agg(
            F.expr(f"sum(if(slot = {CENTRE_SLOT}, point_count, 0)) AS point_count"),
            F.expr("max_by(sender, struct(point_count, -sender)) AS target"),
        )
        .where("point_count > 0")
        .selectExpr("*", "int(target != number) AS moves", "target = number AS at_peak")
    )


def _follow_to_peaks(first_moves: DataFrame) -> DataFrame:
    """Resolve each cell's target to a peak by pointer jumping.

    Each iteration doubles the moves covered, so the iteration count is logarithmic in the longest
    path. Only unresolved cells are joined and checkpointed again. A target that is a hot key is
    split across all tasks.
    """
    pending = checkpoint_dataframe(first_moves)
    resolved = pending.where("at_peak")
    while not (pending := pending.where("NOT at_peak")).isEmpty():
        next_hops = resolved.union(pending).selectExpr(
            "number AS target",
            "target AS next_target",
            "moves AS next_moves",
            "at_peak AS ends",
        )
        pending = checkpoint_dataframe(
            join_lookup(pending, next_hops, "target").selectExpr(
                "number",
                "point_count",
                "next_target AS target",
                "moves + next_moves AS moves",
                "ends AS at_peak",
            )
        )
        resolved = resolved.union(pending.where("at_peak"))
    return resolved
