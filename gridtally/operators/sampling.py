"""Random samples of points, for previews and plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.grid import Grid
from gridtally.operators.catalogue import generate_cells
from gridtally.operators.density import add_neighbour_totals, cell_counts
from gridtally.operators.points import assign_cells
from gridtally.operators.ranking import top_n_per_group
from gridtally.sources.generated import DEFAULT_SEED


def estimate_density_from_sample(
    points: DataFrame, grid: Grid, scale_factor: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate cell density from a ``1 / scale_factor`` sample of the points.

    Returns ``approx_count`` and ``approx_rdi`` for every cell, including empty ones.
    """
    counts = cell_counts(points.sample(1 / scale_factor, seed=seed), grid)
    estimates = counts.selectExpr(
        "ix", "iy", f"point_count * {scale_factor} AS point_count"
    )
    zero_counts = generate_cells(points.sparkSession, grid).withColumn(
        "point_count", F.lit(0)
    )
    return (
        add_neighbour_totals(estimates.union(zero_counts), grid)
        .withColumn("n_neighbours", grid.degree())
        .selectExpr(
            "ix",
            "iy",
            "point_count AS approx_count",
            "try_divide(point_count, neighbour_total div n_neighbours) AS approx_rdi",
        )
    )


def sample_per_cell(
    points: DataFrame, grid: Grid, sample_size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``sample_size`` points from each cell, uniformly and without replacement.

    ``weight`` is the number of points in the cell that each sampled point represents. Sampling
    is a top-N on a random sort key, so a task shuffles at most ``sample_size`` points per cell.
    """
    cell_points = assign_cells(points, grid).withColumn("number", grid.number())
    counts = cell_points.groupBy("number").count()
    with_sort_key = cell_points.withColumn("ticket", F.rand(seed))
    sampled = top_n_per_group(
        with_sort_key, ["number"], sample_size, ["ticket"], "draw"
    )
    return (
        sampled.join(counts, "number")
        .withColumn("weight", F.expr(f"count / least(count, {sample_size})"))
        .drop("number", "ticket", "draw", "count")
    )
