"""Find hotspots: the cells that are densest relative to their neighbours.

Cells are ranked by ``rdi`` descending with nulls last. Ties are broken by ascending cell number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridtally.functions.formatting import format_four_decimals, format_shortest_float
from gridtally.functions.times import utc_date
from gridtally.grid import BLOCK_OFFSETS, CENTRE_SLOT, Geometry, Grid, GridPerRow
from gridtally.operators.catalogue import filter_valid_settings
from gridtally.operators.density import (
    cell_counts,
    compute_point_density,
    compute_relative_density,
    explode_to_neighbourhood,
)
from gridtally.operators.feeds import deduplicate_readings
from gridtally.operators.points import assign_cells, truncate_points
from gridtally.operators.ranking import top_n, top_n_per_group, with_global_row_number
from gridtally.operators.skew import broadcast_if_small
from gridtally.sources.generated import from_rows, generate_uniform_points
from gridtally.sources.scratch import checkpoint_dataframe

TOP_CELLS = 50

# Maximum number of distinct grids per scan of the points. The grids are inlined in the query plan.
GRIDS_PER_PASS = 256


def density_sort_order(grid: Geometry) -> list[Column]:
    """Return the sort expressions used to rank cells."""
    return [F.desc_nulls_last("rdi"), grid.number()]


def get_top_cells(density: DataFrame, grid: Grid, k: int = TOP_CELLS) -> DataFrame:
    """Return the top ``k`` cells of a density table, with their ``rank`` and ``cell`` label."""
    return top_n(density, k, density_sort_order(grid)).withColumn("cell", grid.label())


def rank_all_cells(density: DataFrame, grid: Grid) -> DataFrame:
    """Add a ``rank`` and ``cell`` label to every cell of a density table."""
    return with_global_row_number(density, density_sort_order(grid)).withColumn(
        "cell", grid.label()
    )


def get_hotspot_neighbours(
    density: DataFrame, grid: Grid, k: int = TOP_CELLS
) -> DataFrame:
    """Return each hotspot's ``rank``, ``cell``, ``rdi`` and ``surroundings``, ordered by rank.

    ``surroundings`` lists the ``cell`` and ``rdi`` of every neighbour, hotspot or not, with 0 for
    empty cells. Only the small set of lookup cells is broadcast, never the density table.
    """
    density = checkpoint_dataframe(density.select("ix", "iy", "rdi"))
    lookup_cells = explode_to_neighbourhood(
        get_top_cells(density, grid, k).select("rank", "ix", "iy"), grid
    )
    return (
        density.join(
            broadcast_if_small(lookup_cells, len(BLOCK_OFFSETS) * k), ["ix", "iy"]
        )
        .groupBy("rank", F.expr("ix - dx AS ix"), F.expr("iy - dy AS iy"))
        .agg(F.expr("map_from_entries(collect_list(struct(slot, rdi))) AS block"))
        .withColumns({"cell": grid.label(), "around": grid.neighbours()})
        .selectExpr(
            "rank",
            "cell",
            f"block[{CENTRE_SLOT}] AS rdi",
            """transform(around, n -> named_struct(
                'cell', n.cell,
                'rdi', if(map_contains_key(block, n.slot), block[n.slot], 0F))) AS surroundings""",
        )
        .orderBy("rank")
        .limit(k)
    )


def format_as_slash_lists(hotspots: DataFrame) -> DataFrame:
    """Format ``surroundings`` as ``grid_5/grid_8`` and, to four decimals, ``1.0000/1.3333``."""
    formatted_rdi = F.transform("surroundings.rdi", format_four_decimals)
    return hotspots.withColumns(
        {
            "neighbours": F.array_join("surroundings.cell", "/"),
            "neighbours_rdi": F.array_join(formatted_rdi, "/"),
        }
    ).drop("surroundings")


def format_as_labelled_list(hotspots: DataFrame) -> DataFrame:
    """Format single-precision ``surroundings`` as ``List({grid_5:1.0}, {grid_8:1.3333334})``."""
    entries = F.transform(
        "surroundings",
        lambda n: F.format_string("{%s:%s}", n.cell, format_shortest_float(n.rdi)),
    )
    formatted_list = F.format_string("List(%s)", F.array_join(entries, ", "))
    return hotspots.withColumn("neighbours_rdi", formatted_list).drop("surroundings")


def get_hotspot_points(points: DataFrame, grid: Grid, k: int = TOP_CELLS) -> DataFrame:
    """Return the points in the top ``k`` hotspots, each with its ``cell`` and the cell's ``rank``."""
    hotspots = get_top_cells(compute_point_density(points, grid), grid, k).select(
        "ix", "iy", "cell", "rank"
    )
    # Ranking needs a full scan. Checkpoint first so it does not count toward the broadcast timeout.
    hotspots = broadcast_if_small(checkpoint_dataframe(hotspots), k)
    return assign_cells(points, grid).join(hotspots, ["ix", "iy"]).drop("ix", "iy")


def compare_to_random_baseline(
    counts: DataFrame, grid: Grid, k: int = TOP_CELLS
) -> DataFrame:
    """Return the hotspots with a ``baseline_rdi`` per rank, from an equal number of random points.

    Small counts can produce a high ``rdi`` by chance, so a hotspot that does not exceed its
    baseline is indistinguishable from noise.
    """
    counts = checkpoint_dataframe(counts)
    n_points = counts.agg(F.sum("point_count")).first()[0] or 0
    random_points = generate_uniform_points(
        counts.sparkSession, n_points, grid.x_range, grid.y_range
    )
    baseline = get_top_cells(compute_point_density(random_points, grid), grid, k)
    return (
        get_top_cells(compute_relative_density(counts, grid), grid, k)
        .select("rank", "cell", "point_count", "rdi")
        .join(baseline.selectExpr("rank", "rdi AS baseline_rdi"), "rank", "left")
    )


def drill_down(
    points: DataFrame,
    coarse: Grid,
    fine: Grid,
    k: int = TOP_CELLS,
    cells_per_hotspot: int = 3,
) -> DataFrame:
    """Return the densest fine cells in each coarse hotspot, with their ``share`` of its points.

    The points are scanned once: the coarse counts are rolled up from the fine counts.
    """
    ratio, remainder = divmod(coarse.cell_size, fine.cell_size)
    if remainder or (coarse.x_range, coarse.y_range) != (fine.x_range, fine.y_range):
        raise ValueError(f"{fine} does not subdivide {coarse}")
    # Clamp the indices: the coarse grid accepts points further out of bounds than the fine grid.
    clamped = {
        name: F.greatest(index, F.lit(0))
        for name, index in fine.cell_of_point().items()
    }
    fine_counts = checkpoint_dataframe(
        truncate_points(points.where(coarse.accepts()))
        .withColumns(clamped)
        .groupBy("ix", "iy")
        .agg(F.count("*").alias("fine_count"))
        .withColumns({"fine_number": fine.number(), "fine_cell": fine.label()})
        .withColumns(
            {axis: F.expr(f"int({axis} div {ratio})") for axis in ("ix", "iy")}
        )
    )
    coarse_counts = fine_counts.groupBy("ix", "iy").agg(
        F.sum("fine_count").alias("point_count")
    )
    hotspots = get_top_cells(compute_relative_density(coarse_counts, coarse), coarse, k)
    subcells = fine_counts.join(broadcast_if_small(hotspots, k), ["ix", "iy"])
    order_by = [F.desc("fine_count"), "fine_number"]
    return top_n_per_group(
        subcells, ["rank"], cells_per_hotspot, order_by, "fine_rank"
    ).selectExpr(
        "rank",
        "cell",
        "fine_rank",
        "fine_cell",
        "fine_count",
        "fine_count / point_count AS share",
    )


def rank_daily_hotspots(feed: DataFrame, grid: Grid, k: int = TOP_CELLS) -> DataFrame:
    """Return the hotspots for each UTC ``day`` of a point feed, with their ``previous_rank``.

    This is the cell's rank on the previous calendar day, even outside the top ``k``, or null if it
    was empty. Each daily window has at most one row per cell, regardless of skew in the readings.
    """
    readings = deduplicate_readings(feed.where("observed_at IS NOT NULL"))
    counts = cell_counts(
        readings.withColumn("day", utc_date("observed_at")), grid, by=["day"]
    )
    day_window = Window.partitionBy("day").orderBy(*density_sort_order(grid))
    prev_day_window = (
        Window.partitionBy("ix", "iy").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return (
        compute_relative_density(counts, grid, by=["day"])
        .withColumn("rank", F.row_number().over(day_window))
        .withColumn("previous_rank", F.min("rank").over(prev_day_window))
        .where(f"rank <= {k}")
        .select(
            "day",
            "rank",
            grid.label().alias("cell"),
            "point_count",
            "rdi",
            "previous_rank",
        )
    )


def rank_hotspots_per_setting(
    points: DataFrame,
    settings: DataFrame,
    k: int = TOP_CELLS,
    grids_per_pass: int = GRIDS_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` hotspots per valid setting's ``grid_id``. Identical grids share work."""
    settings = filter_valid_settings(settings).select("grid_id", *GridPerRow.COLUMNS)
    grids = settings.drop("grid_id").distinct().toLocalIterator()
    rankings = []
    while batch := list(islice(grids, grids_per_pass)):
        ranking = _rank_on_grids(points, batch, k).join(
            settings, list(GridPerRow.COLUMNS)
        )
        rankings.append(ranking.select("grid_id", "rank", "cell", "point_count", "rdi"))
    if not rankings:
        schema = "grid_id bigint, rank int, cell string, point_count bigint, rdi double"
        return from_rows(points.sparkSession, [], schema)
    return reduce(DataFrame.union, rankings)


def _rank_on_grids(points: DataFrame, grids: Sequence[Row], k: int) -> DataFrame:
    grid, grid_cols = GridPerRow(), GridPerRow.COLUMNS
    # Pre-aggregate into square bins before replicating rows per grid. The bin size divides every
    # cell size, so points in the same bin fall in the same cell on every grid.
    bin_size = math.gcd(*(row.cell_size for row in grids))
    # A grid's margin can exceed the 32-bit range, so these coordinates are truncated to bigints.
    binned_points = points.where(f"abs(x) < {2**32}D AND abs(y) < {2**32}D").groupBy(
        *(
            F.expr(f"bigint({axis}) div {bin_size} * {bin_size} AS {axis}")
            for axis in "xy"
        )
    )
    exploded_grids = F.inline(
        F.expr(f"array({', '.join(str(tuple(row)) for row in grids)})")
    )
    counts = (
        binned_points.count()
        .select("*", exploded_grids.alias(*grid_cols))
        .where(grid.accepts())
        .withColumns(grid.cell_of_point())
        .groupBy(*grid_cols, "ix", "iy")
        .agg(F.sum("count").alias("point_count"))
    )
    density = compute_relative_density(counts, grid, by=grid_cols)
    ranked = top_n_per_group(density, grid_cols, k, density_sort_order(grid))
    return ranked.withColumn("cell", grid.label())
