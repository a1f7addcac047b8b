"""Test grid geometry, cell assignment and relative density against hand-computed results."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gridtally import COARSE_GRID, FINE_GRID, Grid
from gridtally.functions.formatting import format_four_decimals, format_shortest_float
from gridtally.operators import catalogue, density, hotspots
from gridtally.operators.points import (
    Box,
    assign_cells,
    assign_touching_cells,
    filter_within_box,
)
from gridtally.sources.generated import from_rows
from gridtally.sources.tables import read_table
from tests.building import make_counts_df, make_points_df
from tests.comparing import collect_sorted_rows

SMALL_GRID = Grid(30, 30, 10)
# Under x-major numbering, cell N contains N points.
FULL_COUNTS = {(ix, iy): 3 * ix + iy + 1 for ix in range(3) for iy in range(3)}
SPARSE_COUNTS = {(0, 0): 16, (1, 1): 2}


def surroundings(spark, counts, grid=SMALL_GRID, **options):
    density_df = density.compute_relative_density(
        make_counts_df(spark, counts), grid, **options
    )
    return hotspots.get_hotspot_neighbours(density_df, grid)


@pytest.mark.parametrize(
    "measures",
    [
        (100, 100, 30),
        (100, 100, 0),
        (-100, 100, 10),
        (100, 100, 100),
        (100, 100, 10, "X_MAJOR"),
    ],
)
def test_rejects_invalid_grid_parameters(measures):
    with pytest.raises(ValueError):
        Grid(*measures)


def test_invalid_settings_are_reported_with_reason(spark, awkward_tables):
    rejected_df = catalogue.rejected_settings(
        read_table(spark, awkward_tables, "grid_settings")
    )
    assert collect_sorted_rows(rejected_df.select("grid_id", "reason")) == [
        (7, "not_divisible"),
        (8, "not_positive"),
        (9, "not_positive"),
        (10, "missing_value"),
        (11, "single_cell"),
        (12, "unknown_numbering"),
        (13, "missing_value"),
    ]


def test_cell_assignment_for_boundary_and_out_of_bounds_points(spark):
    # Each case is (point, assigned cell number, numbers of the cells it touches).
    cases = [
        ((0, 0), 1, [1]),
        ((499.75, 0), 1, [1]),
        ((499.99999, 0), 21, [1, 21]),
        ((0, 500), 2, [1, 2]),
        ((500, 500), 22, [1, 2, 21, 22]),
        ((10000, 10000), 400, [400]),
        ((10499, 0), 381, []),
        ((-499, 0), 1, []),
        ((10500, 0), None, []),
        ((-500, 0), None, []),
        ((None, 0), None, []),
        ((0, math.nan), None, []),
    ]
    rows = [(i, *point) for i, (point, _, _) in enumerate(cases)]
    points_df = from_rows(spark, rows, "i int, x float, y float")
    cell_number = COARSE_GRID.number()

    assert collect_sorted_rows(
        assign_cells(points_df, COARSE_GRID).select("i", cell_number)
    ) == [(i, cell) for i, (_, cell, _) in enumerate(cases) if cell]
    assert collect_sorted_rows(
        assign_touching_cells(points_df, COARSE_GRID).select("i", cell_number)
    ) == [
        (i, cell)
        for i, (_, _, touching_cells) in enumerate(cases)
        for cell in touching_cells
    ]


@pytest.mark.parametrize("x", [10500, None, math.nan])
def test_assign_cells_fails_on_invalid_point_in_raise_mode(spark, x):
    assert (
        assign_cells(
            make_points_df(spark, [(1, 1)]), COARSE_GRID, on_invalid="raise"
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="fits no cell"):
        assign_cells(
            make_points_df(spark, [(1, 1), (x, 1)]), COARSE_GRID, on_invalid="raise"
        ).count()


def test_bounding_box_filter_applies_after_truncation_toward_zero(spark):
    points_df = make_points_df(
        spark, [(x, 0) for x in (-4, -3.9, -1, -0.9, 0.9, 1, 3.9, 4)]
    )

    def collect_x_in_range(x_min, x_max):
        return [
            x
            for x, _ in collect_sorted_rows(
                filter_within_box(points_df, Box(x_min, 0, x_max, 0))
            )
        ]

    assert collect_x_in_range(-3, -1) == [-3, -1]
    assert collect_x_in_range(0, 0) == [0, 0]
    assert collect_x_in_range(1, 3) == [1, 3]


def test_full_grid_uses_integer_means_and_breaks_ties_by_cell_number(spark):
    report = hotspots.format_as_slash_lists(surroundings(spark, FULL_COUNTS)).collect()

    assert [row.cell for row in report] == [
        f"grid_{n}" for n in (9, 7, 8, 6, 4, 5, 3, 2, 1)
    ]
    assert [row.rdi for row in report] == [
        9 / 6,
        7 / 5,
        8 / 6,
        6 / 5,
        1,
        1,
        3 / 4,
        2 / 3,
        1 / 3,
    ]
    assert report[0][1:] == (
        "grid_9",
        1.5,
        "grid_5/grid_6/grid_8",
        "1.0000/1.2000/1.3333",
    )


def test_y_major_numbering_preserves_neighbour_order(spark):
    grid = Grid(30, 30, 10, "y_major")
    report_df = hotspots.format_as_labelled_list(
        surroundings(spark, FULL_COUNTS, grid, single_precision=True)
    )
    assert (
        report_df.first().neighbours_rdi
        == "List({grid_5:1.0}, {grid_8:1.2}, {grid_6:1.3333334})"
    )


def test_sparse_grid_distinguishes_empty_neighbours_from_null_rdi(spark):
    report_df = hotspots.format_as_slash_lists(surroundings(spark, SPARSE_COUNTS))
    assert collect_sorted_rows(report_df.drop("neighbours")) == [
        (1, "grid_5", 1.0, "null" + "/0.0000" * 7),
        (2, "grid_1", None, "0.0000/0.0000/1.0000"),
    ]


def test_strict_check_reports_first_empty_neighbour(spark):
    density.require_occupied_neighbours(make_counts_df(spark, FULL_COUNTS), SMALL_GRID)
    with pytest.raises(
        density.EmptyNeighbourError, match="grid_1 has the empty neighbour grid_2"
    ):
        density.require_occupied_neighbours(
            make_counts_df(spark, SPARSE_COUNTS), SMALL_GRID
        )


def test_single_precision_rounds_counts_before_dividing(spark):
    counts_df = make_counts_df(spark, {(0, 0): 2**24 + 1, (1, 0): 3})
    density_df = density.compute_relative_density(
        counts_df, Grid(20, 10, 10), single_precision=True
    )
    assert density_df.where("ix = 0").first().rdi == np.float32(2**24) / np.float32(3)


def test_cell_numbers_can_exceed_32_bits(spark):
    grid = Grid(10**6, 10**6, 1)
    cells_df = density.with_cell_label(
        density.compute_point_density(make_points_df(spark, [(999_999, 5)]), grid), grid
    )
    assert cells_df.first().cell == "grid_999999000006"


def test_drill_down_requires_nested_grids(spark):
    with pytest.raises(ValueError, match="does not subdivide"):
        hotspots.drill_down(make_points_df(spark, []), Grid(cell_size=250), FINE_GRID)


def test_multi_pass_ranking_matches_default_ranking(spark, awkward_tables):
    input_dfs = [
        read_table(spark, awkward_tables, name)
        for name in ("xy_points", "grid_settings")
    ]
    multi_pass_df = hotspots.rank_hotspots_per_setting(*input_dfs, grids_per_pass=3)
    assert collect_sorted_rows(multi_pass_df) == collect_sorted_rows(
        hotspots.rank_hotspots_per_setting(*input_dfs)
    )


def test_format_four_decimals_rounds_half_up(spark):
    expected = {
        1 / 32: "0.0313",
        0.00015: "0.0002",
        12345.0: "12345.0000",
        0.0: "0.0000",
    }
    expected[None] = "null"
    values_df = from_rows(spark, zip(expected), "value double")
    assert (
        dict(values_df.select("value", format_four_decimals(F.col("value"))).collect())
        == expected
    )


def test_format_shortest_float_uses_fewest_digits(spark):
    expected = [
        (1.0, "1.0"),
        (4 / 3, "1.3333334"),
        (513 / 256, "2.0039062"),
        (0.001, "0.001"),
        (0.0005, "5.0E-4"),
        (9_999_999.0, "9999999.0"),
        (1e7, "1.0E7"),
        (123_456_792.0, "1.2345679E8"),
        (0.0, "0.0"),
        (None, "null"),
    ]
    values_df = from_rows(spark, expected, "value float, text string")
    for expected_text, actual_text in values_df.select(
        "text", format_shortest_float(F.col("value"))
    ).collect():
        assert actual_text == expected_text
