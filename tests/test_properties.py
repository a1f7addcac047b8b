"""Property-based tests against Python reference code, for shapes and sizes that hand-written cases miss."""

import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally import Grid
from gridtally.functions.amounts import try_parse_amount
from gridtally.functions.formatting import format_shortest_float
from gridtally.operators.components import find_component_roots
from gridtally.operators.density import compute_point_density
from gridtally.operators.zoom import build_adaptive_cells
from gridtally.sources.generated import from_rows
from tests.building import make_points_df, make_transactions_df
from tests.comparing import collect_sorted_rows

# Each example runs Spark jobs, so use a few examples with many rows each.
spark_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

grids = st.builds(
    lambda shape, cell_size, numbering: Grid(
        shape[0] * cell_size, shape[1] * cell_size, cell_size, numbering
    ),
    st.tuples(st.integers(1, 6), st.integers(1, 6)).filter(
        lambda shape: shape != (1, 1)
    ),
    st.integers(1, 7),
    st.sampled_from(["x_major", "y_major"]),
)
coordinates = st.integers(-40, 160).map(lambda quarters: quarters / 4)
places = st.lists(st.tuples(coordinates, coordinates), min_size=100, max_size=300)
amount_strings = st.builds(
    "{}{}{}{}".format,
    st.sampled_from(["", "+", "-", "00", " "]),
    st.sampled_from(["", "0", "199", "200", "2147483647", "2147483648"]),
    st.sampled_from(
        ["", ".", ".004" + "9" * 16, ".005", "." + "9" * 17, "." + "0" * 17]
    ),
    st.text("059e", max_size=4),
)


@spark_settings
@given(grid=grids, points=places)
def test_density_matches_reference_implementation(spark, grid, points):
    cell_size, counts = grid.cell_size, Counter()
    for x, y in (map(math.trunc, point) for point in points):
        if (
            -cell_size < x < grid.x_range + cell_size
            and -cell_size < y < grid.y_range + cell_size
        ):
            counts[
                min(max(x, 0) // cell_size, grid.nx - 1),
                min(max(y, 0) // cell_size, grid.ny - 1),
            ] += 1
    cells = list(product(range(grid.nx), range(grid.ny)))
    ordered_cells = (
        cells
        if grid.numbering == "x_major"
        else sorted(cells, key=lambda cell: cell[::-1])
    )

    expected = []
    for cell, count in sorted(counts.items()):
        neighbours = [other for other in cells if 0 < math.dist(cell, other) < 2]
        neighbour_mean = sum(counts[other] for other in neighbours) // len(neighbours)
        labels = "/".join(
            f"grid_{ordered_cells.index(other) + 1}" for other in neighbours
        )
        expected.append(
            (*cell, count / neighbour_mean if neighbour_mean else None, labels)
        )
    density_df = compute_point_density(make_points_df(spark, points), grid)
    assert (
        collect_sorted_rows(
            density_df.select("ix", "iy", "rdi", grid.neighbour_labels())
        )
        == expected
    )


@settings(spark_settings, max_examples=5)
@given(
    points=places,
    side=st.integers(5, 40),
    parts=st.integers(2, 300),
    stride=st.integers(2, 6),
)
def test_adaptive_cells_match_reference_quadtree(spark, points, side, parts, stride):
    int_points = [(math.trunc(x), math.trunc(y)) for x, y in points]
    valid_points = [
        tuple(min(coord, side - 1) for coord in p)
        for p in int_points
        if 0 <= min(p) and max(p) <= side
    ]

    def split_cell(x1, y1, x2, y2, depth):
        count = sum(x1 <= x < x2 and y1 <= y < y2 for x, y in valid_points)
        if count > len(valid_points) / parts and min(x2 - x1, y2 - y1) >= 2:
            xs = (x1, (x1 + x2) // 2, x2)
            ys = (y1, (y1 + y2) // 2, y2)
            for i, j in product(range(2), repeat=2):
                yield from split_cell(xs[i], ys[j], xs[i + 1], ys[j + 1], depth + 1)
        elif count:
            yield x1, y1, x2, y2, depth, count

    cells_df = build_adaptive_cells(make_points_df(spark, points), parts, side, stride)
    assert collect_sorted_rows(cells_df) == sorted(split_cell(0, 0, side, side, 0))


@spark_settings
@given(texts=st.lists(amount_strings, min_size=200, max_size=300))
def test_amounts_compare_and_round_like_exact_decimals(spark, texts):
    amount = try_parse_amount()
    result_df = make_transactions_df(spark, {"a": texts}).select(
        "transaction_amount",
        amount >= 200,
        amount > 200,
        amount < 0,
        F.round(amount, 2),
    )
    for text, *actual in result_df.collect():
        with localcontext() as context:
            context.prec, context.rounding = 60, ROUND_HALF_UP
            if (
                re.fullmatch(r"[+-]?[0-9]+([.][0-9]*)?", text)
                and abs(Decimal(text)) < 2**31
            ):
                value = Decimal(text)
                assert actual == [
                    value >= 200,
                    value > 200,
                    value < 0,
                    round(value, 2),
                ], text
            else:
                assert actual == [None] * 4, text


def test_format_shortest_float_matches_numpy(spark):
    rng = np.random.default_rng(0)
    counts = np.floor(2 ** rng.uniform(0, 42, 6000))
    means = np.r_[
        np.floor(2 ** rng.uniform(0, 30, 3000)), 2.0 ** rng.integers(0, 30, 3000)
    ]
    values_df = from_rows(
        spark, zip(np.float32(counts) / np.float32(means)), "value float"
    )
    for value, text in values_df.select(
        "value", format_shortest_float(F.col("value"))
    ).collect():
        assert Decimal(text) == Decimal(str(np.float32(value)))


@settings(deadline=None, database=None)
@given(edges=st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_connected_component_root_is_min_node_id(edges):
    expected = list(range(20))
    for a, b in edges:
        min_root, max_root = sorted((expected[a], expected[b]))
        expected = [min_root if root == max_root else root for root in expected]
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    assert find_component_roots(20, left, right).tolist() == expected
