"""Test regions, outlines, basins and clusters against brute-force results on multi-tile shapes."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from gridtally import Grid
from gridtally.operators.basins import find_peak_basins
from gridtally.operators.outlines import trace_region_outlines, simplify
from gridtally.operators.proximity import cluster_by_density
from gridtally.operators.regions import find_dense_regions
from gridtally.operators.spreading import compute_hotspot_catchments, smooth_counts
from gridtally.operators.tiles import Lattice
from gridtally.plans import regions
from gridtally.plans.duckdb_views import LOCATIONS_CTE
from tests.building import make_counts_df, make_points_df
from tests.comparing import collect_sorted_rows, run_sql

GRID = Grid(400, 400, 10, "y_major")


def around(point, squared_radius):
    span = range(-5, 6)
    offsets = [
        (dx, dy) for dx in span for dy in span if dx * dx + dy * dy <= squared_radius
    ]
    return [(point[0] + dx, point[1] + dy) for dx, dy in offsets]


def flood_fill(points, squared_radius, get_id):
    """Map each point to the minimum ID in its connected component."""
    labels = {}
    for start in sorted(points, key=get_id):
        stack = [start]
        while stack:
            if (point := stack.pop()) in points and point not in labels:
                labels[point] = get_id(start)
                stack += around(point, squared_radius)
    return labels


def brute_force_clusters(counts, height, min_points):
    core_points = {
        p for p in counts if sum(counts.get(q, 0) for q in around(p, 25)) >= min_points
    }
    clusters = flood_fill(core_points, 25, lambda point: height * point[0] + point[1])
    rows = []
    for point in sorted(counts):
        nearby_labels = [
            clusters[other] for other in around(point, 25) if other in core_points
        ]
        role = (
            "core" if point in core_points else "border" if nearby_labels else "noise"
        )
        rows.append((*point, role, min(nearby_labels, default=None)))
    return rows


def make_serpentine_path(side):
    """Return a path of cells that covers every other row of a square, alternating direction."""
    path = []
    for sweep, iy in enumerate(range(0, side - 1, 2)):
        columns = range(1, side - 1)[:: -1 if sweep % 2 else 1]
        path += [(ix, iy) for ix in columns] + [(0 if sweep % 2 else side - 1, iy + 1)]
    return path


def sample_random_cells(fraction):
    rng = random.Random(3)
    return {cell for cell in product(range(40), repeat=2) if rng.random() < fraction}


def parse_wkt_rings(wkt):
    ring_texts = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, pair.split())) for pair in text.split(",")]
        for text in ring_texts
    ]


def polygon_contains(rings, x, y):
    edges = (edge for ring in rings for edge in pairwise(ring))
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in edges
    )
    return crossings % 2 == 1


def any_edges_cross(rings):
    starts, ends = np.array(
        [edge for ring in rings for edge in pairwise(ring)]
    ).transpose(1, 0, 2)
    normals = (ends - starts)[:, ::-1] * (1, -1)
    sides = [
        normals @ points.T - (normals * starts).sum(1)[:, None]
        for points in (starts, ends)
    ]
    straddles = sides[0] * sides[1] < 0
    return (straddles & straddles.T).any()


def compute_dense_regions(spark, cells, **options):
    return find_dense_regions(
        make_counts_df(spark, dict.fromkeys(cells, 1)), GRID, times_mean=1, **options
    )


@pytest.mark.parametrize(
    "cells", [set(make_serpentine_path(40)), sample_random_cells(0.4)]
)
def test_regions_merge_across_multiple_tile_levels(spark, cells):
    expected = flood_fill(cells, 2, lambda cell: 40 * cell[1] + cell[0] + 1)
    assert collect_sorted_rows(compute_dense_regions(spark, cells, tile_side=2)) == [
        (*cell, 1, f"grid_{region_id}") for cell, region_id in sorted(expected.items())
    ]


@pytest.mark.parametrize("tile_side", [3, 128])
def test_outlines_contain_exactly_their_cell_centres(spark, tile_side):
    cells = sample_random_cells(0.42)
    labels = flood_fill(cells, 2, lambda cell: 40 * cell[1] + cell[0] + 1)
    outlines = trace_region_outlines(
        compute_dense_regions(spark, cells), GRID, tile_side=tile_side
    ).collect()

    assert len(outlines) == len(set(labels.values()))
    assert any(outline.n_holes for outline in outlines)
    for outline in outlines:
        rings = parse_wkt_rings(outline.wkt)
        enclosed_cells = {
            (ix, iy)
            for ix, iy in product(range(40), repeat=2)
            if polygon_contains(rings, 10 * ix + 5, 10 * iy + 5)
        }
        assert enclosed_cells == {
            cell for cell, n in labels.items() if f"grid_{n}" == outline.region
        }
        assert all(ring[0] == ring[-1] for ring in rings)
        assert len({vertex for ring in rings for vertex in ring}) == outline.n_vertices
        assert not any_edges_cross(rings)


def test_hollow_square_outline_is_octagon_with_hole(spark):
    cells = set(product(range(3), repeat=2)) - {(1, 1)}
    outer = "(0 5, 5 0, 25 0, 30 5, 30 25, 25 30, 5 30, 0 25, 0 5)"
    hole = "(10 15, 15 20, 20 15, 15 10, 10 15)"
    assert collect_sorted_rows(
        trace_region_outlines(compute_dense_regions(spark, cells), GRID)
    ) == [("grid_1", 8, 8, 1, 12, 800.0, f"POLYGON ({outer}, {hole})")]


def test_simplify_drops_only_vertices_within_tolerance():
    ring = np.array([(0, 0), (5, 1), (10, 0), (13, 5), (10, 10), (0, 10), (0, 0)])
    assert simplify(ring, 1).tolist() == np.delete(ring, 1, axis=0).tolist()


def test_every_region_has_outline_on_edge_case_points(spark, awkward_tables):
    totals_sql = (
        f"SELECT DISTINCT COLUMNS('region') FROM ({regions.DENSE_CELL_REGIONS_SQL})"
    )
    expected = sorted(
        tuple(row.values()) for row in run_sql(totals_sql, awkward_tables).to_pylist()
    )
    outlines = collect_sorted_rows(regions.dense_region_outlines(spark, awkward_tables))
    assert [outline[:3] for outline in outlines] == expected


def test_basins_resolve_long_ascent_path_to_peak(spark):
    path = make_serpentine_path(20)
    counts_df = make_counts_df(
        spark, {cell: count for count, cell in enumerate(path, start=1)}
    )
    peak = f"grid_{40 * path[-1][1] + path[-1][0] + 1}"
    total = sum(range(len(path) + 1))
    assert collect_sorted_rows(find_peak_basins(counts_df, GRID).drop("cell")) == [
        (count, peak, len(path) - count, total) for count in range(1, len(path) + 1)
    ]


def test_smoothing_and_catchments_are_independent_of_tile_size(spark):
    rng = random.Random(5)
    cell_counts = {cell: rng.randint(5, 30) for cell in sample_random_cells(0.45)}
    counts_df = make_counts_df(spark, cell_counts)

    tiled, untiled = (
        collect_sorted_rows(smooth_counts(counts_df, GRID, tile_side=side))
        for side in (7, 40)
    )
    np.testing.assert_allclose(tiled, untiled, rtol=1e-12)
    assert sum(row[3] for row in tiled) == pytest.approx(sum(cell_counts.values()))
    tiled, untiled = (
        collect_sorted_rows(compute_hotspot_catchments(counts_df, GRID, 9, 12, side))
        for side in (7, 40)
    )
    assert tiled == untiled
    assert max(hops for _, hops, _ in tiled) == 12


def test_clusters_match_brute_force_on_small_tiles(spark):
    rng = random.Random(11)
    points = [(rng.randrange(150), rng.randrange(120)) for _ in range(900)] + [
        (0, 0)
    ] * 400
    lattice = Lattice(("x", "y"), 150, 120, tile_side=8)
    clusters_df = cluster_by_density(
        make_points_df(spark, points), min_one_in=300, lattice=lattice
    )
    expected = brute_force_clusters(Counter(points), 120, min_points=1300 / 300)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert collect_sorted_rows(clusters_df) == expected


def test_clusters_match_brute_force_on_edge_case_points(spark, awkward_tables):
    locations = run_sql(
        f"WITH {LOCATIONS_CTE} FROM locations", awkward_tables
    ).to_pylist()
    counts = {(row["x"], row["y"]): row["point_count"] for row in locations}
    clusters_df = regions.point_density_clusters(spark, awkward_tables)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        counts, 10001, min_points=4
    )
