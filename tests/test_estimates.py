"""Test that estimates and samples stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridtally import COARSE_GRID
from gridtally.operators import sketches
from gridtally.plans import duckdb_views as views
from gridtally.plans import estimates
from gridtally.plans.hotspots import hotspot_random_baseline
from gridtally.plans.points import random_points
from gridtally.sources.generated import generate_uniform_points
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, tables):
    """Run the query and return the last column's values, grouped by the other columns."""
    groups = defaultdict(list)
    for row in run_sql(sql, tables).to_pylist():
        *key, value = row.values()
        groups[tuple(key)].append(value)
    return groups


def get_points_by_cell(tables):
    groups = query_grouped_values(
        f"WITH {views.counts(COARSE_GRID)} SELECT cell, [x, y] FROM located", tables
    )
    return {cell: list(map(tuple, points)) for (cell,), points in groups.items()}


def compute_density_index(counts, ix, iy):
    neighbourhood = counts[max(ix - 1, 0) : ix + 2, max(iy - 1, 0) : iy + 2]
    neighbour_mean = (neighbourhood.sum() - counts[ix, iy]) // (neighbourhood.size - 1)
    return counts[ix, iy] / neighbour_mean if neighbour_mean else None


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_input_values_within_rank_error(spark, tables):
    sql = f"WITH {views.parsed_amounts()} SELECT num_of_items, amount::VARCHAR::DOUBLE FROM priced"
    groups = query_grouped_values(sql, tables)
    rows = estimates.txn_amount_quantiles_approx(spark, tables).collect()

    assert len(rows) == 5 * len(groups)
    for basket_size, percentile, n, amount in rows:
        amounts = np.array(groups[basket_size,])
        assert n == len(amounts) and amount in amounts
        assert (amounts < amount).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (amounts <= amount).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_distinct_customers_within_tolerance(spark, tables):
    sql = f"""WITH {views.parsed_amounts()} SELECT threshold, num_of_items, cust_id
              FROM priced JOIN unnest([200, 600]) t(threshold) ON amount >= threshold"""
    groups = query_grouped_values(sql, tables)
    rows = estimates.txn_distinct_customers_approx(spark, tables).collect()

    assert len(rows) == len(groups)
    for threshold, basket_size, n, estimate in rows:
        assert n == len(groups[threshold, basket_size])
        assert is_within_tolerance(
            estimate, len(set(groups[threshold, basket_size]) - {None})
        )


def test_approx_distinct_locations_within_tolerance(spark, tables):
    points_by_cell = get_points_by_cell(tables)
    rows = estimates.cell_distinct_locations_approx(spark, tables).collect()
    assert len(rows) == len(points_by_cell)
    for cell, n, estimate in rows:
        assert n == len(points_by_cell[cell]) and is_within_tolerance(
            estimate, len(set(points_by_cell[cell]))
        )


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    points_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id % 500 AS x", "id div 500 AS y"
    )
    estimate, estimate_with_duplicates = (
        sketches.estimate_distinct_locations(df, COARSE_GRID).first().approx_locations
        for df in (points_df, points_df.union(points_df).repartition(7))
    )
    assert estimate == estimate_with_duplicates and is_within_tolerance(
        estimate, 200_000
    )


def test_heavy_hitter_customers_within_error_bounds(spark, tables):
    groups = query_grouped_values(
        "SELECT cust_id, 1 FROM txn_records WHERE cust_id IS NOT NULL", tables
    )
    exact_counts = {customer: len(rows) for (customer,), rows in groups.items()}
    total = sum(exact_counts.values())
    heavy_hitters = dict(estimates.txn_heavy_customers_approx(spark, tables).collect())

    assert {
        customer for customer, n in exact_counts.items() if n >= 0.005 * total
    } <= set(heavy_hitters)
    for customer, estimate in heavy_hitters.items():
        assert exact_counts[customer] >= 0.004 * total
        assert abs(estimate - exact_counts[customer]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = (
        "if(id % 200 = 0, 'heavy', if(id % 260 = 1, 'light', string(id))) AS cust_id"
    )
    actual = collect_sorted_rows(
        sketches.find_heavy_hitter_customers(
            spark.range(400_000).selectExpr(customer_expr)
        )
    )
    assert actual == [("heavy", pytest.approx(2000, abs=400))]


def test_sampled_density_within_error_bounds(spark, tables):
    points_by_cell = get_points_by_cell(tables)
    rows_by_cell = {
        row.cell: row for row in estimates.grid_density_sampled(spark, tables).collect()
    }
    approx_counts = np.array(
        [rows_by_cell[f"grid_{n}"].approx_count for n in range(1, 401)]
    ).reshape(20, 20)

    for (ix, iy), estimate in np.ndenumerate(approx_counts):
        cell = f"grid_{20 * ix + iy + 1}"
        exact_count = len(points_by_cell.get(cell, []))
        assert estimate % 10 == 0
        assert abs(estimate - exact_count) <= (
            50 + 18 * math.sqrt(exact_count) if exact_count else 0
        )
        assert rows_by_cell[cell].approx_rdi == compute_density_index(
            approx_counts, ix, iy
        )


def test_stratified_sample_is_representative_weighted_subset(spark, tables):
    samples = defaultdict(list)
    for cell, x, y, weight in estimates.points_sample_per_cell(spark, tables).collect():
        samples[cell].append(((x, y), weight))
    points_by_cell = get_points_by_cell(tables)

    assert samples.keys() == points_by_cell.keys()
    for cell, points in points_by_cell.items():
        sampled_points, weights = zip(*samples[cell])
        assert len(sampled_points) == min(len(points), 100) and Counter(
            sampled_points
        ) <= Counter(points)
        assert sum(weights) == pytest.approx(len(points))
        for population, sample in zip(
            np.sort(points, axis=0).T, np.sort(sampled_points, axis=0).T
        ):
            cdfs = [
                np.searchsorted(s, population, side="right") / len(s)
                for s in (population, sample)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.3


def test_random_points_match_input_count_and_are_uniform(spark, tables):
    n = run_sql("FROM xy_points", tables).num_rows
    ids, x, y = np.array(collect_sorted_rows(random_points(spark, tables))).T

    assert ids.tolist() == list(range(n))
    assert min(x.min(), y.min()) >= 0 and max(x.max(), y.max()) <= 9999
    for bin_ids in (x // 500 * 20 + y // 500, x % 20 * 20 + y % 20):
        deviations = np.abs(np.bincount(bin_ids, minlength=400) - n / 400)
        assert deviations.max() <= 6 + 6 * math.sqrt(n / 400)


def test_random_point_depends_only_on_id_and_seed(spark):
    baseline_rows = collect_sorted_rows(generate_uniform_points(spark, 50))
    assert (
        collect_sorted_rows(generate_uniform_points(spark, 500))[:50] == baseline_rows
    )
    assert (
        collect_sorted_rows(generate_uniform_points(spark, 50, seed=1)) != baseline_rows
    )


def test_random_baseline_uses_accepted_point_count(spark, tables):
    observed_points = [
        point for points in get_points_by_cell(tables).values() for point in points
    ]
    uniform_points = [
        point[1:]
        for point in generate_uniform_points(spark, len(observed_points)).collect()
    ]

    def rank_density_indices(points):
        counts = np.zeros((20, 20), dtype=int)
        np.add.at(counts, tuple(np.clip(np.array(points) // 500, 0, 19).T), 1)
        density_indices = (
            compute_density_index(counts, *cell) for cell in np.argwhere(counts)
        )
        return [*sorted(filter(None, density_indices), reverse=True), *[None] * 50]

    _, _, _, rdi, baseline_rdi = zip(
        *collect_sorted_rows(hotspot_random_baseline(spark, tables))
    )
    assert list(rdi) == rank_density_indices(observed_points)[: len(rdi)]
    assert list(baseline_rdi) == rank_density_indices(uniform_points)[: len(rdi)]
