"""Validate models against brute-force results, synthetic ground truth and held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from gridtally import Grid
from gridtally.models.mixture import fit_mixture
from gridtally.models.point_centres import fit_cluster_centres
from gridtally.models.regression import fit_amount_by_basket_size, find_count_anomalies
from gridtally.models.segments import segment_customers
from gridtally.plans import duckdb_views as views
from gridtally.sources import schemas
from gridtally.sources.generated import from_rows, generate_uniform_points
from tests.building import make_counts_df, make_points_df, make_transactions_df
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_squared_distances(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def compute_within_cluster_sse(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def compute_roc_auc(scores, labels):
    n_positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_one_centre_per_location_when_fewer_than_k_locations(spark):
    points_df = make_points_df(
        spark, [(1, 1), (1.5, 1), (2, 1), (1, 9), (10000, 10000), (None, 1)]
    )
    assert collect_sorted_rows(fit_cluster_centres(points_df)) == [
        (0, 1, 1, 2, 0),
        (1, 1, 9, 1, 0),
        (2, 2, 1, 1, 0),
        (3, 10000, 10000, 1, 0),
    ]


def test_one_centre_per_location_when_exactly_k_adjacent_locations(spark):
    locations = [(x, y) for x in range(4) for y in range(4)]
    centres_df = fit_cluster_centres(
        make_points_df(spark, [*locations, *[(0, 0)] * 30])
    )
    assert [row[1:3] for row in collect_sorted_rows(centres_df)] == locations


def test_identical_customers_share_a_segment(spark):
    transactions_df = make_transactions_df(
        spark, {cust_id: ["0.1", "-5"] for cust_id in "abcdefg"}
    )
    assert {
        row[1:] for row in collect_sorted_rows(segment_customers(transactions_df))
    } == {(1, 0.1, 0.0, 0)}


def test_mixture_recovers_synthetic_hotspots(spark):
    rng = np.random.default_rng(2)
    correlated_points = rng.multivariate_normal(
        (3000, 7000), [[50_000, 40_000], [40_000, 50_000]], 10_000
    )
    points = [
        *correlated_points,
        *[(8000, 1000)] * 6000,
        *rng.uniform(0, 10_000, (4000, 2)),
    ]
    model = fit_mixture(
        make_points_df(spark, [*points, (math.nan, 1), (None, None), (3e12, 1)]), k=2
    )
    gaussian, point_mass = sorted(model.hot_spots, key=lambda hotspot: hotspot.x)

    weights = (gaussian.weight, point_mass.weight, model.background_weight)
    assert weights == pytest.approx((0.5, 0.3, 0.2), abs=0.01)
    assert (gaussian.x, gaussian.y) == pytest.approx((3000, 7000), abs=10)
    assert gaussian.axes() == pytest.approx((300, 100, 45), rel=0.05)
    assert (point_mass.x, point_mass.y) == pytest.approx((8000, 1000), abs=0.5)
    assert point_mass.axes()[0] < 2


def test_mixture_detects_low_weight_hotspot_in_dominant_background(spark):
    hotspot_points = np.random.default_rng(3).normal(5100, 10, (600, 2))
    points_df = (
        generate_uniform_points(spark, 300_000)
        .drop("point_id")
        .union(make_points_df(spark, hotspot_points))
    )
    (hotspot,) = fit_mixture(points_df, k=1).hot_spots
    assert hotspot.weight == pytest.approx(0.002, rel=0.15)
    assert hotspot.axes()[:2] == pytest.approx((10, 10), rel=0.25)


def test_mixture_outperforms_uniform_baseline_on_held_out_points(spark, sample_tables):
    points = (
        run_sql(f"WITH {views.LOCATIONS_CTE} FROM plane", sample_tables)
        .to_pandas()
        .to_numpy(float)
    )
    model = fit_mixture(make_points_df(spark, points[::2]))
    density = np.full(len(points[1::2]), model.background_weight / 1e8)
    for hotspot in model.hot_spots:
        covariance = np.array(
            [[hotspot.var_x, hotspot.cov_xy], [hotspot.cov_xy, hotspot.var_y]]
        )
        offsets = points[1::2] - (hotspot.x, hotspot.y)
        exponent = -(offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1) / 2
        density += (
            hotspot.weight
            * np.exp(exponent)
            / (2 * np.pi * np.linalg.det(covariance) ** 0.5)
        )

    assert np.median(density) > 2 / 1e8
    assert np.log(density).mean() > model.mean_log_density - 0.2


@pytest.mark.parametrize(
    ("baskets", "expected"),
    [
        (
            [("1", "15"), ("2", "25"), ("4", "45"), ("03", "9"), ("2", "-5")],
            (3, 5, 10, 0, 1),
        ),
        ([("1", "0.1"), ("2", "0.1"), ("5", "0.1")], (3, 0.1, 0, 0, None)),
        ([("3", "10"), ("3", "20")], (2, None, None, None, None)),
    ],
)
def test_regression_on_perfect_and_degenerate_data(spark, baskets, expected):
    rows = [("1", "a", amount, items, "x") for items, amount in baskets]
    (fit,) = collect_sorted_rows(
        fit_amount_by_basket_size(from_rows(spark, rows, schemas.TRANSACTIONS))
    )
    assert fit == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("items", "amount", "expected"),
    [
        ("'1'", "string(id + 1)", (98, None, None, None, None)),
        ("string(id + 1)", "'1.00'", (98, 1, 0, 0, None)),
    ],
)
def test_regression_detects_constant_columns_across_partitions(
    spark, items, amount, expected
):
    ids_df = spark.range(98, numPartitions=2)
    transactions_df = ids_df.selectExpr(
        f"{items} AS num_of_items", f"{amount} AS transaction_amount"
    )
    assert collect_sorted_rows(fit_amount_by_basket_size(transactions_df)) == [
        pytest.approx(expected, abs=1e-9)
    ]


def test_uniform_grid_has_zero_slope_and_no_anomalies(spark):
    counts_df = make_counts_df(
        spark, {(ix, iy): 6 for ix in range(3) for iy in range(3)}
    )
    assert collect_sorted_rows(
        find_count_anomalies(counts_df, Grid(30, 30, 10), k=2)
    ) == [pytest.approx((cell, 6, 0, math.log(7), 0)) for cell in ("grid_1", "grid_2")]


def make_imbalanced_single_fold_data(spark):
    """Return transactions that all fall in one fold, of which only 1% are high-value."""
    return spark.range(20_000).selectExpr(
        "string(NULL) AS trans_id",
        "'a' AS cust_id",
        "if(id % 100 = 0, '700', '100') AS transaction_amount",
        "string(if(id % 100 = 0, 1, 2 + id % 9)) AS num_of_items",
        "string(NULL) AS descr",
    )


def test_regression_rmse_is_near_zero_for_exact_fit_on_large_amounts(spark):
    transactions_df = spark.range(1, 1_001, numPartitions=4).selectExpr(
        "string(id) AS num_of_items",
        "string(id * 999983.37 + 0.11) AS transaction_amount",
    )
    assert (
        fit_amount_by_basket_size(transactions_df.union(transactions_df)).first().rmse
        < 0.001
    )
