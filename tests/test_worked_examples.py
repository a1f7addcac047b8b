"""Test queries on small datasets against manually calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from gridtally.jobs.version_history import store_version_history
from gridtally.plans import all_queries
from gridtally.sources.tables import read_table
from tests.building import START, at, write_tables
from tests.comparing import collect_sorted_rows

# Six points in the corner cell of both grids, two in the fine cell above, three on a coarse cell boundary.
POINTS = [(5, 5)] * 6 + [(5.9, 25)] * 2 + [(500, 5)] * 3 + [(None, 1)]
SALES = [
    ("1", "a", "250", "1", "x"),
    ("1", "a", "250", "1", "x"),
    ("2", "a", "700", "2", "x"),
    ("2", "b", "700.0", "2", "x"),
    ("3", None, "10", None, "x"),
    ("3", None, "n/a", "1", "x"),
    ("", "c", None, "1", "x"),
    ("", "c", None, "1", "x"),
]
# Day 1: 24 readings in grid_1 and 3 in grid_2. Day 2: 3 readings per hour for two hours in grid_2.
READINGS = [(5, 5, at())] * 24 + [(5, 505, at(hours=hour)) for hour in (23, 24, 25)] * 3


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    deliveries = [(7, at(hours=1)), (7, at(hours=1)), (5, at(hours=1)), (9, None)]
    corrections = [
        (delivery_id, "t", "a", "5", "1", "x", booked_at, at())
        for delivery_id, booked_at in deliveries
    ]
    rows_by_table = {
        "xy_points": POINTS,
        "txn_records": SALES,
        "txn_feed": [*corrections, (1, "", "a", "5", "1", "x", at(), at())],
        "point_feed": [(i, *reading, at()) for i, reading in enumerate(READINGS)] * 2,
        "search_boxes": [
            (1, 5, 5, 5, 25),
            (2, 6, 0, 500, 5),
            (3, 9, 9, 0, 0),
            (4, None, 0, 9, 9),
        ],
        "grid_settings": [
            (1, 20, 20, 10, "y_major"),
            (2, 5, 15, 5, "x_major"),
            (3, 7, 7, 2, None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


@pytest.fixture
def result(spark, tables):
    return lambda query_name: all_queries()[query_name](spark, tables)


def hours_since_start(col_name):
    return (F.unix_seconds(col_name) - int(START.timestamp())) / 3600


def test_grid_cell_catalogue_and_adjacency(result):
    assert collect_sorted_rows(result("grid_cell_catalogue")) == [
        (1, "grid_1", 0, 0, 10, 10),
        (1, "grid_2", 10, 0, 20, 10),
        (1, "grid_3", 0, 10, 10, 20),
        (1, "grid_4", 10, 10, 20, 20),
        (2, "grid_1", 0, 0, 5, 5),
        (2, "grid_2", 0, 5, 5, 10),
        (2, "grid_3", 0, 10, 5, 15),
    ]
    assert collect_sorted_rows(result("grid_adjacency")) == [
        (1, "grid_1", 3, "grid_3/grid_2/grid_4"),
        (1, "grid_2", 3, "grid_1/grid_3/grid_4"),
        (1, "grid_3", 3, "grid_1/grid_2/grid_4"),
        (1, "grid_4", 3, "grid_1/grid_3/grid_2"),
        (2, "grid_1", 1, "grid_2"),
        (2, "grid_2", 2, "grid_1/grid_3"),
        (2, "grid_3", 1, "grid_2"),
    ]


def test_grid_adjacency_edges(result):
    edges = collect_sorted_rows(result("grid_adjacency_edges"))
    assert len(edges) == 3 + 5 + 5
    assert edges[:3] == [
        ("grid_1", 6, 0, "grid_501", 2),
        ("grid_1", 6, 1, "grid_2", 0),
        ("grid_1", 6, 2, "grid_502", 0),
    ]


def test_hotspot_significance(result):
    n = 250_000
    mean = 11 / n
    stddev = math.sqrt((36 + 4 + 9) / n - mean**2)

    def z_score(local_sum, num_cells):
        return (local_sum - mean * num_cells) / (
            stddev * math.sqrt(num_cells * (n - num_cells) / (n - 1))
        )

    assert collect_sorted_rows(result("hotspot_significance")) == [
        pytest.approx(("grid_1", 6, 8, z_score(8, 4))),
        pytest.approx(("grid_26", 3, 3, z_score(3, 6))),
        pytest.approx(("grid_501", 2, 8, z_score(8, 6))),
    ]


def test_hotspot_daily_shift(result):
    first_day = at().date()
    second_day = at(days=1).date()
    assert collect_sorted_rows(result("hotspot_daily_shift")) == [
        (first_day, 1, "grid_1", 24, 24.0, None),
        (first_day, 2, "grid_2", 3, 0.75, None),
        (second_day, 1, "grid_2", 6, None, 2),
    ]


def test_hotspot_drilldown(result):
    assert collect_sorted_rows(result("hotspot_drilldown")) == [
        (1, "grid_1", 1, "grid_1", 6, 0.75),
        (1, "grid_1", 2, "grid_501", 2, 0.25),
        (2, "grid_21", 1, "grid_26", 3, 1.0),
    ]


def test_hotspots_shared_borders(result):
    assert collect_sorted_rows(result("hotspots_shared_borders")) == [
        (1, "grid_1", 11, 3, 11.0),
        (2, "grid_21", 3, 3, 1.5),
    ]


def test_points_in_hotspots(result):
    assert collect_sorted_rows(result("points_in_hotspots")) == (
        [(5, 5, "grid_1", 2)] * 6
        + [(5, 25, "grid_501", 1)] * 2
        + [(500, 5, "grid_26", 3)] * 3
    )


def test_box_point_counts(result):
    assert collect_sorted_rows(result("box_point_counts")) == [
        (1, 8, 5.0, 10.0),
        (2, 3, 500.0, 5.0),
        (3, 0, None, None),
        (4, 0, None, None),
    ]


def test_grid_count_pyramid(result):
    assert collect_sorted_rows(result("grid_count_pyramid")) == [
        *[(20, 0, 0, 6, 1, 6), (20, 0, 1, 2, 1, 2), (20, 25, 0, 3, 1, 3)],
        *[
            (100, 0, 0, 8, 2, 6),
            (100, 5, 0, 3, 1, 3),
            (500, 0, 0, 8, 2, 6),
            (500, 1, 0, 3, 1, 3),
        ],
        *[(2_500, 0, 0, 11, 3, 6), (10_000, 0, 0, 11, 3, 6)],
    ]


def test_txn_amount_band_totals(result):
    assert collect_sorted_rows(result("txn_amount_band_totals")) == [
        ("all", None, None, 5, 2, 1910.0),
        ("band", None, "high", 2, 2, 1400.0),
        ("band", None, "low", 1, 0, 10.0),
        ("band", None, "mid", 2, 1, 500.0),
        ("both", None, "low", 1, 0, 10.0),
        ("both", "1", "mid", 2, 1, 500.0),
        ("both", "2", "high", 2, 2, 1400.0),
        ("items", None, None, 1, 0, 10.0),
        ("items", "1", None, 2, 1, 500.0),
        ("items", "2", None, 2, 2, 1400.0),
    ]


def test_txn_threshold_sweep(result):
    assert collect_sorted_rows(result("txn_threshold_sweep")) == [
        (
            low,
            high,
            factor,
            2 * (high == 600),
            int(low <= 200 and (high, factor) == (600, 2)),
        )
        for low in (100, 200, 300)
        for high in (600, 800, 1000)
        for factor in (2, 5, 10)
    ]


def test_txn_repeated_ids(result):
    assert collect_sorted_rows(result("txn_repeated_ids")) == [
        ("1", 2, 1, 1),
        ("2", 2, 2, 2),
        ("3", 2, 2, 0),
    ]


def test_crowd_episode_spans_midnight(result):
    episodes_df = result("crowd_episodes").withColumns(
        {
            col_name: hours_since_start(col_name)
            for col_name in ("started_at", "ended_at")
        }
    )
    assert collect_sorted_rows(episodes_df) == [
        pytest.approx(("grid_2", 23, 26, 9, 9 * 9 / 33, 3))
    ]


def test_feed_nearest_locations(result):
    assert collect_sorted_rows(result("feed_nearest_locations")) == [
        (5, 5, 1, 5, 5, 0.0, 6),
        (5, 5, 2, 5, 25, 20.0, 2),
        (5, 5, 3, 500, 5, 495.0, 3),
        (5, 505, 1, 5, 25, 480.0, 2),
        (5, 505, 2, 5, 5, 500.0, 6),
        (5, 505, 3, 500, 5, math.sqrt(495**2 + 500**2), 3),
    ]


@pytest.mark.parametrize("max_gathered", [1, 100])
def test_version_history_is_independent_of_size_threshold(
    spark, tables, tmp_path, max_gathered
):
    feed_df = read_table(spark, tables, "txn_feed")
    history_df = store_version_history(feed_df, str(tmp_path), max_gathered)
    periods_df = history_df.select(
        "version",
        "delivery_id",
        hours_since_start("valid_from"),
        hours_since_start("valid_to"),
    )
    assert collect_sorted_rows(periods_df) == [
        (1, 9, None, 1),
        (2, 5, 1, 1),
        (3, 7, 1, None),
    ]
    assert collect_sorted_rows(history_df.where("is_current").select("version")) == [
        (3,)
    ]
