"""Test stored tables: overwrites, merges, idempotency and crash recovery."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridtally import Grid
from gridtally.jobs.density_store import DensityStore
from gridtally.jobs.point_store import PointStore
from gridtally.jobs.transaction_store import TransactionStore
from gridtally.jobs.validation import report_rejected_settings, validate_points
from gridtally.operators.points import Box
from gridtally.sources import schemas
from gridtally.sources.generated import from_integers, from_rows
from gridtally.sources.scratch import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from gridtally.sources.stored import AppendTable, RollingTable, SnapshotTable
from gridtally.sources.tables import read_table
from tests.building import at, make_points_df, corrupt_parquet_files
from tests.comparing import collect_sorted_rows
from tests.interrupting import SimulatedCrash, crash_at_version


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "value int")
    assert collect_sorted_rows(table.read()) == []
    table.publish(from_integers(spark, [1]))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(4).select(F.raise_error("disk full").cast("int").alias("value"))
        )
    assert collect_sorted_rows(table.read()) == [(1,)]
    table.publish(from_integers(spark, [2]))
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(table.read_versions([0])),
    ) == ([(2,)], [(1,)])


def test_append_table_ignores_replayed_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "value int")
    for version, value in [(9, 1), (10, 2), (10, 3)]:
        table.publish(from_integers(spark, [value]), version)
    assert table.versions() == [9, 10]
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=10",
        "version=9",
    ]


@pytest.mark.parametrize(
    "spelling",
    ["{}/", "file://{}", "file:{}/a b,c", "{}//x/../y", "{}/version=7,é", "{}/link/t"],
)
def test_table_resolves_path_variants(spark, tmp_path, spelling):
    (tmp_path / "real").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "real")
    table = SnapshotTable(spark, spelling.format(tmp_path), "value int")
    table.publish(from_integers(spark, [1]))
    assert (table.versions(), collect_sorted_rows(table.read())) == ([0], [(1,)])


def test_table_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        SnapshotTable(spark, str(tmp_path / "store[1]"), "value int")


def test_table_ignores_malformed_version_directory(spark, tmp_path):
    (tmp_path / "version=0.bak").mkdir()
    assert AppendTable(spark, str(tmp_path), "value int").versions() == []


def test_rolling_table_reads_from_latest_full_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gridtally.sources.stored.FULL_VERSION_EVERY", 3)
    table = RollingTable(
        spark,
        str(tmp_path),
        "value bigint",
        lambda df: df.selectExpr("sum(value) AS value"),
    )
    for version in (0, 1, 2, 3, 3, 4):
        table.add(from_integers(spark, [10**version]), version)

    assert collect_sorted_rows(table.read()) == [(11111,)]
    assert collect_sorted_rows(table.pieces()) == [(1111,), (10000,)]
    assert collect_sorted_rows(table.pieces(before=3)) == [(1,), (10,), (100,)]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_sc, conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_sc, conf={}))


def test_invalid_points_are_quarantined_per_grid(spark, tmp_path):
    points_df = make_points_df(
        spark, [(5, 5), (-19.75, 5), (-20, 5), (None, math.inf), (math.inf, 5)]
    )
    validate_points(points_df, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (None, math.inf, 20, "missing"),
        (None, math.inf, 500, "missing"),
        (-20, 5, 20, "outside"),
        (math.inf, 5, 20, "not_finite"),
        (math.inf, 5, 500, "not_finite"),
    ]


def test_rejected_settings_are_stored_and_counted(spark, awkward_tables, tmp_path):
    settings_df = read_table(spark, awkward_tables, "grid_settings")
    assert report_rejected_settings(settings_df, str(tmp_path / "rejected")) == 7
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 7


@pytest.mark.parametrize("numbering", ["x_major", "y_major"])
def test_bounding_box_query_prunes_cell_partitions(spark, tmp_path, numbering):
    store = PointStore(spark, str(tmp_path), Grid(30, 20, 10, numbering))
    points_df = make_points_df(
        spark, [(-3, 4), (5, 15), (15.5, 5), (15.5, 5), (32, 19), (99, 0)]
    )
    store.replace(points_df)
    store.replace(points_df)
    assert store.points().count() == 5
    assert collect_sorted_rows(store.points_in(Box(31, 0, 50, 50))) == [
        (32, 19, "grid_6")
    ]

    for part_file in tmp_path.glob("*/cell=grid_6/*.parquet"):
        part_file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    assert collect_sorted_rows(store.points_in(Box(-9, 0, 29, 9)).drop("cell")) == [
        (-3, 4),
        (15, 5),
        (15, 5),
    ]


def test_transaction_merge_is_independent_of_batching(spark, tmp_path):
    base_rows = [("1", "a", "10", "1", "x")] * 2 + [("2", "b", "20", "1", "x")] * 2
    base_rows.append((None, "c", "30", "1", "x"))
    latest = (5, "1", "z", None, "1", "newest", at(hours=2), at())
    older = (9, "1", "a", "11", "1", "older", at(hours=1), at())
    null_timestamp = (10, "1", "a", "12", "1", "undated", None, at())
    tie_loser = (6, "3", "d", "40", "1", "lost", None, at())
    tie_winner = (7, "3", "d", "41", "1", "won", None, at())
    missing_id = (8, "", "e", "50", "1", "nameless", at(), at())
    store = TransactionStore(spark, str(tmp_path))

    def merge(*messages):
        store.merge(from_rows(spark, messages, schemas.TABLES["txn_feed"]))

    store.load(from_rows(spark, base_rows, schemas.TRANSACTIONS))
    with crash_at_version("changes", 0), pytest.raises(SimulatedCrash):
        merge(latest, tie_loser, missing_id)
    assert store.transactions().count() == len(base_rows)
    merge(latest, tie_loser, missing_id)
    store.compact()
    merge(older, tie_winner, tie_winner, missing_id)
    merge(null_timestamp, tie_loser)

    expected = [
        (None, "c", "30", "1", "x", None),
        ("1", "z", None, "1", "newest", 5),
        ("2", "b", "20", "1", "x", None),
        ("2", "b", "20", "1", "x", None),
        ("3", "d", "41", "1", "won", 7),
    ]
    assert collect_sorted_rows(store.transactions()) == expected
    store.compact()
    assert collect_sorted_rows(store.transactions()) == expected
    assert collect_sorted_rows(store.quarantined().select("delivery_id")) == [(8,)]


def test_density_increments_apply_exactly_once_after_crash(spark, tmp_path):
    store = DensityStore(spark, str(tmp_path), Grid(30, 10, 10))
    messages = [
        (1, 15.0, 5.0, at(), at()),
        (1, 15.0, 5.0, at(), at(days=1)),
        (2, 15.0, 5.0, None, at(days=1)),
    ]
    feed_df = from_rows(spark, messages, schemas.TABLES["point_feed"])
    with pytest.raises(FileNotFoundError):
        store.merge(feed_df)
    store.create(make_points_df(spark, [(5, 5)] * 6))
    assert collect_sorted_rows(store.density()) == [("grid_1", 6, 0, None)]

    for table, version in [("increments", 0), ("cell_counts", 1), ("density", 1)]:
        with crash_at_version(table, version), pytest.raises(SimulatedCrash):
            store.merge(feed_df)
        assert collect_sorted_rows(store.density()) == [("grid_1", 6, 0, None)]
    for _ in range(2):
        store.merge(feed_df)
        assert collect_sorted_rows(store.density()) == [
            ("grid_1", 6, 0, 3.0),
            ("grid_2", 2, 2, 2 / 3),
        ]
    next_batch = [(1, 15.0, 5.0, at(), at(days=9)), (3, 25.0, 5.0, None, at(days=1))]
    for _ in range(2):
        store.merge(from_rows(spark, next_batch, schemas.TABLES["point_feed"]))
        assert collect_sorted_rows(store.density())[1:] == [
            ("grid_2", 2, 2, 2 / 3),
            ("grid_3", 1, 1, 0.5),
        ]
    with pytest.raises(FileExistsError):
        store.create(make_points_df(spark, []))


def test_density_merge_prunes_date_partitions_and_avoids_per_date_jobs(spark, tmp_path):
    store = DensityStore(spark, str(tmp_path), Grid(30, 10, 10))
    store.create(make_points_df(spark, []))

    def merge_and_count_jobs(days):
        messages = [(day, 5.0, 5.0, at(days=day), at(days=day)) for day in days]
        job_group = f"merging {days} into {tmp_path}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        store.merge(from_rows(spark, messages, schemas.TABLES["point_feed"]))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    baseline_job_count = merge_and_count_jobs(range(2))
    corrupt_parquet_files(tmp_path / "readings")
    assert merge_and_count_jobs(range(2, 40)) <= baseline_job_count + 2
    assert collect_sorted_rows(store.density()) == [("grid_1", 40, 40, None)]
