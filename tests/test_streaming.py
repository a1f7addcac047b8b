"""Test streaming jobs across micro-batches, restarts and crashes between write and commit."""

import os
import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridtally import Grid
from gridtally.operators import feeds
from gridtally.operators.customers import RarelyHighRule
from gridtally.sources.files import stream_transactions
from gridtally.sources.tables import stream_table
from gridtally.streaming.amount_stats import AmountStatsStream
from gridtally.streaming.distinct_lines import DistinctLineStream
from gridtally.streaming.hotspots import HotspotStream
from gridtally.streaming.hourly_counts import HourlyCountStream
from gridtally.streaming.rarely_high import RarelyHighStream
from gridtally.streaming.runner import start, await_queries
from tests.building import START, at, corrupt_parquet_files, write_files, write_part
from tests.comparing import collect_sorted_rows
from tests.interrupting import crash_at_version


class MicroBatchRunner:
    """Adds files to an input table and runs a job on them, one file per micro-batch."""

    def __init__(self, spark, data_dir, table, job):
        self.spark = spark
        self.folder = data_dir
        self.table = table
        self.job = job
        self.n_files = 0

    def run(self, *batches):
        for rows in batches:
            self.n_files += 1
            write_part(
                self.folder / f"{self.table}.parquet/{self.n_files}", self.table, rows
            )
        stream_df = stream_table(
            self.spark, str(self.folder), self.table, bytes_per_batch=1
        )
        self.queries = self.job.start(stream_df)
        await_queries(self.queries)
        return self.job.result()

    def crash(self, table, version, *batches):
        with crash_at_version(table, version, after_write=True):
            with pytest.raises(StreamingQueryException, match="interrupted"):
                self.run(*batches)


@pytest.fixture(autouse=True)
def frequent_full_versions(monkeypatch):
    monkeypatch.setattr("gridtally.sources.stored.FULL_VERSION_EVERY", 2)


def collect_hourly_counts(counts_df):
    hour_offset = (F.unix_seconds("hour_start") - int(START.timestamp())) / 3600
    return collect_sorted_rows(counts_df.select(hour_offset, "cell", "point_count"))


def test_hotspot_ranking_updates_with_new_points(spark, tmp_path):
    job = HotspotStream(spark, str(tmp_path / "job"), Grid(20, 10, 10))
    runner = MicroBatchRunner(spark, tmp_path, "xy_points", job)

    initial_df = runner.run([(1, 1), (1, 1), (None, 1), (15, 1)])
    assert collect_sorted_rows(initial_df) == [
        (1, "grid_1", 2, 2.0),
        (2, "grid_2", 1, 0.5),
    ]
    runner.crash("ranking", 1, [(15, 1)] * 7)
    assert collect_sorted_rows(runner.run()) == [
        (1, "grid_2", 8, 4.0),
        (2, "grid_1", 2, 0.25),
    ]


def test_running_stream_publishes_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "xy_points.parquet"
    landing_dir.mkdir()
    job = HotspotStream(spark, str(tmp_path / "job"))
    (query,) = job.start(
        stream_table(spark, str(tmp_path), "xy_points"), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            write_part(landing_dir / "_incomplete", "xy_points", [(1, 1)])
            (landing_dir / "_incomplete").rename(landing_dir / str(count))
            query.processAllAvailable()
            assert collect_sorted_rows(job.result()) == [(1, "grid_1", count, None)]
    finally:
        query.stop()


def test_hourly_counts_handle_out_of_order_and_duplicate_readings(spark, tmp_path):
    job = HourlyCountStream(spark, str(tmp_path / "job"))
    runner = MicroBatchRunner(spark, tmp_path, "point_feed", job)
    reading = (1, 5.0, 5.0, at(minutes=59))
    weeks_later = (2, 5.0, 5.0, at(days=20), at(days=20))
    late = (3, 5.0, 5.0, at(), at(hours=3))
    null_timestamp = (4, 5.0, 5.0, None, at())

    runner.run([weeks_later, late, (*reading, at(hours=1))])
    runner.crash(
        "counts",
        1,
        [(*reading, at(hours=2)), (5, 5.0, 5.0, at(), at()), null_timestamp],
    )

    assert collect_hourly_counts(runner.run()) == [(0, "grid_1", 2), (480, "grid_1", 1)]
    assert collect_sorted_rows(job.not_on_time().select("reading_id")) == [(3,), (4,)]


def test_hourly_counts_read_only_hour_partitions_in_batch(spark, tmp_path):
    job = HourlyCountStream(spark, str(tmp_path / "job"))
    runner = MicroBatchRunner(spark, tmp_path, "point_feed", job)
    old = (1, 5.0, 5.0, at(), at())
    recent = (2, 5.0, 5.0, at(hours=10), at(hours=10))
    clock_skewed = (3, 5.0, 5.0, at(hours=12, minutes=5), at(hours=12))
    backfilled = (5, 5.0, 5.0, at(days=-3), at(days=-3))

    runner.run([old])
    corrupt_parquet_files(tmp_path / "job/readings")
    runner.run([recent, clock_skewed])
    duplicate = (*recent[:4], at(hours=12))
    delayed = (4, 5.0, 5.0, at(hours=10), at(hours=12))
    counts_df = runner.run([duplicate, delayed, backfilled])

    assert collect_hourly_counts(counts_df) == [
        (hour, "grid_1", count) for hour, count in [(-72, 1), (0, 1), (10, 2), (12, 1)]
    ]


def test_all_queries_stop_when_one_fails_to_start(spark, empty_tables, tmp_path):
    (tmp_path / "blocked").write_text("a file where the folder should go")
    feed_df = stream_table(spark, empty_tables, "point_feed")
    failing_writer = feed_df.writeStream.format("parquet").option(
        "path", str(tmp_path / "blocked")
    )
    with pytest.raises(Exception, match="blocked"):
        start(
            spark,
            str(tmp_path),
            "1 minute",
            a=feed_df.writeStream.format("noop"),
            b=failing_writer,
        )
    assert spark.streams.active == []


def test_amount_stats_update_as_csv_files_arrive(spark, tmp_path):
    job = AmountStatsStream(spark, str(tmp_path / "job"))

    def run_job(files):
        await_queries(
            job.start(stream_transactions(spark, write_files(tmp_path / "in", files)))
        )
        return collect_sorted_rows(job.result())

    assert run_job({"a.csv": ["1,a,200.1,3,x", "", "2,a,199,3,x"]}) == [
        ("3", 1, *[200.1] * 4)
    ]
    with crash_at_version("stats", 1), pytest.raises(StreamingQueryException):
        run_job({"later/b.csv": ["3,b,1000.2,3,x", "4,b,300"]})
    assert run_job({}) == [
        (None, 1, *[300.0] * 4),
        ("3", 2, 1200.3, 600.15, 200.1, 1000.2),
    ]


def test_lines_are_deduplicated_across_batches(spark, tmp_path):
    job = DistinctLineStream(spark, str(tmp_path / "job"))
    runner = MicroBatchRunner(spark, tmp_path, "txn_file_lines", job)

    def make_lines(*texts):
        return [(1, 1, text) for text in texts]

    runner.run(make_lines("a", "a", "", "some_value"), make_lines("a", "A"))
    runner.crash("lines", 2, make_lines("a", "b"))
    assert collect_sorted_rows(runner.run(make_lines("b", "", "c"))) == [
        ("",),
        ("A",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert (
        "rocksdbPutCount"
        in runner.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backfilled_file_is_read_regardless_of_age(spark, tmp_path):
    runner = MicroBatchRunner(
        spark, tmp_path, "xy_points", HotspotStream(spark, str(tmp_path / "job"))
    )
    runner.run([(1, 1)])
    write_part(tmp_path / "xy_points.parquet/old", "xy_points", [(1, 1)])
    os.utime(tmp_path / "xy_points.parquet/old", (1, 1))
    assert collect_sorted_rows(runner.run()) == [(1, "grid_1", 2, None)]


def test_start_fails_when_output_exists_without_checkpoint(
    spark, empty_tables, tmp_path
):
    (tmp_path / "lines/version=0").mkdir(parents=True)
    lines_df = stream_table(spark, empty_tables, "txn_file_lines")
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        DistinctLineStream(spark, str(tmp_path)).start(lines_df)


def test_corrections_add_and_remove_rarely_high_customers(spark, tmp_path):
    job = RarelyHighStream(spark, str(tmp_path / "job"), RarelyHighRule(factor=1))
    runner = MicroBatchRunner(spark, tmp_path, "txn_feed", job)

    def make_message(delivery_id, trans_id, cust_id, amount, booked_at):
        return (delivery_id, trans_id, cust_id, amount, "1", "x", booked_at, at())

    high_for_a = make_message(3, "3", "a", "700", at(hours=1))
    first_batch = [
        make_message(1, "1", "a", "250", None),
        make_message(2, "2", "b", "250", at()),
        high_for_a,
    ]
    assert collect_sorted_rows(runner.run(first_batch)) == [("a", 2, 1)]

    runner.crash("counts", 1, [make_message(4, "3", "b", "700", at(hours=2))])
    stale_batch = [
        high_for_a,
        make_message(5, "3", "a", "700", None),
        make_message(6, "", "b", "700", at()),
    ]
    assert collect_sorted_rows(runner.run(stale_batch)) == [("b", 2, 1)]
    assert (
        collect_sorted_rows(runner.run([make_message(7, "3", "b", "n/a", at(hours=2))]))
        == []
    )
    (state,) = runner.queries[0].lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (3, 1)
    assert "rocksdbPutCount" in state.customMetrics


def test_hourly_count_reads_stay_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    rows_read = []
    original_unknown_readings = feeds.unknown_readings

    def record_rows_read(readings, known):
        paths = (urlparse(url).path for url in known.inputFiles())
        rows_read.append(sum(pq.read_metadata(path).num_rows for path in paths))
        return original_unknown_readings(readings, known)

    def make_reading(hour):
        return (hour, 5.0, 5.0, at(hours=hour), at(hours=hour))

    monkeypatch.setattr(feeds, "unknown_readings", record_rows_read)
    runner = MicroBatchRunner(
        spark, tmp_path, "point_feed", HourlyCountStream(spark, str(tmp_path / "job"))
    )
    counts_df = runner.run(
        *([make_reading(hour), make_reading(hour + 1)] for hour in range(20))
    )

    assert collect_hourly_counts(counts_df) == [
        (hour, "grid_1", 1) for hour in range(21)
    ]
    assert (len(rows_read), sum(rows_read)) == (20, 19)


def test_rarely_high_state_updates_stay_constant_as_history_grows(spark, tmp_path):
    def make_message(delivery_id, amount):
        return (delivery_id, str(delivery_id), "a", amount, "1", "x", at(), at())

    job = RarelyHighStream(spark, str(tmp_path / "job"), RarelyHighRule(factor=1))
    runner = MicroBatchRunner(spark, tmp_path, "txn_feed", job)
    customers_df = runner.run(
        *([make_message(n, "250"), make_message(n + 20, "700")] for n in range(20))
    )

    assert collect_sorted_rows(customers_df) == [("a", 40, 20)]
    states = [
        progress.stateOperators[0] for progress in runner.queries[0].recentProgress
    ]
    assert [(state.numRowsTotal, state.numRowsUpdated) for state in states] == [
        (total, 2) for total in range(2, 42, 2)
    ]


def test_rarely_high_stream_applies_random_corrections_without_python_state(
    spark, tmp_path, capsys
):
    rng = random.Random(0)

    def make_message(delivery_id):
        trans_id = str(rng.randrange(150))
        cust_id = rng.choice([None, *"abcdefgh"])
        amount = rng.choice(["100", "250", "250", "700", "n/a"])
        booked_at = rng.choice([None, at(), at(hours=1), at(hours=2)])
        return (delivery_id, trans_id, cust_id, amount, "1", "x", booked_at, at())

    def compute_expected(messages):
        sorted_messages = sorted(
            messages, key=lambda row: (row[6] or at(days=-1), row[0])
        )
        latest = {row[1]: row[2:4] for row in sorted_messages}.values()
        low = Counter(cust_id for cust_id, amount in latest if amount in ("250", "700"))
        high = Counter(cust_id for cust_id, amount in latest if amount == "700")
        return sorted(
            (cust_id, low[cust_id], n)
            for cust_id, n in high.items()
            if cust_id and n < low[cust_id]
        )

    job = RarelyHighStream(spark, str(tmp_path / "job"), RarelyHighRule(factor=1))
    runner = MicroBatchRunner(spark, tmp_path, "txn_feed", job)
    messages = [make_message(delivery_id) for delivery_id in range(600)]
    sent = []
    for _ in range(3):
        batch = rng.choices(messages, k=300)
        sent += batch
        assert collect_sorted_rows(runner.run(batch)) == compute_expected(sent) != []

    runner.queries[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandasWithState" not in plan
