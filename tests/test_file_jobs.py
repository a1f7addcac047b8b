"""Test the jobs that read CSV and text files. The malformed lines are synthetic test data."""

import csv
from pathlib import Path

import pytest

from gridtally import Grid
from gridtally.jobs.hotspot_report import (
    RejectedRowsError,
    run_coarse_report,
    run_fine_report,
)
from gridtally.jobs.ingest import ingest_lines, ingest_points, ingest_transactions
from gridtally.jobs.line_report import run_line_report
from gridtally.jobs.transaction_report import run_transaction_report
from gridtally.operators.density import EmptyNeighbourError
from tests.building import write_files
from tests.comparing import collect_sorted_rows

# On a 3 x 3 grid with cell size 10 and x-major numbering, cell N contains N points.
POINT_LINES = [
    f"{10 * ix + 0.5},{10 * iy + 9.75}"
    for ix in range(3)
    for iy in range(3)
    for _ in range(3 * ix + iy + 1)
]


@pytest.fixture
def point_files(tmp_path):
    files = {
        "a.csv": ["x,y", *POINT_LINES[:20], "NaN,1", "40,1", ""],
        "b.csv": ["", "X,Y", *POINT_LINES[20:], "x,y"],
    }
    return write_files(tmp_path / "points", files)


def read_output_lines(output_dir: Path) -> list[str]:
    (part_file,) = output_dir.glob("part-*")
    return part_file.read_text().splitlines()


def test_coarse_report_writes_rows_in_rank_order(spark, point_files, tmp_path):
    report = run_coarse_report(
        spark, point_files, str(tmp_path / "out"), Grid(30, 30, 10), k=5
    )

    assert (report.accepted_rows, report.rejected_rows) == (45, 3)
    assert [row.cell for row in report.hotspots.collect()] == [
        f"grid_{n}" for n in (9, 7, 8, 6, 4)
    ]
    header, *rows = csv.reader(read_output_lines(tmp_path / "out"))
    assert header == ["rank", "cell", "rdi", "neighbours", "neighbours_rdi"]
    assert rows[0] == [
        "1",
        "grid_9",
        "1.5",
        "grid_5/grid_6/grid_8",
        "1.0000/1.2000/1.3333",
    ]
    assert [row[0] for row in rows] == list("12345")


def test_fine_report_writes_one_line_per_cell(spark, point_files, tmp_path):
    grid = Grid(30, 30, 10, "y_major")
    run_fine_report(spark, point_files, str(tmp_path / "out"), grid, k=2, strict=True)
    assert read_output_lines(tmp_path / "out") == [
        "GRID: grid_9 RDI: 1.5 || Neighbours: List({grid_5:1.0}, {grid_8:1.2}, {grid_6:1.3333334})",
        "GRID: grid_3 RDI: 1.4 || Neighbours: List({grid_2:1.0}, {grid_5:1.0}, {grid_6:1.3333334})",
    ]


@pytest.mark.parametrize("report", [run_coarse_report, run_fine_report])
def test_report_fails_when_max_rejected_exceeded(spark, point_files, tmp_path, report):
    output_path = str(tmp_path / "out")
    grid = Grid(30, 30, 10)
    with pytest.raises(RejectedRowsError, match="3 rows fit no cell"):
        report(spark, point_files, output_path, grid, max_rejected=2)
    assert not Path(output_path).exists()
    assert (
        report(spark, point_files, output_path, grid, max_rejected=3).rejected_rows == 3
    )


def test_strict_report_fails_before_writing_output(spark, point_files, tmp_path):
    with pytest.raises(EmptyNeighbourError):
        run_fine_report(spark, point_files, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "report", [run_coarse_report, run_fine_report, run_transaction_report]
)
def test_report_rejects_existing_or_glob_output_path(spark, point_files, report):
    with pytest.raises(FileExistsError, match="already exists"):
        report(spark, point_files, point_files)
    with pytest.raises(ValueError, match="pattern"):
        report(spark, point_files, f"{point_files}[2]")


def test_point_ingest_reads_by_position_and_nulls_invalid_fields_independently(
    spark, tmp_path
):
    expected = {
        "499.99999,-0.75": (500, 0),
        ' 12.5 ,"1.25e3",extra': (12, 1250),
        "unknown,7": (None, 7),
        "8": (8, None),
        "3e12,-Inf": (None, None),
        "-9999,20000": (-9999, 20000),
    }
    input_path = write_files(
        tmp_path / "in", {"a.csv": [" ", "y,x", *expected], "b.csv": ["1,1"]}
    )
    ingested_df = ingest_points(spark, input_path, str(tmp_path / "table"))

    assert sorted(collect_sorted_rows(ingested_df.drop("file_id")), key=str) == sorted(
        expected.values(), key=str
    )
    assert {Path(row.file_id).name for row in ingested_df.collect()} == {"a.csv"}


def test_transaction_ingest_flags_wrong_field_counts_and_is_idempotent(spark, tmp_path):
    expected = {
        ",,,,": (None, None, None, None, None, False),
        '1, a ,"1,250.00","","say \\"hi\\""': (
            "1",
            " a ",
            "1,250.00",
            None,
            'say "hi"',
            False,
        ),
        "2,b,300": ("2", "b", "300", None, None, True),
        "3,c,300,1,d,,": ("3", "c", "300", "1", "d", True),
    }
    input_path = write_files(tmp_path / "in", {"a.csv": ["", *expected, " \t"]})
    ingest_transactions(spark, input_path, str(tmp_path / "table"))
    ingested_df = ingest_transactions(spark, input_path, str(tmp_path / "table"))
    assert collect_sorted_rows(ingested_df) == list(expected.values())


def test_line_ingest_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "long.txt": ["é" * (i % 40) for i in range(900)],
        "short.txt": ["", "same", "same"],
    }
    input_path = write_files(tmp_path / "in", files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        ingested_df = ingest_lines(spark, input_path, str(tmp_path / "table"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert len(ingested_df.inputFiles()) > 10
    assert [
        (Path(path).name, *line) for path, *line in collect_sorted_rows(ingested_df)
    ] == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_transaction_report_produces_all_six_outputs(spark, tmp_path):
    files = {
        "a.csv": ["1,a,200,1,x"] * 5 + ["2,a,600,2,x", "", "3,c,599.99,2,x"],
        "b.csv": ["4,b,250.50,1,x"] * 4 + ["5,b,1000,2,x", "6,d,199.99,1,x", "a note"],
    }
    report = run_transaction_report(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    assert report.n_records == 14
    assert report.low_transactions.count() == 12
    assert collect_sorted_rows(report.amount_stats.drop("amount_average")) == [
        ("1", 9, 2002.0, "200", "250.50", 200.0, 250.5),
        ("2", 3, 2199.99, "1000", "600", 599.99, 1000.0),
    ]
    assert collect_sorted_rows(report.low_counts) == [("a", 6), ("b", 5), ("c", 1)]
    assert collect_sorted_rows(report.high_transactions.select("trans_id")) == [
        ("2",),
        ("5",),
    ]
    assert collect_sorted_rows(report.high_counts) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/rarely_high_customers"))
    ) == [("a",)]


def test_line_report_treats_file_id_partition_as_one_file(spark, tmp_path):
    files = {
        "file_id=1/first.txt": ["a,b,c,d", "", "some_value"],
        "file_id=1/second.txt": ["a,b,c,d", ",,", "\U0001f512" * 11],
        "file_id=2/only.txt": [""],
    }
    assert collect_sorted_rows(
        run_line_report(spark, write_files(tmp_path, files))
    ) == [
        (1, 6, 1, 5, 5, 11, 4),
        (2, 1, 0, 1, 1, 1, 1),
    ]


def test_ingest_treats_control_characters_as_blank_and_allows_unlimited_extra_fields(
    spark, tmp_path
):
    extra_fields = "," * 1_100_000
    point_lines = [
        "\x1a",
        "x,y",
        "12.5f,30d",
        "\x1a\0",
        "0x1p3,0x10",
        f'"7",8{extra_fields}',
    ]
    input_path = write_files(tmp_path / "points", {"a.csv": point_lines})
    ingested_df = ingest_points(spark, input_path, str(tmp_path / "point-table"))
    assert collect_sorted_rows(ingested_df.select("x", "y")) == [
        (7, 8),
        (8, None),
        (12, 30),
    ]

    txn_lines = [
        "\x1a",
        f'1,a,5,2,"x,y"{extra_fields}',
        f'2,a,5,2,"{extra_fields}"',
        "\ufeff3,a,5,2,\uffff!",
    ]
    input_path = write_files(tmp_path / "sales", {"a.csv": txn_lines})
    assert collect_sorted_rows(
        ingest_transactions(spark, input_path, str(tmp_path / "sales-table"))
    ) == [
        ("1", "a", "5", "2", "x,y", True),
        ("2", "a", "5", "2", extra_fields, False),
        ("\ufeff3", "a", "5", "2", "\uffff!", False),
    ]
