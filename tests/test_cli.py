"""Test that each subcommand runs its job using only command-line arguments."""

import pytest

from gridtally.cli import main
from tests.building import at, write_files, write_tables


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    rows_by_table = {
        "xy_points": [(5, 5), (None, 5)],
        "point_feed": [(1, 5, 5, at(), at()), (2, 5, 5, at(), at(days=1))],
        "txn_records": [("1", "a", "250", "1", "x")],
        "txn_feed": [(1, "1", "a", "700", "1", "x", at(), at())],
    }
    return {
        "points": write_files(
            input_dir / "points", {"a.csv": ["x,y", "5,5", "5,5", "25,5", "?"]}
        ),
        "records": write_files(
            input_dir / "records", {"a.csv": ["1,a,250,1,x", "2,a,700,1,x"]}
        ),
        "tables": write_tables(input_dir / "tables", rows_by_table),
    }


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("coarse-hotspots {points} {out}", "3 points counted, 1 rows rejected"),
        (
            "fine-hotspots {points} {out} --x-range 40 --y-range 20 --strict",
            "List({grid_2:0.5})",
        ),
        ("transactions {records} {out} --factor 1", "2 records"),
        ("lines {records}", "n_distinct"),
        ("ingest-points {points} {out}", "4 rows stored"),
        ("ingest-lines {records} {out}", "2|2,a,700,1,x"),
        ("ingest-transactions {records} {out}", "|    false|    2|"),
        ("validate-points {tables} {out}", "missing|          1|"),
        ("watch-transactions {records} {out}", "950.0"),
        ("stream {tables} {out} hotspots", "grid_1"),
        ("query {tables} points_assign_cells", "grid_1"),
    ],
)
def test_command_prints_result(spark, inputs, tmp_path, capsys, command, printed):
    main(command.format(out=tmp_path / "out", **inputs).split())
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "condition"),
    [
        ("store-points {tables} {out}", "version=0", "cell = 'grid_1'"),
        (
            "merge-transactions {tables} {out} --compact",
            "transactions",
            "delivery_id = 1",
        ),
        (
            "refresh-density {tables} {out} --since 2025-03-04",
            "density",
            "added_count > 0",
        ),
        ("query {tables} txn_count --output {out}", "", "n = 1"),
    ],
)
def test_command_writes_result(spark, inputs, tmp_path, command, table, condition):
    main(command.format(out=tmp_path / "out", **inputs).split())
    assert (
        spark.read.parquet(str(tmp_path / "out" / table)).where(condition).count() == 1
    )


def test_strict_mode_exits_with_error_on_empty_neighbour(spark, inputs, tmp_path):
    with pytest.raises(SystemExit, match="grid_1 has the empty neighbour grid_501"):
        main(["fine-hotspots", inputs["points"], str(tmp_path / "out"), "--strict"])


@pytest.mark.parametrize("command", ["coarse-hotspots", "fine-hotspots"])
def test_report_exits_with_error_when_max_rejected_exceeded(
    spark, inputs, tmp_path, command
):
    with pytest.raises(SystemExit, match="1 rows fit no cell"):
        main([command, inputs["points"], str(tmp_path / "out"), "--max-rejected", "0"])
