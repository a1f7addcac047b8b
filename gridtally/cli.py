"""Command-line interface with one subcommand per job and one for the predefined queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.times import is_on_or_after_utc_date
from gridtally.grid import COARSE_GRID, FINE_GRID, X_MAJOR, Y_MAJOR, Grid
from gridtally.jobs.density_store import DensityStore
from gridtally.jobs.hotspot_report import (
    HotspotReport,
    RejectedRowsError,
    run_coarse_report,
    run_fine_report,
)
from gridtally.jobs.ingest import ingest_lines, ingest_points, ingest_transactions
from gridtally.jobs.line_report import run_line_report
from gridtally.jobs.point_store import PointStore
from gridtally.jobs.transaction_report import run_transaction_report
from gridtally.jobs.transaction_store import TransactionStore
from gridtally.jobs.validation import validate_points
from gridtally.operators.customers import STANDARD_RULE, RarelyHighRule
from gridtally.operators.density import EmptyNeighbourError
from gridtally.operators.hotspots import TOP_CELLS
from gridtally.plans import all_queries
from gridtally.session import build_session
from gridtally.sources.files import stream_transactions
from gridtally.sources.tables import read_table, stream_table
from gridtally.streaming.amount_stats import AmountStatsStream
from gridtally.streaming.distinct_lines import DistinctLineStream
from gridtally.streaming.hotspots import HotspotStream
from gridtally.streaming.hourly_counts import HourlyCountStream
from gridtally.streaming.rarely_high import RarelyHighStream
from gridtally.streaming.runner import await_queries

Args = argparse.Namespace

# Maps each table-based streaming job's name to its class and source table.
_TABLE_STREAMS = {
    "hotspots": (HotspotStream, "xy_points"),
    "hourly-counts": (HourlyCountStream, "point_feed"),
    "rarely-high": (RarelyHighStream, "txn_feed"),
    "distinct-lines": (DistinctLineStream, "txn_file_lines"),
}

_PATH_HELP = {
    "location": "the input files: a file, a folder or a pattern",
    "tables": "the folder of the Parquet input tables",
    "output": "a folder for the results that does not exist yet",
    "store": "the folder that the job keeps its tables in, the same on every run",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    try:
        args.run(build_session(f"gridtally {args.command}"), args)
    except EmptyNeighbourError as error:
        raise SystemExit(f"strict mode: {error}") from None
    except RejectedRowsError as error:
        raise SystemExit(f"{args.location}: {error}") from None


def _run_coarse_hotspots(spark: SparkSession, args: Args) -> None:
    """Report hotspots in point CSV files, with neighbour density indices to four decimal places."""
    report = run_coarse_report(
        spark, args.location, args.output, _grid(args), args.top, args.max_rejected
    )
    _print_report(report, args)


def _run_fine_hotspots(spark: SparkSession, args: Args) -> None:
    """Report fine-grid hotspots in point CSV files, one text line per hotspot."""
    report = run_fine_report(
        spark,
        args.location,
        args.output,
        _grid(args),
        args.top,
        args.strict,
        args.max_rejected,
    )
    _print_report(report, args)


def _run_transaction_report(spark: SparkSession, args: Args) -> None:
    """Run the six-step report on transaction CSV files."""
    rule = RarelyHighRule(args.low, args.high, args.factor)
    report = run_transaction_report(spark, args.location, args.output, rule)
    print(f"{report.n_records} records")
    for name, result in vars(report).items():
        if isinstance(result, DataFrame):
            print(f"{args.output}/{name}")
            result.show(truncate=60)


def _lines(spark: SparkSession, args: Args) -> None:
    """Count the long, retained and distinct lines and the fields in each text file."""
    _write_or_show(run_line_report(spark, args.location), args.output)


def _ingest_points(spark: SparkSession, args: Args) -> None:
    """Load point CSV files into a table of integer coordinates."""
    print(f"{ingest_points(spark, args.location, args.store).count()} rows stored")


def _ingest_lines(spark: SparkSession, args: Args) -> None:
    """Load text files into a table of numbered lines, and show the first ten."""
    lines = ingest_lines(spark, args.location, args.store)
    lines.orderBy("file_id", "line_no").show(10, truncate=100)


def _ingest_transactions(spark: SparkSession, args: Args) -> None:
    """Load transaction CSV files into a table, flagging malformed records."""
    ingest_transactions(spark, args.location, args.store).groupBy(
        "malformed"
    ).count().show()


def _validate_points(spark: SparkSession, args: Args) -> None:
    """Count points by validation status on the standard grids, and quarantine invalid points."""
    summary = validate_points(read_table(spark, args.tables, "xy_points"), args.output)
    summary.orderBy("cell_size", "status").show()


def _store_points(spark: SparkSession, args: Args) -> None:
    """Write the points to a table partitioned by coarse cell."""
    PointStore(spark, args.store).replace(read_table(spark, args.tables, "xy_points"))


def _merge_transactions(spark: SparkSession, args: Args) -> None:
    """Merge the transaction feed into the stored table, running the initial load if needed."""
    store = TransactionStore(spark, args.store)
    if not store.exists():
        store.load(read_table(spark, args.tables, "txn_records"))
    store.merge(_read_feed(spark, args, "txn_feed"))
    if args.compact:
        store.compact()


def _refresh_density(spark: SparkSession, args: Args) -> None:
    """Merge the point feed into the fine-grid density store, creating the store if needed."""
    store = DensityStore(spark, args.store)
    if not store.exists():
        store.create(read_table(spark, args.tables, "xy_points"))
    store.merge(_read_feed(spark, args, "point_feed"))


def _watch_transactions(spark: SparkSession, args: Args) -> None:
    """Stream transaction CSV files from a directory and maintain running amount statistics."""
    job = AmountStatsStream(spark, args.store)
    await_queries(job.start(stream_transactions(spark, args.location), args.every))
    job.result().show()


def _run_stream(spark: SparkSession, args: Args) -> None:
    """Start or resume a streaming job on its input table."""
    job_class, table = _TABLE_STREAMS[args.job]
    job = job_class(spark, args.store)
    await_queries(job.start(stream_table(spark, args.tables, table), args.every))
    job.result().show()


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query on the input tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args.output)


def _grid(args: Args) -> Grid:
    return Grid(args.x_range, args.y_range, args.cell_size, args.numbering)


def _read_feed(spark: SparkSession, args: Args, table: str) -> DataFrame:
    feed = read_table(spark, args.tables, table)
    return (
        feed.where(is_on_or_after_utc_date("arrived_at", args.since))
        if args.since
        else feed
    )


def _print_report(report: HotspotReport, args: Args) -> None:
    print(
        f"{report.accepted_rows} points counted, {report.rejected_rows} rows rejected"
    )
    report.hotspots.show(args.top, truncate=False)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(TOP_CELLS, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridtally")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *path_args: str, **options: object
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        command.set_defaults(run=run)
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_HELP[path_arg.lstrip("-")])
        return command

    coarse = add_command("coarse-hotspots", _run_coarse_hotspots, "location", "output")
    fine = add_command("fine-hotspots", _run_fine_hotspots, "location", "output")
    fine.add_argument(
        "--strict", action="store_true", help="fail on an empty neighbour"
    )
    for command, grid in ((coarse, COARSE_GRID), (fine, FINE_GRID)):
        command.add_argument("--top", type=int, default=TOP_CELLS)
        command.add_argument(
            "--max-rejected", type=int, help="fail if more rows fit no cell"
        )
        for flag in ("--x-range", "--y-range", "--cell-size"):
            command.add_argument(flag, type=int)
        command.add_argument("--numbering", choices=(X_MAJOR, Y_MAJOR))
        command.set_defaults(**dataclasses.asdict(grid))

    command = add_command("transactions", _run_transaction_report, "location", "output")
    for setting, default in dataclasses.asdict(STANDARD_RULE).items():
        command.add_argument(f"--{setting}", type=float, default=default)

    add_command("lines", _lines, "location", "--output")
    add_command("ingest-points", _ingest_points, "location", "store")
    add_command("ingest-lines", _ingest_lines, "location", "store")
    add_command("ingest-transactions", _ingest_transactions, "location", "store")
    add_command("validate-points", _validate_points, "tables", "output")
    add_command("store-points", _store_points, "tables", "store")

    merge = add_command("merge-transactions", _merge_transactions, "tables", "store")
    merge.add_argument(
        "--compact", action="store_true", help="also rewrite the whole table"
    )
    refresh = add_command("refresh-density", _refresh_density, "tables", "store")
    for command in (merge, refresh):
        command.add_argument(
            "--since",
            type=date.fromisoformat,
            help="skip messages from before this UTC date",
        )

    watch = add_command("watch-transactions", _watch_transactions, "location", "store")
    stream = add_command("stream", _run_stream, "tables", "store")
    stream.add_argument("job", choices=_TABLE_STREAMS)
    for command in (watch, stream):
        command.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )

    queries = all_queries()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(run)}" for name, run in queries.items()
    )
    help_options = {
        "epilog": f"queries:\n{listing}",
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    command = add_command("query", _run_query, "tables", "--output", **help_options)
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    return parser
