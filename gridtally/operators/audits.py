"""Data quality checks for rows that the reports would drop, misgroup or double-count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.amounts import try_parse_amount
from gridtally.functions.coordinates import is_finite, truncates_between
from gridtally.functions.fields import encode_composite_key
from gridtally.grid import Grid
from gridtally.operators.skew import join_summary
from gridtally.sources.schemas import TRANSACTION_COLUMNS

REJECTED_STATUSES = ("missing", "not_finite", "outside")
POINT_STATUSES = (*REJECTED_STATUSES, "folded", "inside")

_POSITIVE_INTEGER = r"\A[1-9][0-9]*\z"


def count_transaction_faults(transactions: DataFrame) -> DataFrame:
    """Return one row with the total transaction count and the count for each fault type.

    ``surplus_rows`` counts duplicates beyond the first occurrence. A row may have several faults.
    """
    faults = {
        "missing_trans_id": F.expr("coalesce(trans_id, '') = ''"),
        "missing_cust_id": F.expr("coalesce(cust_id, '') = ''"),
        "invalid_amount": F.expr("amount IS NULL"),
        "negative_amount": F.expr("amount < 0"),
        "invalid_items": ~F.expr("coalesce(num_of_items, '')").rlike(_POSITIVE_INTEGER),
    }
    # Finding duplicates shuffles nearly every row, so encode each as one string to reduce its size.
    # Faults are carried alongside as a list of names, which is empty for most rows.
    fault_names = F.concat_ws(
        ",", *(F.when(fault, name) for name, fault in faults.items())
    )
    distinct_rows = _count_row_copies(
        transactions.withColumn("amount", try_parse_amount()),
        [
            fault_names.alias("found"),
            encode_composite_key(TRANSACTION_COLUMNS).alias("record"),
        ],
    )
    copies = F.col("copies")
    rows_affected = {
        "n_rows": copies,
        **{
            name: F.when(F.find_in_set(F.lit(name), "found") > 0, copies)
            for name in faults
        },
        "surplus_rows": copies - 1,
    }
    totals = (
        F.zeroifnull(F.sum(count)).alias(name) for name, count in rows_affected.items()
    )
    return distinct_rows.agg(*totals)


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with ``n_rows``, ``n_versions`` and ``n_customers``.

    A single version means the rows are exact duplicates. Ids are counted first, so that full rows
    are compared only for the few ids that repeat.
    """
    with_id = transactions.where("trans_id != ''")
    duplicate_ids = with_id.groupBy("trans_id").count().where("count > 1")
    return (
        _count_row_copies(
            join_summary(with_id, duplicate_ids, "trans_id", "count", "left_semi")
        )
        .groupBy("trans_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_distinct("cust_id").alias("n_customers"),
        )
    )


def point_status(grid: Grid) -> Column:
    """Return the first of `POINT_STATUSES` that applies to a point on this grid."""
    x_inside = truncates_between("x", 0, grid.x_range - 1)
    y_inside = truncates_between("y", 0, grid.y_range - 1)
    return (
        F.when(F.expr("x IS NULL OR y IS NULL"), "missing")
        .when(x_inside & y_inside, "inside")
        .when(grid.accepts(), "folded")
        .when(is_finite("x") & is_finite("y"), "outside")
        .otherwise("not_finite")
    )


def with_point_status(points: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Return one row per point and grid, with the grid's ``cell_size`` and the point's ``status``."""
    statuses = [
        F.struct(
            F.lit(grid.cell_size).alias("cell_size"), point_status(grid).alias("status")
        )
        for grid in grids
    ]
    return points.select("*", F.inline(F.array(*statuses)))


def _count_row_copies(
    transactions: DataFrame, columns: Sequence[Column | str] = TRANSACTION_COLUMNS
) -> DataFrame:
    return transactions.groupBy(*columns).agg(F.count("*").alias("copies"))
