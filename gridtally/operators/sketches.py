"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.amounts import amount_to_double
from gridtally.grid import Grid
from gridtally.operators.points import assign_cells
from gridtally.operators.transactions import (
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    with_valid_amount,
)

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
_THETA_LG_NOM_ENTRIES = 14
# Quantiles are exact up to this many values and have a rank error of about 0.0004 above that.
_QUANTILE_SKETCH_SIZE = 8_192
# Tracking this many items keeps the count error below _FREQUENCY_ERROR, a fraction of all rows.
_MAX_TRACKED_ITEMS = 10_000
_FREQUENCY_ERROR = 0.0005

_MERGE_GROUPS = 512


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate ``amount`` percentiles per basket size, with the group's row count as ``n``.

    The sketch is randomised, so results for large groups can differ slightly between runs.
    """
    sketches = _sketch_per_group(
        with_valid_amount(transactions),
        ["num_of_items"],
        F.kll_sketch_agg_double(amount_to_double(), _QUANTILE_SKETCH_SIZE),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    return (
        sketches.withColumn("amount", F.kll_sketch_get_quantile_double("sketch", ranks))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("num_of_items", "n", F.inline(F.arrays_zip("percent", "amount")))
        .select("num_of_items", "percent", "n", "amount")
    )


def estimate_distinct_customers(
    transactions: DataFrame, thresholds: Sequence[int] = (LOW_THRESHOLD, HIGH_THRESHOLD)
) -> DataFrame:
    """Count transactions and estimate distinct customers per minimum amount and basket size."""
    qualifying = (
        with_valid_amount(transactions)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .where("amount >= threshold")
    )
    # Hash the ID because the sketch ignores empty strings, which are valid customer IDs.
    id_hash = F.expr("nvl2(cust_id, xxhash64(cust_id), NULL)")
    counts = _estimate_distinct_per_group(
        qualifying, ["threshold", "num_of_items"], id_hash
    )
    return counts.withColumnsRenamed(
        {"n": "n_transactions", "different": "approx_customers"}
    )


def estimate_distinct_locations(points: DataFrame, grid: Grid) -> DataFrame:
    """Count points and estimate distinct locations per occupied cell."""
    counts = _estimate_distinct_per_group(
        assign_cells(points, grid), ["ix", "iy"], F.xxhash64("x", "y")
    )
    return counts.withColumnsRenamed(
        {"n": "point_count", "different": "approx_locations"}
    )


def find_heavy_hitter_customers(
    transactions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find customers that account for at least ``min_support`` of rows with a non-null customer.

    Returns ``cust_id`` and ``approx_count``. There are no false negatives, but customers up to
    0.1 percentage points below ``min_support`` may also be included.
    """
    cutoff = min_support - _FREQUENCY_ERROR
    if cutoff < _FREQUENCY_ERROR:
        raise ValueError(
            f"a share of {min_support} is within the sketch's error; count exactly instead"
        )
    sketch = _sketch_per_group(
        transactions.where("cust_id IS NOT NULL").withColumn("everyone", F.lit(True)),
        ["everyone"],
        F.expr(f"approx_top_k_accumulate(cust_id, {_MAX_TRACKED_ITEMS})"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"),
    )
    return (
        sketch.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / cutoff)}))"
        )
        .where(f"count >= {cutoff}D * n")
        .selectExpr("item AS cust_id", "count AS approx_count")
    )


def _estimate_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Estimate the distinct count of ``value`` per group with a theta sketch.

    The estimate depends only on the set of values, not on row order or duplicates.
    """
    sketches = _sketch_per_group(
        df,
        keys,
        F.theta_sketch_agg(value, _THETA_LG_NOM_ENTRIES),
        F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES),
    )
    return sketches.select(
        *keys, "n", F.theta_sketch_estimate("sketch").alias("different")
    )


def _sketch_per_group(
    df: DataFrame, keys: Sequence[str], partial_agg: Column, merge_agg: Column
) -> DataFrame:
    """Aggregate each group into a row count ``n`` and a ``sketch``.

    A large scan produces one sketch per task and group, too many for a single task to merge,
    so the merge runs in two stages.
    """
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*keys, "merge_group")
        .agg(F.count("*").alias("n"), partial_agg.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), merge_agg.alias("sketch"))
    )
