"""Compute exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.skew import HOT_KEY_ROWS, split_by_keys
from gridtally.sources.scratch import checkpoint_dataframe

BAND_WIDTH = 2**14
# This sampling fraction estimates a group size of `HOT_KEY_ROWS` with a standard error of 7%.
_SAMPLE_SHARE = 0.01


def compute_exact_medians(
    df: DataFrame,
    group_sizes: DataFrame,
    max_gathered: int = HOT_KEY_ROWS,
    band_width: int = BAND_WIDTH,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the exact ``median`` of the integer ``value`` column for each key.

    An optional column ``n`` gives each row's frequency weight in the median. Any additional
    per-key ``aggregates`` are computed in the same shuffle.

    ``group_sizes`` holds keys and their row count, ``size``. Spark's built-in median processes a
    group in a single task, so keys listed with more than ``max_gathered`` rows use a banded
    histogram instead. Both methods are exact, so `estimate_group_sizes` is accurate enough.
    """
    hot_keys = group_sizes.where(f"size > {max_gathered}").drop("size")
    (key,) = hot_keys.columns
    weighted = df if "n" in df.columns else df.withColumn("n", F.lit(1))
    hot_rows, regular_rows = split_by_keys(weighted, hot_keys)
    median = F.expr("percentile(value, 0.5, n) median")
    # Shuffling raw rows is cheaper than shuffling a partial aggregate for nearly every row.
    regular_medians = (
        regular_rows.repartition(key).groupBy(key).agg(median, *aggregates)
    )
    hot_medians = _compute_banded_medians(hot_rows, key, band_width)
    if aggregates:
        hot_medians = hot_medians.join(hot_rows.groupBy(key).agg(*aggregates), key)
    return regular_medians.union(hot_medians)


def estimate_group_sizes(df: DataFrame, key: str) -> DataFrame:
    """Estimate each group's ``size`` by sampling a stored table. Most small groups are omitted.

    Exact counts would shuffle every key once per task that contains it.
    """
    sampled = df.select(key).sample(_SAMPLE_SHARE, seed=0)
    return checkpoint_dataframe(
        sampled.groupBy(key).agg((F.count("*") / _SAMPLE_SHARE).alias("size"))
    )


def _compute_banded_medians(df: DataFrame, key: str, band_width: int) -> DataFrame:
    """Compute medians with no task holding more than one key's band totals or one band's values.

    Cumulative counts over a key's value bands locate the one or two bands containing its middle
    rows. Cumulative counts within those bands then locate the middle values.
    """
    histogram = checkpoint_dataframe(
        df.groupBy(key, "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("band", F.expr(f"value div {band_width}"))
    )
    key_window = Window.partitionBy(key)
    contains_median = "reached >= (total + 1) div 2 AND reached - n <= total div 2"
    median_bands = (
        histogram.groupBy(key, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "reached": F.sum("n").over(key_window.orderBy("band")),
                "total": F.sum("n").over(key_window),
            }
        )
        .where(contains_median)
        .selectExpr(key, "band", "total", "reached - n AS below_band")
    )
    band_running_total = F.sum("n").over(
        Window.partitionBy(key, "band").orderBy("value")
    )
    return (
        histogram.join(median_bands, [key, "band"])
        .withColumn("reached", F.col("below_band") + band_running_total)
        .where(contains_median)
        .groupBy(key)
        .agg(F.avg("value").alias("median"))
    )
