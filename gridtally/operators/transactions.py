"""Filters and aggregations for transactions, whose five columns are all strings.

Customers and basket sizes are grouped by exact string value. Amounts are summed as decimals so
that totals do not depend on row order, and are cast to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.amounts import parse_amount, is_valid_amount
from gridtally.sources.scratch import checkpoint_dataframe

# Inclusive lower bounds of the mid and high amount bands.
LOW_THRESHOLD = 200
HIGH_THRESHOLD = 600


def with_valid_amount(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a valid amount and add the parsed value as ``amount``."""
    return transactions.where(is_valid_amount()).withColumn("amount", parse_amount())


def with_amount_at_least(transactions: DataFrame, threshold: float) -> DataFrame:
    """Apply `with_valid_amount` and filter to amounts of at least ``threshold``."""
    return with_valid_amount(transactions).where(f"amount >= {threshold}")


def filter_by_min_amount(transactions: DataFrame, threshold: float) -> DataFrame:
    """Filter to valid amounts of at least ``threshold``, preserving the input schema."""
    return with_amount_at_least(transactions, threshold).drop("amount")


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as ``n``."""
    return df.agg(F.count("*").alias("n"))


def amount_stats(
    transactions: DataFrame, threshold: float = LOW_THRESHOLD
) -> DataFrame:
    """Compute count, sum, mean, min and max of amounts of at least ``threshold`` per basket size.

    ``min_amount`` and ``max_amount`` compare lexicographically, so 1000.07 sorts before 200.07.
    ``min_value`` and ``max_value`` compare numerically. Also supports streaming DataFrames.
    """
    total = F.sum("amount").cast("double")
    return (
        with_amount_at_least(transactions, threshold)
        .groupBy("num_of_items")
        .agg(
            F.count("*").alias("n_transactions"),
            total.alias("total_transaction_amount"),
            (total / F.count("*")).alias("amount_average"),
            F.min("transaction_amount").alias("min_amount"),
            F.max("transaction_amount").alias("max_amount"),
            F.min("amount").cast("double").alias("min_value"),
            F.max("amount").cast("double").alias("max_value"),
        )
    )


def compute_band_totals(
    transactions: DataFrame, low: float = LOW_THRESHOLD, high: float = HIGH_THRESHOLD
) -> DataFrame:
    """Aggregate transaction count, distinct customers and total amount by basket size and band.

    Includes subtotals. ``level`` distinguishes a subtotal from the group of null basket sizes.
    """
    band_expr = f"int(amount >= {low}) + int(amount >= {high})"
    # Within its basket size, a transaction contributes to its band's totals and its customer's
    # band bitmask. Customer rows dominate the shuffle, so they carry no counts or amounts.
    stack_expr = """stack(2,
        band, amount, NULL, NULL,
        NULL, NULL, cust_id, shiftleft(1, band)
    ) AS (band, amount, cust_id, bands)"""
    partial_aggs = checkpoint_dataframe(
        with_valid_amount(transactions)
        .withColumn("band", F.expr(band_expr))
        .selectExpr("num_of_items", stack_expr)
        .groupBy("band", "num_of_items", "cust_id")
        .agg(
            F.count("amount").alias("n"),
            F.sum("amount").alias("spent"),
            F.bit_or("bands").alias("bands"),
        )
    )
    totals = (
        partial_aggs.where("band IS NOT NULL")
        .cube("num_of_items", "band")
        .agg(F.expr("grouping(num_of_items) AS all_sizes"), *_sum_columns("n", "spent"))
    )
    return (
        totals.unionByName(
            _count_customers_per_band(partial_aggs), allowMissingColumns=True
        )
        .groupBy("all_sizes", "num_of_items", "band")
        .agg(*_sum_columns("n", "spent", "customers"))
        .selectExpr(
            "array('both', 'items', 'band', 'all')[2 * all_sizes + int(band IS NULL)] AS level",
            "num_of_items",
            "get(array('low', 'mid', 'high'), band) AS band",
            "n AS n_transactions",
            "zeroifnull(customers) AS n_customers",
            "double(spent) AS total_amount",
        )
    )


def count_by_basket_sizes(transactions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count transactions by basket size for each distinct integer ``value`` in ``sizes``.

    A basket size matches only if it exactly equals ``value`` cast to a string.
    """
    counts = transactions.groupBy("num_of_items").count()
    distinct_sizes = sizes.distinct().withColumn(
        "num_of_items", F.col("value").cast("string")
    )
    joined = distinct_sizes.join(counts, "num_of_items", "left")
    return joined.selectExpr("value", "coalesce(count, 0) AS n_transactions")


def _count_customers_per_band(partial_aggs: DataFrame) -> DataFrame:
    """Return partial counts of distinct ``customers`` at each level of `compute_band_totals`.

    A distinct count over the cube would shuffle every customer once per cube cell. Instead, each
    customer's bands are encoded in a three-bit mask, and only the counts per mask are exploded.
    """
    bands_expr = (
        "filter(array(0, 1, 2, NULL), band -> band IS NULL OR getbit(bands, band) = 1)"
    )
    per_size = partial_aggs.where("cust_id IS NOT NULL")
    overall = per_size.groupBy("cust_id").agg(F.bit_or("bands").alias("bands"))
    return (
        per_size.selectExpr("0 AS all_sizes", "num_of_items", "bands")
        .union(overall.selectExpr("1 AS all_sizes", "NULL AS num_of_items", "bands"))
        .groupBy("all_sizes", "num_of_items", "bands")
        .agg(F.count("*").alias("customers"))
        .selectExpr(
            "all_sizes", "num_of_items", "customers", f"explode({bands_expr}) AS band"
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
