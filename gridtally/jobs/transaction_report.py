"""Transaction report that identifies customers who rarely make high-value transactions.

The CSV files are parsed once. Each later step reads a materialised intermediate result, which is
columnar and smaller than the input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.customers import (
    STANDARD_RULE,
    RarelyHighRule,
    compare_counts,
    count_by_customer,
)
from gridtally.operators.transactions import amount_stats, filter_by_min_amount
from gridtally.sources.files import read_transactions
from gridtally.sources.filesystem import require_new_path

log = logging.getLogger(__name__)

# Column names for the per-customer counts in the report's third and fifth outputs.
LOW_COUNT_COLUMN = "transactions_count_t3"
HIGH_COUNT_COLUMN = "transactions_count_t5"


@dataclass(frozen=True)
class TransactionReport:
    """The input record count and six outputs, each stored in a directory named after its field."""

    n_records: int
    low_transactions: DataFrame
    amount_stats: DataFrame
    low_counts: DataFrame
    high_transactions: DataFrame
    high_counts: DataFrame
    rarely_high_customers: DataFrame


def run_transaction_report(
    spark: SparkSession,
    location: str,
    output: str,
    rule: RarelyHighRule = STANDARD_RULE,
) -> TransactionReport:
    """Run the report on the files at ``location`` and write it to the new directory ``output``."""

    def materialise(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    require_new_path(spark, output)
    metrics = Observation()
    records = read_transactions(spark, location).observe(
        metrics, F.count("*").alias("n_records")
    )
    low_txns = materialise("low_transactions", filter_by_min_amount(records, rule.low))
    n_records = metrics.get["n_records"]
    log.info("%s: %d transaction records", location, n_records)

    stats = materialise("amount_stats", amount_stats(low_txns, rule.low))
    low_counts = materialise(
        "low_counts", count_by_customer(low_txns, LOW_COUNT_COLUMN)
    )
    high_txns = materialise(
        "high_transactions", filter_by_min_amount(low_txns, rule.high)
    )
    high_counts = materialise(
        "high_counts", count_by_customer(high_txns, HIGH_COUNT_COLUMN)
    )
    comparison = compare_counts(low_counts, high_counts, rule)
    customers = materialise(
        "rarely_high_customers", comparison.where("rarely_high").select("cust_id")
    )
    return TransactionReport(
        n_records, low_txns, stats, low_counts, high_txns, high_counts, customers
    )
