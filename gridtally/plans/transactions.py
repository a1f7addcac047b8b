"""Queries over the transactions in ``txn_records``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.transaction_report import HIGH_COUNT_COLUMN, LOW_COUNT_COLUMN
from gridtally.operators import audits, customers, transactions
from gridtally.operators.transactions import HIGH_THRESHOLD, LOW_THRESHOLD
from gridtally.plans import duckdb_views as views
from gridtally.sources.generated import from_integers
from gridtally.sources.tables import read_table

_PRICED_CTE = views.parsed_amounts()
_COMPARED_CTE = f"""{_PRICED_CTE},
lows AS (SELECT cust_id, count(*) AS low_count FROM priced WHERE amount >= 200 GROUP BY cust_id),
highs AS (SELECT cust_id, count(*) AS high_count FROM priced WHERE amount >= 600 GROUP BY cust_id),
compared AS (SELECT * FROM lows JOIN highs USING (cust_id))"""


def _read_txn_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_records")


def txn_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all transactions, including invalid ones."""
    return transactions.count_rows(_read_txn_records(spark, tables_dir))


TXN_COUNT_SQL = "SELECT count(*) AS n FROM txn_records"


def txn_at_least_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transactions with an amount of at least 200."""
    return transactions.filter_by_min_amount(
        _read_txn_records(spark, tables_dir), LOW_THRESHOLD
    )


TXN_AT_LEAST_200_SQL = (
    f"WITH {_PRICED_CTE} SELECT * EXCLUDE (amount) FROM priced WHERE amount >= 200"
)


def txn_at_least_600(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transactions with an amount of at least 600."""
    return transactions.filter_by_min_amount(
        _read_txn_records(spark, tables_dir), HIGH_THRESHOLD
    )


TXN_AT_LEAST_600_SQL = (
    f"WITH {_PRICED_CTE} SELECT * EXCLUDE (amount) FROM priced WHERE amount >= 600"
)


def txn_amount_stats_by_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sum, mean, min and max per basket size for amounts of at least 200."""
    return transactions.amount_stats(_read_txn_records(spark, tables_dir)).drop(
        "n_transactions"
    )


TXN_AMOUNT_STATS_BY_ITEMS_SQL = f"""
WITH {_PRICED_CTE}
SELECT num_of_items, sum(amount)::DOUBLE AS total_transaction_amount, avg(amount) AS amount_average,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount,
       min(amount)::DOUBLE AS min_value, max(amount)::DOUBLE AS max_value
FROM priced WHERE amount >= 200 GROUP BY num_of_items"""


def txn_customer_counts_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each customer's transactions with an amount of at least 200."""
    return customers.count_by_customer(
        txn_at_least_200(spark, tables_dir), LOW_COUNT_COLUMN
    )


TXN_CUSTOMER_COUNTS_200_SQL = f"""
WITH {_COMPARED_CTE} SELECT cust_id, low_count AS {LOW_COUNT_COLUMN} FROM lows"""


def txn_customer_counts_600(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each customer's transactions with an amount of at least 600."""
    return customers.count_by_customer(
        txn_at_least_600(spark, tables_dir), HIGH_COUNT_COLUMN
    )


TXN_CUSTOMER_COUNTS_600_SQL = f"""
WITH {_COMPARED_CTE} SELECT cust_id, high_count AS {HIGH_COUNT_COLUMN} FROM highs"""


def txn_compare_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both threshold counts and ``rarely_high`` for customers with any amount >= 600."""
    counts = customers.count_by_threshold(_read_txn_records(spark, tables_dir))
    return counts.withColumnsRenamed(
        {"low_count": LOW_COUNT_COLUMN, "high_count": HIGH_COUNT_COLUMN}
    )


TXN_COMPARE_CUSTOMER_COUNTS_SQL = f"""
WITH {_COMPARED_CTE}
SELECT cust_id, low_count AS {LOW_COUNT_COLUMN}, high_count AS {HIGH_COUNT_COLUMN},
       5 * high_count < low_count AS rarely_high
FROM compared"""


def txn_rarely_high_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return customers who have amounts >= 600 but over five times as many amounts >= 200."""
    return customers.rarely_high_customers(_read_txn_records(spark, tables_dir))


TXN_RARELY_HIGH_CUSTOMERS_SQL = f"""
WITH {_COMPARED_CTE} SELECT * FROM compared WHERE 5 * high_count < low_count"""


def txn_rare_high_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return purchases of at least 600 by customers who rarely make them, for review."""
    return customers.find_rare_high_purchases(_read_txn_records(spark, tables_dir))


TXN_RARE_HIGH_PURCHASES_SQL = f"""
WITH {_COMPARED_CTE}
SELECT * EXCLUDE (amount) FROM priced JOIN compared USING (cust_id)
WHERE amount >= 600 AND 5 * high_count < low_count"""


def txn_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rarely-high customers for each combination of thresholds and factor."""
    return customers.sweep_thresholds(_read_txn_records(spark, tables_dir))


TXN_THRESHOLD_SWEEP_SQL = f"""
WITH {_PRICED_CTE},
rules AS (
    SELECT * FROM unnest([100, 200, 300]) a(low), unnest([600, 800, 1000]) b(high),
                  unnest([2, 5, 10]) c(factor)),
counted AS (
    SELECT low, high, factor, cust_id, count_if(amount >= low) AS l, count_if(amount >= high) AS h
    FROM rules, priced WHERE cust_id IS NOT NULL GROUP BY ALL HAVING h > 0)
SELECT low, high, factor, count(cust_id) AS compared_customers,
       count(cust_id) FILTER (factor * h < l) AS selected_customers
FROM rules LEFT JOIN counted USING (low, high, factor) GROUP BY ALL"""


def txn_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each customer's transaction counts, total and median spend, and rank by total."""
    profiles = customers.build_customer_profiles(_read_txn_records(spark, tables_dir))
    return profiles.withColumnsRenamed({"low_count": "n_200", "high_count": "n_600"})


TXN_CUSTOMER_PROFILE_SQL = f"""
WITH {_PRICED_CTE}
SELECT cust_id, count(*) AS n_transactions,
       count(*) FILTER (amount >= 200) AS n_200, count(*) FILTER (amount >= 600) AS n_600,
       sum(round(amount, 2))::DECIMAL(24, 2) AS total_amount,
       median(round(amount, 2)::DOUBLE) AS median_amount,
       rank() OVER (ORDER BY total_amount DESC) AS spend_rank
FROM priced WHERE cust_id IS NOT NULL GROUP BY cust_id"""


def txn_top_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each customer's three largest transactions."""
    return customers.get_top_purchases(_read_txn_records(spark, tables_dir))


TXN_TOP_PER_CUSTOMER_SQL = f"""
WITH {_PRICED_CTE}
SELECT cust_id,
       row_number() OVER (
           PARTITION BY cust_id ORDER BY amount DESC, trans_id NULLS LAST, transaction_amount
       )::INT AS rank,
       trans_id, transaction_amount
FROM priced WHERE cust_id IS NOT NULL QUALIFY rank <= 3"""


def txn_amount_band_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate by basket size and amount band (split at 200 and 600), with all subtotals."""
    return transactions.compute_band_totals(_read_txn_records(spark, tables_dir))


TXN_AMOUNT_BAND_TOTALS_SQL = f"""
WITH {_PRICED_CTE},
banded AS (
    SELECT *, CASE WHEN amount >= 600 THEN 'high' WHEN amount >= 200 THEN 'mid' ELSE 'low' END AS b
    FROM priced, unnest(['both', 'items', 'band', 'all']) l(level))
SELECT level, CASE WHEN level IN ('both', 'items') THEN num_of_items END AS num_of_items,
       CASE WHEN level IN ('both', 'band') THEN b END AS band, count(*) AS n_transactions,
       count(DISTINCT cust_id) AS n_customers, sum(amount)::DOUBLE AS total_amount
FROM banded GROUP BY 1, 2, 3"""


def txn_listed_item_counts(
    spark: SparkSession, tables_dir: str, basket_sizes: Iterable[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Count the transactions for each of the given basket sizes."""
    return transactions.count_by_basket_sizes(
        _read_txn_records(spark, tables_dir), from_integers(spark, basket_sizes)
    )


TXN_LISTED_ITEM_COUNTS_SQL = """
SELECT value, count(num_of_items) AS n_transactions
FROM unnest([1, 2, 3, 4, 5]) v(value) LEFT JOIN txn_records ON num_of_items = value::VARCHAR
GROUP BY value"""


def txn_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the transactions that the reports would drop, group incorrectly or double-count."""
    return audits.count_transaction_faults(_read_txn_records(spark, tables_dir))


TXN_VALIDATION_SUMMARY_SQL = f"""
WITH {_PRICED_CTE}
SELECT count(*) AS n_rows,
       count(*) - count(nullif(trans_id, '')) AS missing_trans_id,
       count(*) - count(nullif(cust_id, '')) AS missing_cust_id,
       count(*) - count(amount) AS invalid_amount,
       count(*) FILTER (amount < 0) AS negative_amount,
       count(*) - count(*) FILTER (regexp_full_match(num_of_items, '[1-9][0-9]*')) AS invalid_items,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_records)) AS surplus_rows
FROM parsed"""


def txn_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_ids(_read_txn_records(spark, tables_dir))


TXN_REPEATED_IDS_SQL = """
SELECT trans_id, count(*) AS n_rows,
       count(DISTINCT [cust_id, transaction_amount, num_of_items, descr]) AS n_versions,
       count(DISTINCT cust_id) AS n_customers
FROM txn_records WHERE trans_id != '' GROUP BY trans_id HAVING count(*) > 1"""
