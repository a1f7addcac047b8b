"""Per-customer purchase metrics, and detection of customers who rarely make high-value purchases.

A walk-in account can be a hot key with a large share of all transactions, so no operator here
shuffles all of a customer's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.amounts import truncated_digits_desc_key, amount_to_double
from gridtally.operators.medians import estimate_group_sizes, compute_exact_medians
from gridtally.operators.ranking import top_n_per_group, with_descending_rank
from gridtally.operators.skew import HOT_KEY_ROWS, join_summary
from gridtally.operators.transactions import (
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    filter_by_min_amount,
    with_valid_amount,
    with_amount_at_least,
)
from gridtally.sources.scratch import checkpoint_dataframe


@dataclass(frozen=True)
class RarelyHighRule:
    """Selects customers who reach ``high`` at least once, but ``low`` over ``factor`` times as often."""

    low: float = LOW_THRESHOLD
    high: float = HIGH_THRESHOLD
    factor: float = 5

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"the low threshold must not exceed the high one: {self}")

    def selects(
        self, low_count_col: str = "low_count", high_count_col: str = "high_count"
    ) -> Column:
        """Return the rule as a predicate on the given count columns."""
        return F.expr(
            f"{high_count_col} > 0 AND {self.factor} * {high_count_col} < {low_count_col}"
        )


STANDARD_RULE = RarelyHighRule()


def count_by_customer(transactions: DataFrame, count_col: str) -> DataFrame:
    """Count transactions per ``cust_id`` into ``count_col``. Null ids form a single group."""
    return transactions.groupBy("cust_id").agg(F.count("*").alias(count_col))


def compare_counts(
    low_counts: DataFrame, high_counts: DataFrame, rule: RarelyHighRule = STANDARD_RULE
) -> DataFrame:
    """Join two results of `count_by_customer` and add the ``rarely_high`` flag.

    Prefer `count_by_threshold` unless both results already exist.
    """
    joined = low_counts.join(high_counts, "cust_id")
    _, low_count_col, high_count_col = joined.columns
    return joined.withColumn("rarely_high", rule.selects(low_count_col, high_count_col))


def count_by_threshold(
    transactions: DataFrame, rule: RarelyHighRule = STANDARD_RULE
) -> DataFrame:
    """Return ``low_count``, ``high_count`` and ``rarely_high`` per customer.

    Only customers with a high-value purchase are included. Both counts come from one scan and one
    shuffle.
    """
    return (
        with_amount_at_least(_drop_null_customers(transactions), rule.low)
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("low_count"),
            _count_at_least(rule.high).alias("high_count"),
        )
        .where("high_count > 0")
        .withColumn("rarely_high", rule.selects())
    )


def rarely_high_customers(
    transactions: DataFrame, rule: RarelyHighRule = STANDARD_RULE
) -> DataFrame:
    """Return the customers that match the rule, with ``low_count`` and ``high_count``."""
    return (
        count_by_threshold(transactions, rule).where("rarely_high").drop("rarely_high")
    )


def find_rare_high_purchases(
    transactions: DataFrame, rule: RarelyHighRule = STANDARD_RULE
) -> DataFrame:
    """Return the high-value purchases of customers that match the rule, with both counts."""
    # Keep hot keys in the summary even if they do not match, so that the join handles their skew.
    counts = count_by_threshold(transactions, rule)
    summary = counts.where(f"rarely_high OR high_count >= {HOT_KEY_ROWS}")
    purchases = join_summary(
        filter_by_min_amount(transactions, rule.high), summary, "cust_id", "high_count"
    )
    return purchases.where("rarely_high").select(
        *transactions.columns, "low_count", "high_count"
    )


def sweep_thresholds(
    transactions: DataFrame,
    low_thresholds: Sequence[int] = (100, 200, 300),
    high_thresholds: Sequence[int] = (600, 800, 1000),
    factors: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Count the customers compared and selected for each combination of thresholds and factor.

    Per-customer counts are computed once per threshold and reused by all rules. Combinations whose
    low threshold exceeds the high one are skipped.
    """
    count_cols = {
        threshold: f"count_{i}"
        for i, threshold in enumerate(sorted({*low_thresholds, *high_thresholds}))
    }
    counts = (
        with_amount_at_least(_drop_null_customers(transactions), min(count_cols))
        .groupBy("cust_id")
        .agg(
            *(
                _count_at_least(threshold).alias(name)
                for threshold, name in count_cols.items()
            )
        )
    )

    def summarise_rule(rule: RarelyHighRule) -> Column:
        low_count_col = count_cols[rule.low]
        high_count_col = count_cols[rule.high]
        return F.struct(
            *(
                F.expr(f"{value} AS {setting}")
                for setting, value in asdict(rule).items()
            ),
            F.expr(f"count_if({high_count_col} > 0) AS compared_customers"),
            F.count_if(rule.selects(low_count_col, high_count_col)).alias(
                "selected_customers"
            ),
        )

    summaries = [
        summarise_rule(RarelyHighRule(low, high, factor))
        for low, high, factor in product(low_thresholds, high_thresholds, factors)
        if low <= high
    ]
    return counts.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )


def get_top_purchases(transactions: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's ``n`` largest transactions, breaking ties by id, then amount string."""
    valid_transactions = with_valid_amount(_drop_null_customers(transactions))
    # The cheap double key decides nearly every comparison; the next two keys make the order exact.
    sort_keys = [
        amount_to_double().desc(),
        F.desc("amount"),
        truncated_digits_desc_key(),
        F.asc_nulls_last("trans_id"),
        "transaction_amount",
    ]
    top_purchases = top_n_per_group(valid_transactions, ["cust_id"], n, sort_keys)
    return top_purchases.select("cust_id", "rank", "trans_id", "transaction_amount")


def build_customer_profiles(
    transactions: DataFrame, rule: RarelyHighRule = STANDARD_RULE
) -> DataFrame:
    """Return each customer's counts, total and median amount, and global rank by total.

    The counts use the exact amounts; total and median use amounts rounded to cents.
    """
    valid_transactions = with_valid_amount(_drop_null_customers(transactions))
    cents = F.expr("bigint(round(amount, 2) * 100) AS value")
    # The counts need only the highest threshold reached, a much narrower type than the decimal.
    amount_tier = F.expr(
        f"CASE WHEN amount >= {rule.high} THEN {rule.high}"
        f" WHEN amount >= {rule.low} THEN {rule.low} END AS amount"
    )
    purchases = checkpoint_dataframe(
        valid_transactions.select("cust_id", cents, amount_tier)
    )
    total = F.expr("sum(CAST(value AS DECIMAL(14, 0))) * 0.01").cast("decimal(24, 2)")
    metrics = {
        "n_transactions": F.count("*"),
        "low_count": _count_at_least(rule.low),
        "high_count": _count_at_least(rule.high),
        "total_amount": total,
    }
    profiles = compute_exact_medians(
        purchases,
        estimate_group_sizes(purchases, "cust_id"),
        aggregates=[column.alias(name) for name, column in metrics.items()],
    )
    ranked = with_descending_rank(
        checkpoint_dataframe(profiles), "total_amount", "cust_id", "spend_rank"
    )
    return ranked.selectExpr(
        "cust_id", *metrics, "median / 100 AS median_amount", "spend_rank"
    )


def _drop_null_customers(transactions: DataFrame) -> DataFrame:
    return transactions.where("cust_id IS NOT NULL")


def _count_at_least(threshold: float) -> Column:
    return F.expr(f"count_if(amount >= {threshold})")
