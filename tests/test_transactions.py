"""Test amount parsing, thresholds and per-customer aggregates against hand-computed results."""

from decimal import Decimal
from itertools import product

import pytest

from gridtally.functions.fields import encode_composite_key
from gridtally.operators import audits, customers, transactions
from gridtally.sources.generated import from_integers, from_rows
from gridtally.sources.schemas import TRANSACTIONS
from tests.building import make_transactions_df
from tests.comparing import collect_sorted_rows

AMOUNTS_BY_CUSTOMER = {
    "a": ["200"] * 5 + ["600"],
    "b": ["250.50"] * 4 + ["1000"],
    "c": ["599.99"],
    "d": ["199.99", "abc", None],
}
NINES, ZEROS = "9" * 60, "0" * 60
# Synthetic values that could be mistaken for a field delimiter, length prefix or null marker.
COLLISION_PRONE_VALUES = [
    None,
    "",
    "é",
    "\x1f",
    "é\x1f",
    "\x1fé",
    "0",
    "-1",
    "-1\x1f",
    "\x1f\x1f",
]


def test_min_amount_filter_accepts_only_plain_decimals(spark):
    accepted = [
        "200",
        "+200.",
        "01000.5",
        f"{ZEROS}200",
        f"200.{ZEROS}1",
        f"2147483647.{NINES}",
    ]
    # Deliberately malformed, out of range or just below the threshold.
    rejected = [
        f"199.{NINES}",
        "1E3",
        " 300",
        "300\n",
        "３００",
        "1,250",
        "NaN",
        "2147483648",
        NINES,
    ]
    filtered_df = transactions.filter_by_min_amount(
        make_transactions_df(spark, {"a": accepted + rejected}), 200
    )
    assert sorted(row.transaction_amount for row in filtered_df.collect()) == sorted(
        accepted
    )


def test_audit_flags_tiny_negative_amount(spark):
    faults_df = audits.count_transaction_faults(
        make_transactions_df(spark, {"a": [f"-0.{ZEROS}1", f"-0.{ZEROS}"]})
    )
    assert faults_df.first().negative_amount == 1


def test_audit_counts_only_exact_duplicate_rows(spark):
    distinct_rows = [
        (a, b, None, c, d) for a, b, c, d in product(COLLISION_PRONE_VALUES, repeat=4)
    ]
    duplicate_rows = [(None,) * 5] * 2 + [("1", "a", "-5", "1", "x")] * 3
    txn_df = from_rows(spark, distinct_rows + duplicate_rows, TRANSACTIONS)
    assert collect_sorted_rows(audits.count_transaction_faults(txn_df)) == [
        (10_005, 2002, 2002, 10_002, 3, 10_002, 4)
    ]
    assert collect_sorted_rows(audits.count_transaction_faults(txn_df.limit(0))) == [
        (0,) * 7
    ]


def test_distinct_rows_have_distinct_composite_keys(spark):
    df = from_rows(
        spark, product(COLLISION_PRONE_VALUES, repeat=3), "a string, b string, c string"
    )
    assert (
        df.select(encode_composite_key(df.columns)).distinct().count()
        == len(COLLISION_PRONE_VALUES) ** 3
    )


def test_amount_stats_include_lexicographic_and_numeric_min_max(spark):
    assert collect_sorted_rows(
        transactions.amount_stats(make_transactions_df(spark, AMOUNTS_BY_CUSTOMER))
    ) == [("1", 12, 4201.99, 4201.99 / 12, "1000", "600", 200.0, 1000.0)]


def test_rarely_high_requires_non_null_customer_high_purchase_and_strict_ratio(spark):
    txn_df = make_transactions_df(
        spark, AMOUNTS_BY_CUSTOMER | {None: AMOUNTS_BY_CUSTOMER["a"]}
    )
    expected = [("a", 6, 1, True), ("b", 5, 1, False)]
    low_counts_df = customers.count_by_customer(
        transactions.filter_by_min_amount(txn_df, 200), "low"
    )
    high_counts_df = customers.count_by_customer(
        transactions.filter_by_min_amount(txn_df, 600), "high"
    )

    assert collect_sorted_rows(low_counts_df) == [
        (None, 6),
        ("a", 6),
        ("b", 5),
        ("c", 1),
    ]
    assert (
        collect_sorted_rows(customers.compare_counts(low_counts_df, high_counts_df))
        == expected
    )
    assert collect_sorted_rows(customers.count_by_threshold(txn_df)) == expected


def test_rarely_high_rule_is_configurable(spark):
    rule = customers.RarelyHighRule(low=250.5, high=999.99, factor=4)
    assert collect_sorted_rows(
        customers.rarely_high_customers(
            make_transactions_df(spark, AMOUNTS_BY_CUSTOMER), rule
        )
    ) == [("b", 5, 1)]
    with pytest.raises(ValueError):
        customers.RarelyHighRule(low=700, high=600)


def test_top_purchases_sort_arbitrary_precision_amounts(spark):
    suffixes = ["", "1", "10001", "2", "20"]
    amounts = [f"{sign}5.{ZEROS}{suffix}" for sign in "+-" for suffix in suffixes]
    ranked_df = customers.get_top_purchases(
        make_transactions_df(spark, {"a": amounts}), n=len(amounts)
    )
    assert [row[3] for row in collect_sorted_rows(ranked_df)] == sorted(
        amounts, key=Decimal, reverse=True
    )


def test_profile_rounds_half_away_from_zero_and_ranks_ties_equally(spark):
    amounts = {
        "a": ["0.005", "1.005"],
        "b": ["1.02"],
        "c": ["-0.005", f"0.004{NINES}", "199.999"],
    }
    amounts["d"] = ["-3"]
    assert collect_sorted_rows(
        customers.build_customer_profiles(make_transactions_df(spark, amounts))
    ) == [
        ("a", 2, 0, 0, Decimal("1.02"), 0.51, 2),
        ("b", 1, 0, 0, Decimal("1.02"), 1.02, 2),
        ("c", 3, 0, 0, Decimal("199.99"), 0.0, 1),
        ("d", 1, 0, 0, Decimal("-3.00"), -3.0, 4),
    ]


def test_profile_counts_duplicates_and_skips_null_customers_and_invalid_amounts(spark):
    # Synthetic data with deliberately malformed amounts.
    txn_df = make_transactions_df(
        spark,
        {None: ["700"], "": ["199.999", "599.999", "600", None], "a": ["n/a", ""]},
    )
    assert collect_sorted_rows(
        customers.build_customer_profiles(txn_df.union(txn_df))
    ) == [("", 6, 4, 2, Decimal("2800.00"), 600.0, 1)]
    assert collect_sorted_rows(customers.build_customer_profiles(txn_df.limit(0))) == []


@pytest.mark.parametrize(
    ("low", "high", "counts"),
    [(-1, 0, (4, 3)), (1e-07, 250.504, (2, 1)), (250.503, 250.503, (2, 2))],
)
def test_profile_compares_unrounded_amounts_to_thresholds(spark, low, high, counts):
    txn_df = make_transactions_df(
        spark, {"a": ["-1.001", "-1", "0", "250.503", "250.504"]}
    )
    profile = customers.build_customer_profiles(
        txn_df, customers.RarelyHighRule(low, high)
    ).first()
    assert (profile.low_count, profile.high_count) == counts


def test_band_totals_count_duplicates_and_distinguish_null_sizes_from_subtotals(spark):
    # Synthetic data with a deliberately malformed amount.
    rows = [
        *[("1", "a", "100", "1", "x")] * 2,
        ("1", "a", "700", "1", "x"),
        ("2", "a", "700", None, None),
        ("3", "", "-5", None, ""),
        ("4", None, "300", "01", "x"),
        ("5", "b", "n/a", "2", "x"),
        (None,) * 5,
    ]
    txn_df = from_rows(spark, rows, TRANSACTIONS)
    assert collect_sorted_rows(transactions.compute_band_totals(txn_df)) == [
        ("all", None, None, 6, 2, 1895.0),
        ("band", None, "high", 2, 1, 1400.0),
        ("band", None, "low", 3, 2, 195.0),
        ("band", None, "mid", 1, 0, 300.0),
        ("both", None, "high", 1, 1, 700.0),
        ("both", None, "low", 1, 1, -5.0),
        ("both", "01", "mid", 1, 0, 300.0),
        ("both", "1", "high", 1, 1, 700.0),
        ("both", "1", "low", 2, 1, 200.0),
        ("items", None, None, 2, 2, 695.0),
        ("items", "01", None, 1, 0, 300.0),
        ("items", "1", None, 3, 1, 900.0),
    ]
    assert (
        collect_sorted_rows(
            transactions.compute_band_totals(txn_df.where("cust_id = 'b'"))
        )
        == []
    )


def test_requested_basket_sizes_are_deduplicated(spark):
    sizes_df = from_integers(spark, [1, 1, 9])
    counts_df = transactions.count_by_basket_sizes(
        make_transactions_df(spark, AMOUNTS_BY_CUSTOMER), sizes_df
    )
    assert collect_sorted_rows(counts_df) == [(1, 15), (9, 0)]
