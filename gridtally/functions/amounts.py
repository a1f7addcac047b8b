"""Validation and parsing of transaction amount strings.

An amount is valid if it is a plain decimal of magnitude below 2^31. Exponents, padding, currency
signs and thousands separators make it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TEXT = "transaction_amount"

_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(?:[.][0-9]*)?\z"
_MAGNITUDE_LIMIT = 2**31
_WHOLE_DIGITS = len(str(_MAGNITUDE_LIMIT))
_DECIMAL_SCALE = 18


def is_valid_amount(col_name: str = AMOUNT_TEXT) -> Column:
    """Return whether the string is a valid amount, or null for null input."""
    is_in_range = F.expr(
        f"octet_length({col_name}) < {_WHOLE_DIGITS}"
        f" OR abs(try_cast(substring_index({col_name}, '.', 1) AS DOUBLE)) < {_MAGNITUDE_LIMIT}"
    )
    return F.rlike(col_name, F.lit(_PLAIN_DECIMAL)) & is_in_range


def parse_amount(col_name: str = AMOUNT_TEXT) -> Column:
    """Parse a valid amount as a decimal with scale 18.

    Longer fractions are truncated, since rounding could push 199.99...9 over a threshold. They keep
    17 decimal places plus a sticky digit of 1 if any non-zero digit was dropped, so comparisons
    with lower-scale numbers and rounding to cents give the same results as at full precision.
    """
    truncated = F.regexp_replace(
        col_name, rf"([.][0-9]{{{_DECIMAL_SCALE - 1}}})0*+[1-9][0-9]*", "$11"
    )
    is_long = F.expr(f"octet_length({col_name}) > {_DECIMAL_SCALE}")
    digits = F.when(is_long, truncated).otherwise(F.col(col_name))
    return digits.try_cast(
        f"decimal({_WHOLE_DIGITS + _DECIMAL_SCALE}, {_DECIMAL_SCALE})"
    )


def try_parse_amount(col_name: str = AMOUNT_TEXT) -> Column:
    """Parse an amount with `parse_amount`, returning null if it is invalid."""
    return F.when(is_valid_amount(col_name), parse_amount(col_name))


def amount_to_double(col_name: str = AMOUNT_TEXT) -> Column:
    """Cast a valid amount to double, which is far cheaper to sort and convert than a decimal."""
    return F.expr(f"try_cast({col_name} AS DOUBLE)")


def truncated_digits_desc_key(col_name: str = AMOUNT_TEXT) -> Column:
    """Build an ascending sort key that breaks `parse_amount` ties in descending amount order.

    The key holds the digits that `parse_amount` truncates. Positive amounts use the nines'
    complement and a terminator that sorts after all digits, so larger fractions sort first.
    """
    digits = f"trim(TRAILING '0' FROM substr(split_part({col_name}, '.', 2), {_DECIMAL_SCALE}))"
    return F.expr(
        f"""CASE WHEN octet_length({col_name}) <= {_DECIMAL_SCALE} OR {digits} = '' THEN ''
                 WHEN startswith({col_name}, '-') THEN {digits}
                 ELSE translate({digits}, '0123456789', '9876543210') || '~' END"""
    )
