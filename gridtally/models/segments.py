"""Customer segmentation by purchase frequency, mean amount and share of high-value purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.models.kmeans import (
    compute_group_means,
    refine_centres,
    with_nearest_centre,
)
from gridtally.operators.ranking import with_global_row_number
from gridtally.operators.transactions import HIGH_THRESHOLD, with_valid_amount

_FEATURES = {
    "frequency": "ln(n_transactions)",
    "size": "ln(mean_amount)",
    "highs": "high_share",
}
# Converged when centres shift by under 0.1 standard deviations and few customers are reassigned.
_MAX_SHIFT = 0.1
_MAX_MOVING_SHARE = 0.02


def segment_customers(
    transactions: DataFrame, k: int = 5, high_threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Return each customer's ``n_transactions``, ``mean_amount``, ``high_share`` and ``segment``.

    Refunds are excluded. Segments are k-means clusters of the standardised features, initialised
    from ``k`` equal-sized groups by mean amount and numbered by ascending purchase frequency.
    """
    customers = (
        with_valid_amount(transactions.where("cust_id IS NOT NULL"))
        .where("amount > 0")
        .groupBy("cust_id")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("double(avg(amount)) AS mean_amount"),
            F.expr(f"count_if(amount >= {high_threshold}) / count(*) AS high_share"),
        )
    )
    ranked = with_global_row_number(customers, ["mean_amount", "cust_id"], "position")
    n, standardised = _standardise_features(ranked)
    if n == 0:
        return ranked.select(*customers.columns, F.lit(0).alias("segment"))

    features = list(standardised)
    featurised = ranked.withColumns(standardised | {"weight": F.lit(1)})
    training = featurised.select(*features, "weight", "position").persist()
    try:
        initial_centres = compute_group_means(
            training, features, [_ntile_from_position(n, k)]
        )
        clusters = refine_centres(
            training, features, initial_centres, k, _MAX_SHIFT, _MAX_MOVING_SHARE
        )
    finally:
        training.unpersist()
    segmented = with_nearest_centre(
        featurised, features, [c.centre for c in clusters], "segment"
    )
    return segmented.select(*customers.columns, "segment")


def _standardise_features(customers: DataFrame) -> tuple[int, dict[str, Column]]:
    """Return the customer count and a z-score expression per feature, 0 for constant features."""
    moments = (
        F.expr(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
        )
        for expr in _FEATURES.values()
    )
    n, *feature_stats = customers.agg(F.count("*"), *moments).first()
    return n, {
        name: F.expr(f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D")
        for (name, expr), (mean, stddev) in zip(_FEATURES.items(), feature_stats)
    }


def _ntile_from_position(n: int, k: int) -> Column:
    """Map ``position`` (1 to ``n``) to one of ``k`` near-equal buckets, larger buckets first."""
    size, remainder = divmod(n, k)
    upper_bounds = (
        bucket * size + min(bucket, remainder) for bucket in range(1, k + 1)
    )
    return F.expr(" + ".join(f"int(position > {bound})" for bound in upper_bounds))
