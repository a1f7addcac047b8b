"""Least-squares linear regression from aggregates computed in one pass over the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridtally.functions.amounts import amount_to_double
from gridtally.grid import Grid
from gridtally.operators.density import add_neighbour_totals
from gridtally.operators.hotspots import TOP_CELLS
from gridtally.operators.transactions import with_valid_amount
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe

_BASKET_SIZE_PATTERN = r"\A[1-9][0-9]{0,8}\z"
_REGRESSION_SCHEMA = (
    "n bigint, intercept double, slope double, rmse double, r_squared double"
)


def fit_amount_by_basket_size(transactions: DataFrame) -> DataFrame:
    """Fit ``amount = intercept + slope * items`` to the ``n`` purchases and return one summary row.

    With fewer than two distinct basket sizes the fit is undefined and all columns but ``n`` are
    null. ``r_squared`` is also null if all amounts are equal.
    """
    purchases = with_valid_amount(
        transactions.where(F.col("num_of_items").rlike(_BASKET_SIZE_PATTERN))
    )
    basket_stats = checkpoint_dataframe(
        purchases.withColumns(
            {"items": amount_to_double("num_of_items"), "amount": amount_to_double()}
        )
        .where("amount > 0")
        .groupBy("items")
        .agg(
            F.count("*").alias("n"),
            F.avg("amount").alias("mean"),
            F.var_pop("amount").alias("variance"),
            F.min("amount").alias("least"),
            F.max("amount").alias("most"),
        )
    )

    def compute_weighted_means(*exprs: str) -> Row:
        return basket_stats.selectExpr(
            *(f"sum(n * ({expr})) / sum(n)" for expr in exprs)
        ).first()

    # Detect constant amounts with min and max: merging partial moments across tasks can leave the
    # variance slightly above 0 for equal values.
    n, n_sizes, amounts_vary = basket_stats.selectExpr(
        "zeroifnull(sum(n))", "count(*)", "min(least) < max(most)"
    ).first()
    if n_sizes < 2:
        return from_rows(
            transactions.sparkSession, [(n, None, None, None, None)], _REGRESSION_SCHEMA
        )

    mean_items, mean_amount = compute_weighted_means("items", "mean")
    dx = f"(items - {mean_items!r}D)"
    dy = f"(mean - {mean_amount!r}D)"
    var_items, covariance, var_amount = compute_weighted_means(
        f"{dx} * {dx}", f"{dx} * {dy}", _mean_squared_error_sql(dy)
    )
    slope = covariance / var_items
    # Sum the squared residuals directly to avoid cancellation in variance - slope * covariance.
    (mse,) = compute_weighted_means(
        _mean_squared_error_sql(f"{dy} - ({slope!r}D) * {dx}")
    )
    r_squared = 1 - mse / var_amount if amounts_vary and var_amount else None
    summary = (n, mean_amount - slope * mean_items, slope, math.sqrt(mse), r_squared)
    return from_rows(transactions.sparkSession, [summary], _REGRESSION_SCHEMA)


def find_count_anomalies(
    counts: DataFrame, grid: Grid, k: int = TOP_CELLS
) -> DataFrame:
    """Return the ``k`` occupied cells whose count most exceeds what their neighbours predict.

    Regresses v = ln(1 + count) on u = ln(1 + mean neighbour count) over all cells and ranks them
    by ``residual``. Cells whose whole neighbourhood is empty have u = v = 0, so they only add to
    the sample size and need not be materialised.
    """
    cells = checkpoint_dataframe(
        add_neighbour_totals(counts, grid).select(
            "ix",
            "iy",
            "point_count",
            F.log1p(F.col("neighbour_total") / grid.degree()).alias("u"),
            F.log1p("point_count").alias("v"),
        )
    )
    intercept, slope = _fit_with_zeros(cells, grid.n_cells)
    return (
        cells.where("point_count > 0")
        .withColumns({"intercept": F.lit(intercept), "slope": F.lit(slope)})
        .withColumn("residual", F.expr("v - (intercept + slope * u)"))
        .orderBy(F.desc("residual"), grid.number())
        .limit(k)
        .select(
            grid.label().alias("cell"), "point_count", "residual", "intercept", "slope"
        )
    )


def _mean_squared_error_sql(offset: str) -> str:
    """Return SQL for a basket size's MSE when the prediction is ``offset`` from its mean amount."""
    return f"variance + pow({offset}, 2)"


def _fit_with_zeros(cells: DataFrame, n: int) -> tuple[float, float]:
    """Return the intercept and slope of ``v`` on ``u``, padding the data to ``n`` rows with (0, 0)."""
    n_rows, mean_u, mean_v, var_u, covariance = cells.selectExpr(
        "count(*)", "avg(u)", "avg(v)", "var_pop(u)", "covar_pop(u, v)"
    ).first()
    if not n_rows:
        return 0.0, 0.0
    fraction = n_rows / n
    scaled_var = var_u + (1 - fraction) * mean_u * mean_u
    slope = (
        (covariance + (1 - fraction) * mean_u * mean_v) / scaled_var
        if scaled_var > 1e-24
        else 0.0
    )
    return fraction * (mean_v - slope * mean_u), slope
