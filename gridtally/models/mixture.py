"""2D density estimation with a mixture of elliptical Gaussian hot spots and a uniform background.

The model is fitted by expectation-maximisation (EM). A single pass aggregates the points into a
count, mean and covariance per grid cell. Points in a cell share their responsibilities, so each
iteration is one aggregation over the cells regardless of the number of points, while means and
covariances still reflect the exact point positions (Verbeek, Nunnink and Vlassis, "Accelerated
EM-based clustering of large data sets", 2006).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridtally.grid import CENTRE_SLOT, Grid
from gridtally.models.settling import NotSettledError
from gridtally.operators.density import explode_to_neighbourhood
from gridtally.operators.points import Box, assign_cells, filter_within_box
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import checkpoint_dataframe

MIXTURE_GRID = Grid(cell_size=50)

# Width, in cells, of the square tiles whose local maxima initialise the hot spots.
_SEED_SQUARE_CELLS = 4
_RESIZE_TOLERANCE = 0.05

_SCHEMA = (
    "component_id int, kind string, weight double, centre_x double, centre_y double, "
    "major_spread double, minor_spread double, angle_degrees double, mean_log_density double"
)


@dataclass(frozen=True)
class HotSpot:
    """A Gaussian mixture component. ``weight`` is its fraction of all points."""

    weight: float
    x: float
    y: float
    var_x: float
    var_y: float
    cov_xy: float

    def axes(self) -> tuple[float, float, float]:
        """Return the major and minor axis standard deviations and the major axis angle in degrees."""
        mean_variance = (self.var_x + self.var_y) / 2
        half_eigengap = math.hypot((self.var_x - self.var_y) / 2, self.cov_xy)
        angle = math.degrees(math.atan2(2 * self.cov_xy, self.var_x - self.var_y) / 2)
        return (
            math.sqrt(mean_variance + half_eigengap),
            math.sqrt(mean_variance - half_eigengap),
            angle,
        )

    def log_density_sql(self) -> str:
        """Return SQL for the log of the weighted density, averaged over a cell's points."""
        determinant = self.var_x * self.var_y - self.cov_xy**2
        log_peak = math.log(self.weight / (2 * math.pi * math.sqrt(determinant)))
        dx = f"(x - {self.x!r}D)"
        dy = f"(y - {self.y!r}D)"
        return (
            f"{log_peak!r}D - ({self.var_y!r}D * ({dx} * {dx} + var_x)"
            f" + {self.var_x!r}D * ({dy} * {dy} + var_y)"
            f" - {2 * self.cov_xy!r}D * ({dx} * {dy} + cov_xy)) / {2 * determinant!r}D"
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted model. ``mean_log_density`` is a lower bound on its log-likelihood per point."""

    background_weight: float
    hot_spots: Sequence[HotSpot]
    mean_log_density: float = -math.inf


def fit_mixture(
    points: DataFrame,
    k: int = 16,
    grid: Grid = MIXTURE_GRID,
    tolerance: float = 0.002,
    max_iterations: int = 10_000,
) -> Mixture | None:
    """Fit up to ``k`` hot spots to the points within the grid, or return None if there are none.

    The fit converges when the log-likelihood per point improves by less than ``tolerance`` and all
    hot spot sizes are stable. Size is checked because a low-weight hot spot can keep changing
    without affecting the likelihood. Raises `NotSettledError` if the fit does not converge within
    ``max_iterations``.
    """
    points_in_bounds = filter_within_box(points, Box(0, 0, grid.x_range, grid.y_range))
    cells = checkpoint_dataframe(
        assign_cells(points_in_bounds, grid)
        .groupBy("ix", "iy")
        .agg(
            F.count("*").alias("point_count"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
            F.covar_pop("x", "y").alias("cov_xy"),
        )
    )
    model = _initialise_model(cells, grid, k)
    if model is None:
        return None
    for _ in range(max_iterations):
        previous = model
        model = _run_em_step(model, cells, grid)
        gain = model.mean_log_density - previous.mean_log_density
        if (
            gain < tolerance
            and _max_relative_axis_change(previous, model) < _RESIZE_TOLERANCE
        ):
            return model
    raise NotSettledError("the mixture", max_iterations)


def mixture_to_dataframe(spark: SparkSession, model: Mixture | None) -> DataFrame:
    """Return one row per component: the background (ID 0), then hot spots by descending weight."""
    if model is None:
        return from_rows(spark, [], _SCHEMA)
    mean_log_density = model.mean_log_density
    rows = [
        (
            0,
            "background",
            model.background_weight,
            None,
            None,
            None,
            None,
            None,
            mean_log_density,
        )
    ]
    for component_id, spot in enumerate(
        sorted(model.hot_spots, key=lambda spot: -spot.weight), start=1
    ):
        rows.append(
            (
                component_id,
                "hot_spot",
                spot.weight,
                spot.x,
                spot.y,
                *spot.axes(),
                mean_log_density,
            )
        )
    return from_rows(spark, rows, _SCHEMA)


def _initialise_model(cells: DataFrame, grid: Grid, k: int) -> Mixture | None:
    """Initialise isotropic Gaussians at the ``k`` densest tiles that are local maxima."""
    total_points = cells.agg(F.sum("point_count")).first()[0]
    if not total_points:
        return None
    moments = {"x": "x", "y": "y", "square": "(x * x + var_x + y * y + var_y)"}
    tiles = cells.groupBy(
        F.expr(f"ix div {_SEED_SQUARE_CELLS} AS ix"),
        F.expr(f"iy div {_SEED_SQUARE_CELLS} AS iy"),
    ).agg(
        F.expr("sum(point_count) AS n"),
        *(
            F.expr(f"sum(point_count * {expr}) / sum(point_count) AS {name}")
            for name, expr in moments.items()
        ),
    )
    centre_aggs = [
        F.expr(f"max(if(slot = {CENTRE_SLOT}, {name}, NULL)) AS {name}")
        for name in ("n", *moments)
    ]
    peaks = (
        explode_to_neighbourhood(tiles, grid)
        .groupBy("ix", "iy")
        .agg(*centre_aggs, F.max("n").alias("block_peak"))
        .where("n = block_peak")
        .orderBy(F.desc("n"), "ix", "iy")
        .take(k)
    )
    hot_spots = []
    for peak in peaks:
        variance = (peak.square - peak.x**2 - peak.y**2) / 2 + grid.cell_size**2
        hot_spots.append(
            HotSpot(
                peak.n / (total_points + 1), peak.x, peak.y, variance, variance, 0.0
            )
        )
    return Mixture(1 - sum(spot.weight for spot in hot_spots), hot_spots)


def _max_relative_axis_change(previous: Mixture, model: Mixture) -> float:
    """Return the largest relative change in any hot spot's major axis."""
    if len(previous.hot_spots) != len(model.hot_spots):
        return math.inf
    pairs = zip(previous.hot_spots, model.hot_spots)
    return max(
        (abs(math.log(new.axes()[0] / old.axes()[0])) for old, new in pairs),
        default=0.0,
    )


def _run_em_step(model: Mixture, cells: DataFrame, grid: Grid) -> Mixture:
    """Run one EM iteration: compute each cell's responsibilities, then refit the components."""
    background_log_density = math.log(
        model.background_weight / (grid.x_range * grid.y_range)
    )
    log_density_exprs = [
        f"{background_log_density!r}D",
        *(spot.log_density_sql() for spot in model.hot_spots),
    ]
    component_stats = (
        cells.selectExpr(
            "*",
            f"array({', '.join(f'exp({expr})' for expr in log_density_exprs)}) AS parts",
        )
        .selectExpr(
            "*", "aggregate(parts, 0D, (total, part) -> total + part) AS density"
        )
        .selectExpr("*", "posexplode_outer(parts) AS (component, part)")
        .withColumn("n", F.expr("point_count * part / density"))
        .groupBy("component")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * ln(density)) AS log_density"),
            F.expr("sum(n * x) AS x"),
            F.expr("sum(n * y) AS y"),
            F.expr("sum(n * (x * x + var_x)) AS xx"),
            F.expr("sum(n * (y * y + var_y)) AS yy"),
            F.expr("sum(n * (x * y + cov_xy)) AS xy"),
        )
        .collect()
    )
    mean_log_density = sum(row.log_density for row in component_stats) / sum(
        row.n for row in component_stats
    )
    background_stats, *spot_stats = sorted(component_stats)
    # Drop hot spots with an effective count below 0.5. Clamp the background count to at least 0.5
    # so that the density is positive everywhere.
    spot_stats, background_count = [row for row in spot_stats if row.n >= 0.5], max(
        background_stats.n, 0.5
    )
    total = background_count + sum(row.n for row in spot_stats)
    return Mixture(
        background_count / total,
        [_refit_hotspot(row, total) for row in spot_stats],
        mean_log_density,
    )


def _refit_hotspot(stats: Row, total: float) -> HotSpot:
    x, y = stats.x / stats.n, stats.y / stats.n
    # A truncated coordinate represents a unit interval, whose variance is 1/12. Adding it also
    # prevents the variance from collapsing to zero when many points share one location.
    var_x = stats.xx / stats.n - x * x + 1 / 12
    var_y = stats.yy / stats.n - y * y + 1 / 12
    return HotSpot(stats.n / total, x, y, var_x, var_y, stats.xy / stats.n - x * y)
