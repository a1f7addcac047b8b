"""Weighted k-means with caller-supplied initial centres.

MLlib's KMeans always initialises randomly and can converge to a worse result than a simple manual
grouping. Lloyd iterations never increase the squared error, so initialising from such a grouping
guarantees a deterministic result that is at least as good. Each iteration is a single aggregation
that returns one row per centre.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridtally.models.settling import NotSettledError

Centre = tuple[float, ...]

_MAX_STEPS = 10_000
# Squared distances from a centre up to this value are treated as rounding error.
_COINCIDENCE_TOLERANCE = 1e-18


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with the total ``weight`` and ``squared_error`` of its assigned rows."""

    centre: Centre
    weight: float
    squared_error: float


def with_nearest_centre(
    df: DataFrame, features: Sequence[str], centres: Sequence[Centre], output_col: str
) -> DataFrame:
    """Add the nearest centre's index as ``output_col``, along with ``squared_distance``.

    Ties go to the lowest index.
    """

    def squared_distance_sql(centre: Centre) -> str:
        deltas = (
            f"({feature} - {value!r}D)" for feature, value in zip(features, centre)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    nearest_cols = {
        output_col: F.expr(
            "int(array_position(_distances, array_min(_distances))) - 1"
        ),
        "squared_distance": F.array_min("_distances"),
    }
    distances = F.expr(f"array({', '.join(map(squared_distance_sql, centres))})")
    return (
        df.withColumn("_distances", distances)
        .withColumns(nearest_cols)
        .drop("_distances")
    )


def compute_group_means(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[Column]
) -> list[Centre]:
    """Collect the distinct means of a few groups, weighted by ``weight``, as initial centres."""
    groups = df.groupBy(*group_cols).agg(_weighted_mean(features)).collect()
    return sorted({tuple(row.mean) for row in groups})


def refine_centres(
    df: DataFrame,
    features: Sequence[str],
    centres: list[Centre],
    k: int,
    max_shift: float,
    max_reassigned_fraction: float | None = None,
) -> list[Cluster]:
    """Run Lloyd's algorithm, adding centres up to ``k``, and return the clusters sorted by centre.

    The fit converges once every centre is within ``max_shift`` of its cluster mean and, if
    ``max_reassigned_fraction`` is set, another update would reassign at most that fraction of the
    total ``weight``. Fewer than ``k`` clusters are returned only if there are fewer distinct rows.
    """
    if not centres:
        return []
    # Clusters within max_shift of their means, final unless the next update reassigns too much weight.
    candidate: list[Cluster] = []
    new_centres: list[Centre] = []
    for _ in range(_MAX_STEPS):
        stats = _summarise_clusters(
            df, features, centres, [c.centre for c in candidate]
        )
        reassigned_fraction = sum(row.moved for row in stats) / sum(
            row.weight for row in stats
        )
        if candidate and reassigned_fraction <= max_reassigned_fraction:
            return candidate

        clusters = [
            Cluster(centres[row.cluster], row.weight, row.squared_error)
            for row in stats
        ]
        means = [tuple(row.mean) for row in stats]
        added_last_step = bool(new_centres)
        new_centres = (
            _find_farthest_points(df, features, means, k - len(means))
            if len(means) < k
            else []
        )
        shift = max(
            math.dist(cluster.centre, mean) for cluster, mean in zip(clusters, means)
        )
        if (
            new_centres
            or added_last_step
            or shift > max_shift
            or centres != sorted(centres)
        ):
            candidate, centres = [], sorted(means + new_centres)
        elif max_reassigned_fraction is None:
            return clusters
        else:
            candidate, centres = clusters, means
    raise NotSettledError("k-means", _MAX_STEPS)


def _weighted_mean(features: Sequence[str]) -> Column:
    means = (f"sum(double({name}) * weight) / sum(weight)" for name in features)
    return F.expr(f"array({', '.join(means)}) AS mean")


def _summarise_clusters(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    previous_centres: Sequence[Centre],
) -> list[Row]:
    """Return each non-empty cluster's mean, weight, squared error and reassigned weight (``moved``)."""
    reassigned_weight_sql = "0"
    if previous_centres:
        df = with_nearest_centre(df, features, previous_centres, "former_cluster")
        reassigned_weight_sql = "if(cluster = former_cluster, 0, weight)"
    summary = (
        with_nearest_centre(df, features, centres, "cluster")
        .groupBy("cluster")
        .agg(
            _weighted_mean(features),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * squared_distance) AS squared_error"),
            F.expr(f"sum({reassigned_weight_sql}) AS moved"),
        )
    )
    return sorted(summary.collect())


def _find_farthest_points(
    df: DataFrame, features: Sequence[str], centres: Sequence[Centre], n: int
) -> list[Centre]:
    """Return up to ``n`` distinct points farthest from their nearest centre, to seed new clusters."""
    farthest = (
        with_nearest_centre(
            df.select(*features).distinct(), features, centres, "cluster"
        )
        .where(f"squared_distance > {_COINCIDENCE_TOLERANCE}")
        .orderBy(F.desc("squared_distance"), *features)
        .select(*features)
    )
    return sorted({tuple(map(float, row)) for row in farthest.take(n)})
