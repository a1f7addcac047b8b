"""Point aggregation over many overlapping bounding boxes.

A direct point-in-box join would scale with each box's area. Instead, points are pre-aggregated
into small tiles. Fully covered tiles contribute their totals, and only partially covered tiles are
joined to individual locations. The cost per box is one step per tile plus one per location along
its boundary, regardless of the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.coordinates import INT_MAX, INT_MIN
from gridtally.operators.points import Box, count_by_location
from gridtally.operators.skew import row_count_fits_broadcast
from gridtally.session import get_shuffle_partitions
from gridtally.sources.scratch import checkpoint_dataframe

# Tiles have a side of 2^5. Boxes are indexed by size into buckets of side 2^7, 2^10, 2^13, ...
_TILE_BITS = 5
_BUCKET_BITS = range(7, 32, 3)
_BUCKETS_PER_BOX = 4

_UNBOUNDED_BOX = Box(INT_MIN, INT_MIN, INT_MAX, INT_MAX)
_SUM_COLUMNS = ("point_count", "sum_x", "sum_y")


def summarise_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return ``point_count``, ``mean_x`` and ``mean_y`` of the points in each ``box_id``.

    Bounds are inclusive. A box with null or inverted bounds matches no points.
    """
    locations = checkpoint_dataframe(
        count_by_location(points, _UNBOUNDED_BOX)
    ).selectExpr(
        "*",
        "double(x) * point_count AS sum_x",
        "double(y) * point_count AS sum_y",
        f"shiftright(x, {_TILE_BITS}) AS tile_x",
        f"shiftright(y, {_TILE_BITS}) AS tile_y",
    )
    tiles = locations.groupBy("tile_x", "tile_y").agg(
        *_sum_aggregates(),
        F.expr(
            "struct(min(x) AS x1, min(y) AS y1, max(x) AS x2, max(y) AS y2) AS used"
        ),
    )
    # Collapse a box's fully covered tiles into one row with null tile keys, so that only its
    # boundary tiles are stored individually.
    tile_keys = [
        F.expr(f"if(covered, NULL, {name}) AS {name}") for name in ("tile_x", "tile_y")
    ]
    overlaps = checkpoint_dataframe(
        _join_overlapping_tiles(tiles, boxes.where("x1 <= x2 AND y1 <= y2"))
        .groupBy("box_id", *Box._fields, *tile_keys)
        .agg(*_sum_aggregates())
    )

    covered_totals = overlaps.where("tile_x IS NULL")
    boundary_locations = (
        overlaps.drop(*_SUM_COLUMNS)
        .join(locations, ["tile_x", "tile_y"])
        .where("x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2")
    )
    return (
        boxes.selectExpr("box_id", *(f"0 AS {name}" for name in _SUM_COLUMNS))
        .union(covered_totals.select("box_id", *_SUM_COLUMNS))
        .union(boundary_locations.select("box_id", *_SUM_COLUMNS))
        .groupBy("box_id")
        .agg(*_sum_aggregates())
        .selectExpr(
            "box_id",
            "point_count",
            "try_divide(sum_x, point_count) AS mean_x",
            "try_divide(sum_y, point_count) AS mean_y",
        )
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _join_overlapping_tiles(tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each box to the tiles it overlaps and flag those that are fully ``covered``.

    Each box is indexed into buckets at least as large as itself, so it spans at most four. A tile
    belongs to one bucket of each size, which allows an equi-join. If there are too many boxes to
    broadcast, large buckets are salted to distribute their tiles across tasks.
    """
    extent = "greatest(bigint(x2) - x1, bigint(y2) - y1)"
    size_cases = " ".join(
        f"WHEN {extent} <= {2**bits} THEN {bits}" for bits in _BUCKET_BITS[:-1]
    )
    sized_boxes = boxes.selectExpr(
        "*", f"CASE {size_cases} ELSE {_BUCKET_BITS[-1]} END AS bits"
    )
    boxes_per_size = dict(sized_boxes.groupBy("bits").count().collect())

    box_index = sized_boxes.selectExpr(
        "*", "explode(sequence(shiftright(x1, bits), shiftright(x2, bits))) AS bucket_x"
    ).selectExpr(
        "*", "explode(sequence(shiftright(y1, bits), shiftright(y2, bits))) AS bucket_y"
    )
    can_broadcast = row_count_fits_broadcast(
        box_index, _BUCKETS_PER_BOX * sum(boxes_per_size.values())
    )
    max_salts = 1 if can_broadcast else get_shuffle_partitions(tiles.sparkSession)
    n_salts = f"least(shiftleft(1, bits - {_BUCKET_BITS[0]}), {max_salts})"
    box_index = box_index.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    return (
        tiles.withColumn(
            "bits", F.explode(F.lit(sorted(boxes_per_size)).cast("array<int>"))
        )
        .selectExpr(
            "*",
            "shiftright(used.x1, bits) AS bucket_x",
            "shiftright(used.y1, bits) AS bucket_y",
        )
        .selectExpr("*", f"pmod(hash(tile_x, tile_y), {n_salts}) AS salt")
        .join(
            F.broadcast(box_index) if can_broadcast else box_index,
            ["bits", "bucket_x", "bucket_y", "salt"],
        )
        .where("used.x1 <= x2 AND used.x2 >= x1 AND used.y1 <= y2 AND used.y2 >= y1")
        .selectExpr(
            "*",
            "used.x1 >= x1 AND used.x2 <= x2 AND used.y1 >= y1 AND used.y2 <= y2 AS covered",
        )
        .drop("used", "bits", "bucket_x", "bucket_y", "salt")
    )
