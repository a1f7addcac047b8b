"""Connected components of sites on a lattice.

Components are first labelled within each tile. Those linked across tile boundaries are then merged
hierarchically in ever larger blocks, until one block spans the lattice. Each merge reads only the
links that cross its block's internal boundaries, never the sites, so a component may contain most
of the table. The number of merge rounds depends on the lattice size, not on path lengths.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.groups import Columns, map_groups
from gridtally.operators.skew import join_lookup
from gridtally.operators.tiles import NO_ROW, Lattice, Tile, map_tiles
from gridtally.sources.scratch import checkpoint_dataframe

# Side length of a block, in tiles or in blocks of the previous level.
_BLOCK_SIDE = 8


def label_connected_sites(
    sites: DataFrame, lattice: Lattice, steps: np.ndarray
) -> DataFrame:
    """Add ``group_id``, the minimum ``site_id`` in each site's connected component.

    ``site_id`` is a unique bigint. ``steps`` lists the offsets between adjacent sites and must
    include the negation of each offset.
    """
    forward_steps = np.array([step for step in steps.tolist() if step > [0, 0]])
    schema = f"{sites.schema.toDDL()}, group_id bigint, from_x int, from_y int, is_link boolean"
    label_tile = partial(
        _label_tile_components, steps=forward_steps, columns=sites.columns
    )
    tile_results = checkpoint_dataframe(
        map_tiles(sites, lattice, int(np.abs(steps).max()), label_tile, schema)
    )

    labelled_sites = tile_results.where("NOT is_link").select(
        *sites.columns, "group_id"
    )
    x, y = lattice.axes
    side = lattice.tile_side
    links = (
        tile_results.where("is_link")
        .selectExpr("site_id", "group_id AS a", "from_x", "from_y")
        .join(labelled_sites, "site_id")
        .selectExpr(
            "a",
            "group_id AS b",
            f"struct(from_x div {side} AS x, from_y div {side} AS y) AS a_block",
            f"struct({x} div {side} AS x, {y} div {side} AS y) AS b_block",
        )
    )
    id_map = None
    while side < max(lattice.width, lattice.height):
        side *= _BLOCK_SIDE
        links = _coarsen_blocks(links)
        inner_links = links.where("a_block = b_block").select("a_block.*", "a", "b")
        merges = checkpoint_dataframe(
            map_groups(inner_links, ["x", "y"], _merge, "old bigint, new bigint")
        )
        links = _remap_ids(
            _remap_ids(links.where("a_block != b_block"), "a", merges), "b", merges
        )
        id_map = (
            merges
            if id_map is None
            else _remap_ids(id_map, "new", merges).union(merges)
        )
    return (
        labelled_sites
        if id_map is None
        else _remap_ids(labelled_sites, "group_id", id_map)
    )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``left`` to ``right``.

    Nodes are numbered 0 to ``n_nodes - 1``. Uses vectorised union-find: roots are attached to
    smaller roots, followed by path compression.
    """
    roots = np.arange(n_nodes)
    while len(left):
        left, right = np.maximum(left, right), np.minimum(left, right)
        np.minimum.at(roots, left, right)
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _label_tile_components(
    tile: Tile, steps: np.ndarray, columns: list[str]
) -> Columns:
    """Label the tile's sites by component, and emit links to each component's adjacent halo sites."""
    own_rows = np.flatnonzero(tile.own)
    neighbours = tile.rows_at(steps, of=own_rows)
    exists = neighbours != NO_ROW
    sources = np.repeat(own_rows, exists.sum(axis=1))
    targets = neighbours[exists].astype(np.int64)
    is_internal = tile.own[targets]

    site_ids = tile.columns["site_id"]
    roots = find_component_roots(
        len(site_ids), sources[is_internal], targets[is_internal]
    )
    component_ids = site_ids.copy()
    np.minimum.at(component_ids, roots, site_ids)

    link_keys = np.unique(
        roots[sources[~is_internal]] * len(site_ids) + targets[~is_internal]
    )
    link_roots, link_targets = np.divmod(link_keys, len(site_ids))
    output_rows = np.r_[own_rows, link_targets]
    output_roots = np.r_[roots[own_rows], link_roots]
    return tile.take(output_rows, *columns) | {
        "group_id": component_ids[output_roots],
        "from_x": tile.x[output_roots] + tile.origin[0],
        "from_y": tile.y[output_roots] + tile.origin[1],
        "is_link": ~tile.own[output_rows],
    }


def _coarsen_blocks(links: DataFrame) -> DataFrame:
    parent_blocks = {
        name: F.expr(
            f"struct({name}.x div {_BLOCK_SIDE} AS x, {name}.y div {_BLOCK_SIDE} AS y)"
        )
        for name in ("a_block", "b_block")
    }
    return links.withColumns(parent_blocks).distinct()


def _merge(links: Columns) -> Columns:
    """Merge linked components and return the ``old`` to ``new`` mapping of the ids that change."""
    ids, nodes = np.unique(np.r_[links["a"], links["b"]], return_inverse=True)
    merged_ids = ids[find_component_roots(len(ids), *np.split(nodes, 2))]
    return {"old": ids[ids != merged_ids], "new": merged_ids[ids != merged_ids]}


def _remap_ids(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    joined = join_lookup(df, id_map.toDF(column, "_renamed"), column, "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).select(*df.columns)
