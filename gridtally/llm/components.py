"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.frames import Columns, map_slices
from gridtally.operators.components import find_component_roots
from gridtally.operators.skew import join_lookup
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import materialise_as_parquet

# Number of edges that a task contracts in memory per batch.
LINKS_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node that identifies its ``component``.

    Only nodes connected to another node by an edge (``a``, ``b``) are returned.

    Each iteration contracts each task's edges into star graphs, then merges every node into its
    smallest neighbour. The iteration count is logarithmic if node IDs are independent of the edges.
    """
    mappings = []
    while not (
        edges := materialise_as_parquet(_contract_to_stars(edges), "links")
    ).isEmpty():
        neighbours = edges.toDF("node", "other").union(edges.select("b", "a"))
        min_node = F.least("node", F.min("other")).alias("component")
        mappings.append(
            materialise_as_parquet(neighbours.groupBy("node").agg(min_node), "merges")
        )
        edges = relabel_nodes(
            relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )

    if not mappings:
        return from_rows(edges.sparkSession, [], "node bigint, component bigint")
    components = mappings.pop()
    while mappings:
        components = materialise_as_parquet(
            relabel_nodes(mappings.pop(), "component", components), "components"
        )
    return components


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in a column with their component IDs, leaving unmatched nodes unchanged."""
    joined = join_lookup(df, components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def build_star_edges(a: pa.Array, b: pa.Array) -> Columns:
        nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
        return {"a": nodes[nodes != roots], "b": roots[nodes != roots]}

    non_loop_edges = edges.where("a != b").select("a", "b")
    return map_slices(
        non_loop_edges,
        build_star_edges,
        "a bigint, b bigint",
        slice_bytes=16 * LINKS_IN_MEMORY,
    )
