"""Group verified near-duplicate pairs into connected components without listing all their pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sequence,
    transform,
)

from shelfcast.operators.components import connected_components
from shelfcast.operators.lookup import join_lookup

EDGE_SCHEMA = "left bigint, right bigint"


def spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) array of pairs to one edge from each non-root node to its component root."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    edges = np.stack([nodes, nodes[roots]])
    return edges[:, edges[0] != edges[1]]


def build_edge_table(pairs: list[np.ndarray]) -> pa.Table:
    """Return the `spanning_edges` of all pairs found by one task, as an `EDGE_SCHEMA` table."""
    left, right = spanning_edges(np.hstack([np.empty((2, 0), np.int64), *pairs]))
    return pa.table({"left": left, "right": right})


def assign_tiles(slice_id: Column, n_slices: Column) -> Column:
    """Return the tile ids for a row's slice. Any two slices of a group share exactly one tile."""

    def get_tile_id(other_slice_id: Column) -> Column:
        return least(slice_id, other_slice_id) * n_slices + greatest(
            slice_id, other_slice_id
        )

    return transform(sequence(lit(0), n_slices - 1), get_tile_id)


def label_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Find the connected component of each node that represents multiple rows or has an edge.

    Args:
        nodes_df: One row per distinct value, with its id (``node``), its row count (``copies``)
            and the smallest key among those rows (``first``).
        edges_df: Pairs of node ids.

    Returns:
        ``node`` and ``copies``, plus the component's root node (``root``), node count (``nodes``)
        and smallest key (``leader``).
    """
    labelled_df = (
        nodes_df.select("node", "copies", "first")
        .join(connected_components(edges_df), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components_df = labelled_df.groupBy("root").agg(
        F.min("first").alias("leader"),
        count("*").alias("nodes"),
        F.sum("copies").alias("rows"),
    )
    members_df = join_lookup(
        labelled_df, components_df.filter(col("rows") > 1), ["root"], "nodes"
    )
    return members_df.select("node", "copies", "root", "nodes", "leader")
