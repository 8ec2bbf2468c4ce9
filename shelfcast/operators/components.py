"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never increases, and a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component.

    ``edges`` must have two columns of the same type. The result has no rows for the root nodes.
    """
    endpoints = [col(name) for name in edges.columns]
    # Invariant: every edge points from its larger endpoint to its smaller one.
    directed_edges = _materialize_edges(
        edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
    )
    while True:
        min_neighbours = materialize(
            _find_min_neighbours(
                directed_edges.union(directed_edges.select("root", "node"))
            )
        )
        # Converged: all components are stars once every node with a smaller neighbour has degree 1.
        if min_neighbours.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges, min_neighbours))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("root")).distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    joined = join_lookup(
        edges, min_neighbours.withColumnRenamed("node", "root"), ["root"], "degree"
    )
    return _materialize_edges(
        joined.select("node", least("root", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"], "degree")
    endpoint = explode(array("node", "root"))
    return _materialize_edges(
        joined.select(endpoint.alias("node"), col("least").alias("root"))
    )
