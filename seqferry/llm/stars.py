"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each edge runs from its ``low`` node to its ``high`` node. Both steps need only each node's minimum neighbour, which
is an aggregate, so the adjacency list of a high-degree node is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from seqferry.llm.frames import broadcast_or_salted_join
from seqferry.session import materialize

# A conservative size estimate for two node ids in a hash table.
BYTES_PER_EDGE = 64


def _with_min_neighbour(edges: DataFrame, endpoint_col: str, n_edges: int) -> DataFrame:
    """Add a ``least`` column with the minimum of each edge's given endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least")
    joined = broadcast_or_salted_join(
        edges,
        min_neighbours,
        endpoint_col,
        ["low", "high"],
        n_edges * BYTES_PER_EDGE,
        "left",
    )
    return joined.withColumn("least", coalesce("least", endpoint_col))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "low", n_edges).select(
        col("least").alias("low"), "high"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = _with_min_neighbour(edges, "high", n_edges)
    return edges_with_min.select(
        col("least").alias("low"), new_high.alias("high")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1, so that each component is a star."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def find_star_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges (``a``, ``b``) to its ``root``, the minimum node of its component."""
    ordered_edges = input_edges.filter("a != b").select(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    edges = materialize(ordered_edges.distinct())
    # Neither step increases the edge count, so this is an upper bound for every iteration.
    n_edges = edges.count()
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, n_edges)), n_edges)
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))
