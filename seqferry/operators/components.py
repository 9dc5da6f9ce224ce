"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from seqferry.session import materialize


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """For each node, select the node with the lowest hash among itself and its neighbours, salted by ``iteration``."""
    endpoints = array("a", "b")
    neighbours = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("other")
    )
    return neighbours.groupBy("node").agg(
        min_by("other", xxhash64(lit(iteration), "other")).alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint_col in ("a", "b"):
        edges = edges.join(
            representatives.toDF(endpoint_col, f"new_{endpoint_col}"), endpoint_col
        )
    contracted = edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return contracted.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by one of its nodes.

    Each iteration merges nodes into a neighbour, shrinking the graph by a constant fraction regardless of topology.
    Even long chains take a logarithmic number of iterations, and the total work is linear.
    """
    node_mappings = []
    edges = materialize(edges)
    for iteration in count():
        node_mappings.append(materialize(_select_representatives(edges, iteration)))
        edges = materialize(_contract_edges(edges, node_mappings[-1]))
        if edges.isEmpty():
            break

    labels = node_mappings.pop()
    for representatives in reversed(node_mappings):
        relabelled = representatives.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
