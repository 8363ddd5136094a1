"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and no iteration
adds edges. Adjacency lists are never collected, so a node with millions of neighbours is just a hot join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.relational import lookup_join
from tillhouse.sources.scratch import keeping_only_result, materialize


@keeping_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (a, b) edge list with the smallest node in its `component`. Self-loops are ignored."""
    edges = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("high", "low")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.select("low").distinct().select("low", "low")
            return edges.union(roots).toDF("node", "component")


def _with_smallest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `smallest`: the minimum neighbour smaller than each edge's `endpoint`, or null if there is none."""
    return lookup_join(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "smallest"),
        [endpoint],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return _with_smallest_neighbour(edges, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_smallest_neighbour(edges, "high")
        .select(relinked_node, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
        .where("is_unsettled")
        .isEmpty()
    )
