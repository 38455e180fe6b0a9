"""Connected components of a graph that no machine could hold.

Alternating star contraction: every round hangs the larger neighbours of a
node on its smallest one, then does the same for the smaller neighbours.
Components shrink to stars around their smallest node in a number of rounds
that grows with the logarithm of their size.  Minima are aggregated before
the shuffle and joined back, so a node with millions of links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node of its neighbourhood.

    ``edges`` are (a, b) with a > b.  With ``larger`` the neighbours above a
    node move, otherwise those below it and the node itself.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("b"), F.least("a", "m").alias("m"))
        # edges (a, b): a is a larger neighbour of b and moves to b's minimum
        moved = edges.join(low, "b").select("a", F.col("m").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(low, "a")
        moved = (joined.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, two long columns ``a`` and ``b``.

    The component is its smallest node.  Loops, repeated edges and either
    direction are allowed; edges with a missing end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                          (F.col("a") == F.col("b")).alias("loop")).filter("NOT loop")
             .select("a", "b").distinct().checkpoint())
    before = None
    while True:
        edges = _hang(_hang(edges, larger=True), larger=False).checkpoint()
        # A full round without a change leaves the same set of edges.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
