"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
handful of joins and aggregations, and the number of rounds grows with the
logarithm of the graph size rather than its diameter.  At convergence every
component is a star centred on its smallest node, which becomes the label.
Node ids may be any orderable type; the smallest id names the component.

A hub node with a very large neighbourhood is reduced by hash aggregation
(``min`` per node, combined map-side) and then joined back, a join that adaptive
execution splits when one side is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marthouse.session import cut_lineage

# Safety bound on rounds; real graphs converge in a few dozen.
MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select("u", "v")
            .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .where(F.col("u") != F.col("v"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = (directed.join(low, "u").select(F.col("v").alias("u"), "m")
              .unionByName(low.select("u", "m")))
    return linked.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``.
    Returns node, label.  A node without edges is its own label.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct()
    current = cut_lineage(current)
    for _ in range(MAX_ROUNDS):
        nxt = cut_lineage(_small_star(_large_star(current)))
        changed = (nxt.subtract(current).limit(1).count()
                   + current.subtract(nxt).limit(1).count())
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # converged: every edge points from a node to its component's smallest node
    star = (current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("m"))
            .groupBy("node").agg(F.min("m").alias("label")))
    return (nodes.select("node").distinct().join(star, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
