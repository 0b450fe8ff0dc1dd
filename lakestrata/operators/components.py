"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every step links a node's neighbours to the
least node it knows of, which shortens chains by a constant factor, so a chain of n nodes
needs a number of rounds logarithmic in n. A step is one map-side-combined minimum per
node joined back to the edges; no neighbour list is ever gathered. Each round's edges are
written once to the shared checkpoint folder, so plans stay small and a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them; edges have b < a."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).filter(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b) of one orderable
    type; component is the least node reachable. Self-loops and repeated edges are
    allowed, a row with a NULL end links nothing. An empty table gives an empty result."""
    found = edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    loops = found.filter(F.col("a") == F.col("b")).select("a")
    found = found.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = cut_lineage(found.distinct()), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = cut_lineage(_small_star(_large_star(current).distinct()).distinct())
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = stars.unionByName(stars.select(F.col("component").alias("node"), "component"))
    nodes = nodes.unionByName(loops.select(F.col("a").alias("node"), F.col("a").alias("component")))
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
