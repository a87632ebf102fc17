"""Connected components of an edge table too large for one machine.

Alternates two contractions until nothing changes.  In the first, every node
hands its larger neighbours to its smallest neighbour; in the second, every node
hands its smaller neighbours to the smallest of them.  Both keep components
together and turn each into a star around its smallest node, in a number of
turns that grows with the logarithm of a component's size.  A node's smallest
neighbour is an aggregate joined back, so no task collects a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.sources.storage import stage


def _contract(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction of edges (node, root) with root < node."""
    if both_ways:
        around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        around = edges
    least = around.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = (moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.select("node", F.col("least").alias("root"))))
    return moved.where(F.col("node") > F.col("root")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of long) but the roots themselves.

    ``root`` is the smallest node that can be reached.  Self-loops, repeated
    edges and edges in both directions are fine; an edge with a null end is ignored.
    """
    current = stage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current
        seen = state
        current = stage(_contract(_contract(current, True), False), "edges")
