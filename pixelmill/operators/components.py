"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _to_lowest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest of them (and the node itself).

    With ``both_ways`` a node's higher neighbours move to the lowest neighbour; otherwise the node
    and its lower neighbours do.
    """
    near = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.union(edges.select("low", "high"))
    lowest = near.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = near.join(lowest, "node").withColumn("lowest", F.least("lowest", "node"))
    moved = joined.filter(F.col("other") > F.col("node") if both_ways
                          else F.col("other") > F.col("lowest")).select(
        F.col("other").alias("high"), F.col("lowest").alias("low"))
    if not both_ways:
        moved = moved.union(lowest.select("node", "lowest"))
    return moved.distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for every node that is not a root.

    Alternates between linking higher neighbours and lower neighbours to the lowest one, which
    ends with a star around every root after a number of turns that grows with the logarithm of the
    graph. The edges never become more. Each turn is written to the checkpoint folder. Loops,
    repeated edges and edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        links = _to_lowest(_to_lowest(links, True), False).checkpoint()
