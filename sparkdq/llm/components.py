"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Each round points every
    node's larger neighbours, then its smaller ones, at the smallest node it knows; the number of
    rounds grows with the logarithm of the graph's size. Each round's links are settled, so a
    lost executor costs one round at most.
    """
    links = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while before != (state := _state(links)):
        before = state
        links = settle(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and the node itself.

    ``both_ways``: for each node, its larger neighbours; else its smaller neighbours and itself.
    ``links`` run from the larger to the smaller node, before and after.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    near = near.join(least, "node")
    if both_ways:
        linked = near.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return linked.where("a <> b").distinct()
