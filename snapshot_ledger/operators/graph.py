"""Connected components of a graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component = least node id of the node's connected component.

    Alternates two steps until the edges no longer change. The large-star step links the greater
    neighbours of every node to its least neighbour, the small-star step does so with the lesser
    ones. Both keep components together, and long chains shrink to stars within a number of
    passes that grows with the logarithm of their length. ``edges`` has ``src`` and ``dst``;
    loops, repeated edges and edges with a null count for nothing. Every step is an aggregation
    and a join, so a hub node is handled by partial aggregation and the skew-join split. Edges
    are checkpointed in each pass, which cuts the lineage and outlives lost executors.
    """
    checkpoint_root(nodes.sparkSession)
    stars = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"), "src", "dst")
    stars = stars.where(F.col("src") != F.col("dst")).select("u", "v").distinct().checkpoint()
    state = None
    while state != (state := stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lesser = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lesser, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        stars = small.select("e.u", F.col("e.m").alias("v")).where(F.col("u") != F.col("v")).distinct().checkpoint()
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.select("node").distinct().join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
