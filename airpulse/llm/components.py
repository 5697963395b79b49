"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.session import checkpoint_root


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and itself."""
    near = edges
    if both_ways:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Dealt anew, so that adaptive execution may split a node with very many neighbours in the join.
    low = (near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
           .repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    moved = near.join(low, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(low.select("a", F.col("low").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Alternates between hanging larger neighbours and smaller neighbours on the smallest
    one, which ends in one star per component after a few rounds. Each round is cut with
    a reliable checkpoint; only a row count and a checksum reach the driver. Edges with a
    null or equal ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        edges = _hang(_hang(edges, both_ways=True), both_ways=False).checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
