"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one."""
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        near = near.unionByName(near.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    joined = near.join(least, "node")
    moved = joined.filter(F.col("other") > F.col("node")) if larger else joined
    linked = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root (the component's smallest node) for every node of `edges` (a, b).

    Alternates between linking larger and smaller neighbours to the smallest
    one until every node hangs on its root.  No step has more edges than nodes
    and edges before it, and a node with very many edges is a split join.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        edges = written(_star(_star(edges, larger=True), larger=False), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
