"""Cuts a corpus into shards of near-equal bytes with a k-d tree over metadata.

Points are distinct texts, weighted by the bytes of all their copies, so equal
texts always share a shard.  Each node is split along the dimension in which
its points spread widest, at the weighted median, or at the fitting fraction
where the number of shards is odd.  Medians are found by summing bytes over
4,096 equal cells and again inside the cell that holds the median: each step is
one aggregation for all nodes of a level, and the driver only sees one row for
each node.

A null text has no bytes.  Null metadata sorts lowest.  Rows that repeat a
doc_id are rows of their own.  An empty table gives an empty result.  A text
whose copies outweigh a whole shard makes that shard larger, as it is not cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.tables import digest, numbered, written

# A coordinate is 16 bits of position and 20 bits of text hash, which tells
# texts with equal metadata apart; three steps of 12 bits find a cut exactly.
PLACE_BITS, HASH_BITS, STEP_BITS = 16, 20, 12
BITS = PLACE_BITS + HASH_BITS


def metadata_dimensions() -> dict[str, Column]:
    """Length, source and language of a document as numbers."""
    code = lambda name: F.crc32(F.coalesce(name, F.lit("")).cast("binary")).cast("double")
    return {"length": F.log1p("size").cast("double"), "source": code("source"), "lang": code("lang")}


def _points(texts: DataFrame, names: list[str]) -> DataFrame:
    """One row per distinct text: bytes of all copies and a BITS-wide coordinate per dimension."""
    points = texts.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"), *[F.min(n).alias(n) for n in names])
    ends = points.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    hashed = F.shiftrightunsigned(F.col("h2"), 64 - HASH_BITS)
    top = (1 << PLACE_BITS) - 1
    for n in names:
        low, high = ends[f"min_{n}"], ends[f"max_{n}"]
        scale = top / (high - low) if low is not None and high > low else 0.0
        place = F.round((F.col(n) - F.lit(low or 0.0)) * scale).cast("long")
        points = points.withColumn(n, place * (1 << HASH_BITS) + hashed)
    return points


def _cuts(points: DataFrame, names: list[str], leaves: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each open node its widest dimension and the last coordinate that goes left."""
    spans = points.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[
        (F.max(n) - F.min(n)).alias(n) for n in names]).collect()
    widest = {r["node"]: max(names, key=lambda n: r[n]) for r in spans}
    goal = {r["node"]: r["bytes"] * (leaves[r["node"]] // 2) / leaves[r["node"]] for r in spans}
    low, before = dict.fromkeys(widest, 0), dict.fromkeys(widest, 0)
    spark = points.sparkSession
    for step in range(BITS // STEP_BITS):
        shift = BITS - STEP_BITS * (step + 1)
        nodes = spark.createDataFrame([(n, widest[n], low[n], before[n], goal[n]) for n in widest],
                                      "node long, axis string, low long, before long, goal double")
        at = F.coalesce(*[F.when(F.col("axis") == n, F.col(n)) for n in names]) - F.col("low")
        cells = (points.join(nodes, "node").withColumn("cell", F.shiftright(at, shift))
                 .filter(F.col("cell").between(0, (1 << STEP_BITS) - 1))
                 .groupBy("node", "cell").agg(F.sum("bytes").alias("bytes"), F.first("before").alias("before"), F.first("goal").alias("goal"))
                 .withColumn("here", F.col("before") + F.sum("bytes").over(Window.partitionBy("node").orderBy("cell"))))
        # The cell in which the goal lies: the first that reaches it, or else the last.
        found = F.struct("cell", "here", "bytes")
        reached = cells.groupBy("node").agg(F.coalesce(F.min(F.when(F.col("here") >= F.col("goal"), found)), F.max(found)).alias("found"))
        for node, (cell, here, size) in reached.collect():
            before[node] = here - size
            low[node] += cell << shift
            # At the last step, cut on the cell's nearer side.
            if shift == 0 and here - goal[node] > goal[node] - before[node]:
                low[node] -= 1
    return {n: (widest[n], low[n]) for n in widest}


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              dimensions: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot for every row of `docs`.

    `size` is the text's UTF-8 bytes plus 1.  Give the number of `shards`, or
    `target_bytes` to have as many as keep a shard near that size.
    `dimensions` are numeric expressions over the columns of `docs` and `size`.
    """
    dimensions = dimensions or metadata_dimensions()
    names = [f"axis_{n}" for n in dimensions]
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second = digest(text)
    sized = docs.withColumn("size", F.octet_length(text).cast("long") + 1)
    texts = written(sized.select("doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), first.alias("h1"), second.alias("h2"),
                                 *[F.coalesce(x, F.lit(0.0)).cast("double").alias(n) for n, x in zip(names, dimensions.values())]),
                    "shard-texts")
    if shards is None:
        total = texts.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    points = written(_points(texts, names).withColumn("node", F.lit(1).cast("long")), "shard-points")
    leaves, first_shard = {1: shards}, {1: 0}
    while any(n > 1 for n in leaves.values()):
        open_nodes = {n: k for n, k in leaves.items() if k > 1}
        cuts = _cuts(points.join(points.sparkSession.createDataFrame([(n,) for n in open_nodes], "node long"), "node"), names, open_nodes)
        for node, k in open_nodes.items():
            del leaves[node]
            start = first_shard.pop(node)
            leaves |= {2 * node: k // 2, 2 * node + 1: k - k // 2}
            first_shard |= {2 * node: start, 2 * node + 1: start + k // 2}
        if not cuts:
            break
        table = points.sparkSession.createDataFrame([(n, *c) for n, c in cuts.items()], "node long, axis string, cut long")
        at = F.coalesce(*[F.when(F.col("axis") == n, F.col(n)) for n in names])
        side = F.when(F.col("axis").isNull(), F.col("node")).otherwise(2 * F.col("node") + (at > F.col("cut")).cast("long"))
        points = written(points.join(table, "node", "left").withColumn("node", side).drop("axis", "cut"), "shard-points")
    numbers = points.sparkSession.createDataFrame(list(first_shard.items()), "node long, shard int")
    placed = texts.select("doc_id", "size", "text_crc32", "h1", "h2").join(
        points.select("h1", "h2", "node").join(numbers, "node").drop("node"), ["h1", "h2"])
    return numbered(written(placed.drop("h1", "h2"), "shard-members"), "shard", "doc_id", "slot")
