"""A Merkle manifest of a dataset, and the check of documents against it.

`build` turns every document into a leaf digest and folds runs of `FANOUT`
digests into their parent, source by source and then over the sources, until one
root is left.  Every node is a stored row that names its parent and holds its
children's digests.  `check` takes documents as they are now: a recursive query
climbs from each document's leaf, appends the siblings it passes and folds the
document's present digest, so only an unchanged document reaches the root.

Leaves ascend by doc_id within a source; null ids come first, and rows that repeat
an id stand in the order of their digests.  A null source is a source of its own.
A document that is not in the manifest has no root to reach: its proof is null.
Columns other than doc_id, source, lang, n_chars and text take no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import in_order, written

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_CHARS = 64
# A node is stored once for each block of so many leaves below it, so that no row is met by more climbers.
LEAVES_A_PART = 4_096
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
NODE_COLUMNS = ("node", "parent", "place", "part", "digest", "children", "is_subroot", "source", "doc_id", "copy")


def leaf_digest(*fields: str) -> Column:
    """SHA-256 of the fields, each as its byte count, a colon and its value, or `-` if null."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(f)), F.lit(":"), value(f)), F.lit("-")) for f in fields]), 256)


def with_copy(rows: DataFrame) -> DataFrame:
    """`rows` (source, doc_id, digest) with their `number`, and the `copy` they are of their source and id."""
    numbered = written(in_order(rows, "source", "doc_id", "digest"), "numbered")
    firsts = numbered.groupBy(F.col("source").alias("_source"), F.col("doc_id").alias("_id")).agg(F.min("number").alias("_first"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return numbered.join(firsts, same).withColumn("copy", F.col("number") - F.col("_first")).drop("_source", "_id", "_first")


def _levels(level: DataFrame, fanout: int) -> list[DataFrame]:
    """The level (start, place, width, first, last, digest, children) and all above it, up to one node a tree."""
    levels = [written(level, "tree-level")]
    while levels[-1].filter("width > 1").limit(1).count():
        run = F.floor(F.col("place") / fanout).alias("place")
        above = (levels[-1].filter("width > 1").groupBy("start", run, F.ceil(F.col("width") / fanout).alias("width"))
                 .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                      F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]), "").alias("children")))
        levels.append(written(above.withColumn("digest", F.sha2("children", 256)).select(level.columns), "tree-level"))
    return levels


def _linked(levels: list[DataFrame], fanout: int) -> DataFrame:
    """All nodes of the levels with their own and their parent's number."""
    node = lambda place, height: (F.col("start") + place) * 64 + height
    return reduce(DataFrame.unionByName, [
        level.withColumn("height", F.lit(height)).withColumn("node", node(F.col("place"), height))
        .withColumn("parent", F.when(F.col("width") > 1, node(F.floor(F.col("place") / fanout), height + 1))) for height, level in enumerate(levels)])


def build(docs: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The manifest's nodes, see `NODE_COLUMNS`: a leaf a document, then their
    parents up to the root, whose parent is null.

    `place` counts from 0 among the parent's children, whose digests `children`
    joins.  An inner node is stored in each `part` of the leaves below it.
    """
    leaves = written(with_copy(docs.select("source", "doc_id", leaf_digest(*FIELDS).alias("digest"))), "leaves")
    sources = in_order(leaves.groupBy("source").agg(F.min("number").alias("start"), F.count("*").alias("width")), "source")
    sources = written(sources.withColumnRenamed("number", "tree").withColumnRenamed("source", "_source"), "sources")
    n_leaves, n_sources = leaves.count(), sources.count()
    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "start", (F.col("number") - F.col("start")).alias("place"), "width", F.col("number").alias("first"), F.col("number").alias("last"),
        "digest", F.lit(None).cast("string").alias("children"))
    trees = _linked(_levels(placed, fanout), fanout)
    # The sources' roots are the leaves of one more tree, numbered after all documents.
    roots = (trees.filter("parent is null").join(sources.select("start", "tree"), "start")
             .select(F.lit(n_leaves).cast("long").alias("start"), F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("width"),
                     "first", "last", "digest", "children"))
    top = _linked(_levels(roots, fanout), fanout).withColumn("is_subroot", F.lit(False))
    joined = top.filter("height = 0").select(F.col("first").alias("_first"), F.col("parent").alias("_above"), F.col("place").alias("_place"))
    is_root = F.col("parent").isNull()
    trees = (trees.withColumn("is_subroot", is_root).join(joined, is_root & (F.col("first") == F.col("_first")), "left")
             .withColumn("parent", F.coalesce("parent", "_above")).withColumn("place", F.coalesce("_place", "place")).drop("_first", "_above", "_place"))
    nodes = trees.unionByName(top.filter("height > 0")).join(
        leaves.select(F.col("number").alias("_number"), "source", "doc_id", "copy"), F.col("children").isNull() & (F.col("first") == F.col("_number")), "left")
    parts = F.explode(F.sequence(F.floor(F.col("first") / LEAVES_A_PART), F.floor(F.col("last") / LEAVES_A_PART)))
    return written(nodes.withColumn("part", parts).withColumn("place", (F.col("place") % fanout).cast("int")).select(*NODE_COLUMNS), "manifest")


CLIMB = """
    WITH RECURSIVE climb(leaf, node, parent, place, part, folded, path) AS (
        SELECT node, node, parent, place, part, present, cast(array() AS array<struct<node: bigint, place: int>>) FROM {leaves}
        UNION ALL
        SELECT c.leaf, n.node, n.parent, n.place, c.part, sha2(overlay(n.children PLACING c.folded FROM c.place * {digest_chars} + 1), 256),
               array_append(c.path, named_struct('node', n.node, 'place', c.place))
        FROM climb c JOIN {nodes} n ON n.node = c.parent AND n.part = c.part)
    SELECT leaf, part, folded, path FROM climb WHERE parent IS NULL"""


def _climbed(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """The digest that each leaf's present one folds to, and the nodes passed with the climber's place in each."""
    spark = nodes.sparkSession
    limit = spark.conf.get(ROW_LIMIT, None)
    # Every document climbs; Spark's default ends a recursion at a million rows.
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return written(spark.sql(CLIMB, leaves=leaves, nodes=nodes, digest_chars=DIGEST_CHARS), "climbed")
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)


def check(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, source, leaf, subroot, root, proof_sha256, folded_root, verified of every document.

    leaf, subroot, root and the proof, a digest of all siblings from the leaf up,
    are the manifest's; folded_root is what the document's present text leads to.
    """
    present = with_copy(docs.select("source", "doc_id", leaf_digest(*FIELDS).alias("digest"))).select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("digest").alias("present"))
    known = nodes.filter("children is null")
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    matched = written(present.join(known, same, "left"), "matched")
    inner = nodes.filter("children is not null").select("node", "parent", "place", "part", "digest", "children", "is_subroot")
    climbed = _climbed(matched.filter("node is not null").select("node", "parent", "place", "part", "present"), inner)

    # Leaves with the same parent pass the same nodes above it: their siblings are gathered once for all.
    sibling = lambda place: F.overlay("children", F.lit(""), place * DIGEST_CHARS + 1, F.lit(DIGEST_CHARS))
    runs = climbed.filter(F.size("path") > 0).groupBy(F.col("path")[0]["node"].alias("run"), "part").agg(F.first("path").alias("path"))
    steps = runs.select("run", "part", F.posexplode("path").alias("step", "at")).select("run", "part", "step", F.col("at.node").alias("node"), F.col("at.place").alias("at_place"))
    step = F.struct("step", F.when(F.col("step") > 0, sibling(F.col("at_place"))).otherwise(F.col("children")).alias("siblings"))
    gathered = steps.join(inner.drop("place", "parent"), ["node", "part"]).groupBy("run", "part").agg(
        F.array_sort(F.collect_list(step)).alias("steps"), F.max(F.when(F.col("is_subroot"), F.col("digest"))).alias("subroot"),
        F.max_by("digest", "step").alias("root"))
    proofs = gathered.select("run", "part", F.col("steps")[0]["siblings"].alias("children"), "subroot", "root",
                             F.array_join(F.transform(F.slice("steps", 2, F.greatest(F.size("steps") - 1, F.lit(0))), lambda s: s["siblings"]), "").alias("above"))
    found = (climbed.select("leaf", "part", "folded", F.get("path", F.lit(0))["node"].alias("run"), F.get("path", F.lit(0))["place"].alias("at_place"))
             .join(proofs, ["run", "part"], "left")
             .select("leaf", "folded", "subroot", "root", F.sha2(F.concat(F.coalesce(sibling(F.col("at_place")), F.lit("")), F.coalesce("above", F.lit(""))), 256).alias("proof_sha256")))
    rows = matched.select(F.col("_id").alias("doc_id"), F.col("_source").alias("source"), F.col("node").alias("leaf_node"), F.col("digest").alias("leaf"))
    return (rows.join(found.withColumnRenamed("leaf", "leaf_node"), "leaf_node", "left")
            .select("doc_id", "source", "leaf", F.coalesce("subroot", "leaf").alias("subroot"), F.coalesce("root", "leaf").alias("root"),
                    "proof_sha256", F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == F.coalesce("root", "leaf"), F.lit(False)).alias("verified")))
