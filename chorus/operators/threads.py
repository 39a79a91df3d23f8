"""Comment trees: flattening fetched trees and walking parent links.

Spark schemas cannot recurse, so both operators iterate, one small action
per step.  Each step is written as a Parquet table in a work folder under
the session's shared checkpoint directory, which cuts the lineage (a lost
executor never replays earlier steps) and lets later reads prune columns.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus import schemas
from chorus.functions.json_trees import listing_nodes
from chorus.operators.normalize import normalize_comments
from chorus.operators.submissions import COMMENT_PREFIX, SUBMISSION_PREFIX
from chorus.session import run_folder

# Functions that run in Python workers travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DATA_FIELDS = [f.name for f in schemas.RAW_COMMENT.fields]


def _spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the shuffle partitions, so the children of
    one huge tree are parsed by many tasks at the next level."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def _written(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)


# Levels parsed per step.  One step parses a frontier's replies once with a
# schema nested this deep; only the deepest nodes keep their replies as text.
UNROLL = 8
_LEAF_REPLIES = r'"replies"\s*:\s*""'


def _node_schema(depth: int) -> T.StructType:
    """A node whose replies are parsed `depth - 1` more levels (text at depth 1)."""
    replies = T.StringType() if depth == 1 else _listing_schema(depth - 1)
    data = T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.RAW_COMMENT.fields]
                        + [T.StructField("replies", replies, True)])
    return T.StructType([T.StructField("kind", T.StringType(), True), T.StructField("data", data, True)])


def _listing_schema(depth: int) -> T.StructType:
    children = T.StructType([T.StructField("children", T.ArrayType(_node_schema(depth), True), True)])
    return T.StructType([T.StructField("kind", T.StringType(), True), T.StructField("data", children, True)])


def _flat(node: Column, keep_replies: bool) -> Column:
    replies = node["data"]["replies"] if keep_replies else F.lit(None).cast("string")
    return F.struct(node["kind"].alias("kind"), *[node["data"][c].alias(c) for c in _DATA_FIELDS],
                    replies.alias("replies"))


def _descendants(listing: Column, depth: int) -> Column:
    """All nodes `1..depth` levels below a parsed listing, as one flat array."""
    level = listing["data"]["children"]
    flats = []
    for d in range(1, depth + 1):
        deepest = d == depth
        flats.append(F.coalesce(F.transform(level, lambda n: _flat(n, deepest)),
                                F.array().cast(T.ArrayType(_FLAT_NODE))))
        if not deepest:
            below = T.ArrayType(_node_schema(depth - d))
            level = F.flatten(F.transform(level, lambda n: F.coalesce(
                n["data"]["replies"]["data"]["children"], F.array().cast(below))))
    return F.concat(*flats)


_FLAT_NODE = T.StructType([T.StructField("kind", T.StringType(), True)]
                          + [T.StructField(f.name, f.dataType, True) for f in schemas.RAW_COMMENT.fields]
                          + [T.StructField("replies", T.StringType(), True)])


# Marks a node whose replies Spark's JSON functions can't read: they stop at
# 1,000 nested brackets, about 200 levels of comments.
_UNREAD = "unread"


def _marked_unread(replies: Column) -> Column:
    fields = [(F.lit(_UNREAD) if f.name == "kind" else replies if f.name == "replies" else F.lit(None)).cast(f.dataType)
              .alias(f.name) for f in _FLAT_NODE.fields]
    return F.array(F.struct(*fields))


def _read_deep(unread: DataFrame) -> DataFrame:
    """All nodes below the replies that Spark could not read, by a parser that
    knows no depth limit.  Text that is not JSON becomes a comment without an
    id, so that a load rejects it and keeps its text."""
    numbers = {f.name for f in schemas.RAW_COMMENT.fields if isinstance(f.dataType, T.DoubleType)}

    def read(batches):
        for batch in batches:
            nodes = []
            for text in batch["replies"]:
                try:
                    nodes += listing_nodes(text, _DATA_FIELDS)
                except ValueError:
                    nodes.append({"kind": "t1", "body": text})
            frame = pd.DataFrame(nodes, columns=["kind", *_DATA_FIELDS], dtype=object)
            for name in numbers:
                frame[name] = frame[name].astype(float)
            yield frame

    columns = T.StructType([f for f in _FLAT_NODE.fields if f.name != "replies"])
    return unread.select("replies").mapInPandas(read, columns)


def tree_nodes(threads: DataFrame, work_dir: str | None = None, unroll: int = UNROLL) -> DataFrame:
    """Every node of every tree, at any depth, as (kind, data fields).

    The top nodes are written first with their replies as JSON text.  Each
    step parses the replies of the nodes that still have some, `unroll`
    levels at once, writes all nodes found, and leaves the deepest ones'
    replies as text for the next step.  Leaf replies are empty text, which
    is turned into JSON null before parsing.  Steps are written under
    `work_dir` (default: a new folder under the checkpoint directory).
    """
    spark = threads.sparkSession
    work = work_dir or run_folder(spark, "tree-levels")
    top = threads.select(F.explode("comments").alias("node")).select(
        F.col("node.kind").alias("kind"), *[F.col(f"node.data.{c}").alias(c) for c in _DATA_FIELDS],
        F.col("node.data.replies").alias("replies"))
    level = _written(_spread(top), f"{work}/step-0")
    parts, unread = [level.select("kind", *_DATA_FIELDS)], []
    step = 0
    while True:
        replies = F.col("replies")
        frontier = level.where(replies.isNotNull() & (F.trim(replies) != F.lit("")) & ~F.col("kind").eqNullSafe(_UNREAD))
        if frontier.isEmpty():
            break
        step += 1
        parsed = F.from_json(F.regexp_replace(replies, _LEAF_REPLIES, '"replies":null'), _listing_schema(unroll))
        nodes = F.when(parsed["data"]["children"].isNull(), _marked_unread(replies)).otherwise(_descendants(parsed, unroll))
        found = _spread(frontier).select(F.explode(nodes).alias("node")).select("node.*")
        level = _written(found, f"{work}/step-{step}")
        is_unread = F.col("kind").eqNullSafe(_UNREAD)
        parts.append(level.where(~is_unread).select("kind", *_DATA_FIELDS))
        unread.append(level.where(is_unread))
    parts += [_written(_read_deep(part), f"{work}/deep-{i}") for i, part in enumerate(unread) if not part.isEmpty()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_threads(threads: DataFrame, work_dir: str | None = None) -> DataFrame:
    """One normalised `comments` row per comment ('t1') node at any depth;
    'load more' stubs are dropped.  Repeated thread records repeat rows."""
    nodes = tree_nodes(threads, work_dir)
    return normalize_comments(nodes.where(F.col("kind") == F.lit("t1")).drop("kind"))


def thread_depth(comments: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Depth (0 for a top-level comment) and top-level ancestor of every distinct id.

    An id is resolved only if all its rows share one non-null parent.  A
    parent in another thread form, an unknown parent, an unresolved ancestor
    or a loop gives nulls.  Pointer jumping doubles the distance each open
    id looks ahead per step, so a chain of depth d resolves in about log2(d)
    steps; the loop stops when a step resolves nothing (only loops remain).
    Steps are written under `work_dir` (default: a new checkpoint folder).
    """
    work = work_dir or run_folder(comments.sparkSession, "tree-depth")
    per_id = comments.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("parent_id").alias("_with_parent"),
        F.min("parent_id").alias("_lo"), F.max("parent_id").alias("_hi"))
    single = (F.col("_rows") == F.col("_with_parent")) & (F.col("_lo") == F.col("_hi"))
    parent = F.col("_lo")
    is_top = single & parent.startswith(SUBMISSION_PREFIX)
    is_reply = single & parent.startswith(COMMENT_PREFIX)
    state = per_id.select(
        "id",
        F.when(is_top, F.lit("done")).when(is_reply, F.lit("open")).otherwise(F.lit("bad")).alias("status"),
        F.when(is_reply, F.substring(parent, len(COMMENT_PREFIX) + 1, 1 << 20)).alias("anc"),
        F.when(is_reply, F.lit(1)).alias("dist"),
        F.when(is_top, F.lit(0)).alias("depth"),
        F.when(is_top, F.col("id")).alias("root_id"),
    )
    state = _written(state, f"{work}/step-0")
    # Settled ids never change again, so each step rewrites only the open ids;
    # lookups read the settled parts written so far plus the open ones.
    settled = [state.where(F.col("status") != "open")]
    active = state.where(F.col("status") == "open")
    open_count = active.count()
    step_no = 0
    while open_count:
        step_no += 1
        known = settled[0]
        for part in settled[1:] + [active]:
            known = known.unionByName(part)
        target = known.select(F.col("id").alias("_tid"), F.col("status").alias("_ts"), F.col("anc").alias("_ta"),
                              F.col("dist").alias("_td"), F.col("depth").alias("_tdepth"),
                              F.col("root_id").alias("_troot"))
        step = active.join(target, active["anc"] == target["_tid"], "left")
        ts = F.col("_ts")
        stepped = step.select(
            "id",
            F.when(ts.isNull() | (ts == "bad"), F.lit("bad")).when(ts == "done", F.lit("done"))
             .otherwise(F.lit("open")).alias("status"),
            F.when(ts == "open", F.col("_ta")).alias("anc"),
            F.when(ts == "open", F.col("dist") + F.col("_td")).alias("dist"),
            F.when(ts == "done", F.col("dist") + F.col("_tdepth")).alias("depth"),
            F.when(ts == "done", F.col("_troot")).alias("root_id"),
        )
        stepped = _written(stepped, f"{work}/step-{step_no}")
        settled.append(stepped.where(F.col("status") != "open"))
        active = stepped.where(F.col("status") == "open")
        still_open = active.count()
        if still_open == open_count:
            break
        open_count = still_open
    state = active
    for part in settled:
        state = state.unionByName(part)
    return state.select("id", F.when(F.col("status") == "done", F.col("depth")).cast("int").alias("depth"),
                        F.when(F.col("status") == "done", F.col("root_id")).alias("root_id"))
