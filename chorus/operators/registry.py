"""The community registry and per-community inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_communities(registry: DataFrame, comments: DataFrame) -> DataFrame:
    """The registry updated with every community of the comment store.

    Names are the same community when equal lower-cased.  A registered
    spelling wins (the smallest if several), else the smallest comment
    spelling.  Registered communities without comments stay.
    """
    registered = (registry.where(F.col("subreddit").isNotNull())
                  .select("subreddit", F.lit(0).alias("_source")))
    seen = comments.select("subreddit").distinct().select("subreddit", F.lit(1).alias("_source"))
    both = registered.unionByName(seen).withColumn("_key", F.lower("subreddit"))
    best = both.groupBy("_key").agg(F.min(F.struct("_source", "subreddit")).alias("b"))
    return best.select(F.col("b.subreddit").alias("subreddit"))


def union_communities(inputs: Mapping[str, DataFrame], label: str = "subreddit",
                      columns: list[str] | None = None) -> DataFrame:
    """Bag union of per-community inputs, each row labelled with its community.

    Every row stays, repeats included.  `columns` fixes the output order
    (default: the label first, then the first input's columns).
    """
    if not inputs:
        raise ValueError("no inputs to combine")
    parts = [df.withColumn(label, F.lit(name)) for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if columns is not None:
        out = out.select(*columns)
    return out
