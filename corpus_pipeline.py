"""Turns raw documents into training shards, one written table per stage:
readable text only, one document of each group of near copies, nothing from the
benchmark, sources mixed to their weights, near-equal shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import decontamination, language_id, near_duplicates, sharding, source_mix
from chorus.llm.tables import load, written


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`: the same for copies of a document only, also where ids are missing or repeat."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))


def _by_row(docs: DataFrame) -> DataFrame:
    """`docs` for an operator, with `_row` in place of doc_id."""
    return _keyed(docs).withColumn("doc_id", F.col("_row")).drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: null texts and texts without a letter."""
    known = language_id.identify(docs, language_id.fit(docs))
    return known.filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    found = near_duplicates.near_duplicates(_by_row(docs))
    first = found.filter("doc_id = class_id").select(F.col("doc_id").alias("_row"))
    return _keyed(docs).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    found = decontamination.leaks(_by_row(docs), load(spark, sf_dir, "benchmark"))
    return _keyed(docs).join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents so that each source meets its target
    weight to one document.  Documents without words add nothing to a mix and go."""
    copies = source_mix.whole_copies(source_mix.mix_sources(_by_row(docs)))
    times = copies.groupBy(F.col("doc_id").alias("_row")).agg(F.sum("copies").cast("int").alias("_times")).filter("_times > 0")
    once = _keyed(docs).dropDuplicates(["_row"])
    return once.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the number of their shard, of 16 with near-equal bytes."""
    placed = sharding.kd_shards(_by_row(docs), shards=16)
    shards = placed.groupBy(F.col("doc_id").alias("_row")).agg(F.min("shard").alias("shard"))
    return _keyed(docs).join(shards, "_row").select(*docs.columns, "shard")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
