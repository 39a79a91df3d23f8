"""Mixes sources to target weights in whole blocks of equal size.

Targets: the sources share `share` times the corpus' words by weight; a source
gives at most `max_repeat` times what it holds, and what it can't give is
shared among the others by weight until none is above its limit.

Quotas: the targets are turned into whole blocks by Sainte-Lague apportionment
(block after block goes to the highest quotient target / (2 * blocks + 1)) over
shards, which are hashed parts of a source, so a source with a third of all
rows is many small shards.  Blocks that every divisor in reach grants are
granted at once; only the last one or two of a shard are contested by quotient.

Choice: the documents of a shard stand in seeded order on one line of words,
cut into blocks; the quota's blocks are picked at even steps from a seeded
start.  A document gives the words that lie in picked blocks, so only those at
a block's edge give a part.  Reruns agree.

Null texts have no words and are never taken.  A null source is a source of its
own.  Rows that repeat a doc_id are documents of their own.  A corpus without
words gets targets of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.tables import WORD_PATTERN, running_total, written

BLOCKS_PER_SHARD = 500


def source_targets(sources: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """`sources` (source, weight, source_size) with `target`.

    Sharing out is filling vessels to one level: with sources in order of
    limit / weight, the first ones are full and the rest stand at the level
    that uses up the total.  There is one row per source.
    """
    everything = Window.partitionBy()
    ranked = everything.orderBy(F.col("_limit") / F.col("weight"), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    levels = (sources.withColumn("_limit", max_repeat * F.col("source_size"))
              .withColumn("_total", share * F.sum("source_size").over(everything))
              .withColumn("_full", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
              .withColumn("_open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
              # The level settles at the first source that it does not fill; later ones only read lower.
              .withColumn("_settled", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level")))
                          .over(everything)))
    target = F.least("_limit", F.coalesce(F.col("_settled") * F.col("weight"), F.col("_limit")))
    return levels.withColumn("target", target).select(*sources.columns, "target")


def block_quotas(shards: DataFrame, n_shards: int, total: float, block: int) -> DataFrame:
    """`shards` (.., wanted) with `blocks`: total / block blocks by highest quotients.

    Rounding n shards moves the sum by at most n / 2 blocks, which bounds the
    divisor; blocks inside the bounds are certain.
    """
    seats = round(total / block)
    low, high = total / (seats + n_shards / 2 + 1), total / max(seats - n_shards / 2 - 1, 0.5)
    certain = F.floor(F.col("wanted") / high + 0.5)
    possible = F.floor(F.col("wanted") / low + 0.5)
    start = shards.withColumn("_certain", certain.cast("long")).withColumn("_possible", possible.cast("long"))
    left = seats - (start.agg(F.sum("_certain")).first()[0] or 0)
    contested = (start.filter("_possible > _certain")
                 .withColumn("_seat", F.explode(F.sequence("_certain", F.col("_possible") - 1)))
                 .orderBy((F.col("wanted") / (2 * F.col("_seat") + 1)).desc(), "source", "shard").limit(max(left, 0))
                 .groupBy("source", "shard").agg(F.count("*").alias("_won"))
                 .withColumnRenamed("source", "_source").withColumnRenamed("shard", "_shard"))
    return (start.join(contested, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
            .withColumn("blocks", F.col("_certain") + F.coalesce("_won", F.lit(0)))
            .drop("_certain", "_possible", "_won", "_source", "_shard"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeat: float = 2.0,
                seed: int = 0, rows_per_shard: int = 20_000) -> DataFrame:
    """doc_id, source, size, source_size, target, taken for every row of `docs`.

    Sources in order of code points (null last) weigh `weights`, repeating.
    `taken` counts words, repeats included.
    """
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", F.col("text")).alias("_order"))
    sized = written(sized, "source-mix")
    n_rows = sized.count()
    per_source = max(1, -(-n_rows // rows_per_shard))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("_order"), F.lit(per_source)).cast("int"))
    shards = written(sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")), "source-mix-shards")
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")).withColumn("_place", place)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))))
    targets = source_targets(sources.drop("_place"), share, max_repeat).withColumnRenamed("source", "_source")
    wanted = written(
        shards.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
        .withColumn("wanted", F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size"))
                    .otherwise(F.lit(0.0))), "source-mix-targets")
    n_shards, total = wanted.agg(F.count("*"), F.sum("wanted")).first()
    block = max(1, int((total or 0) / (BLOCKS_PER_SHARD * max(n_shards, 1))))
    quotas = block_quotas(wanted, n_shards, total or 0.0, block).withColumns({
        # Whole rounds through the shard, then picked blocks for the rest.
        "_quota": F.least(F.col("blocks") * block, (max_repeat * F.col("shard_size")).cast("long"))}).withColumns({
        "_rounds": F.when(F.col("shard_size") > 0, F.expr("_quota div shard_size")).otherwise(F.lit(0)),
        "_rest": F.when(F.col("shard_size") > 0, F.expr("_quota % shard_size")).otherwise(F.lit(0))})
    quotas = quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target",
                           "shard_size", "_rounds", "_rest")
    line = Window.partitionBy("source", "shard").orderBy("_order", "doc_id", "size")
    placed = (sized.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
              .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))))
    # Of the first n whole blocks, floor(n * picked share + start) are picked.
    share_picked = F.col("_rest") / F.greatest("shard_size", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.lit(1000)) / 1000

    def picked_before(word):
        whole = F.floor(word / block)
        picked = lambda n: F.floor(n * share_picked + start)
        return picked(whole) * block + (picked(whole + 1) - picked(whole)) * (word - whole * block)

    taken = F.col("_rounds") * F.col("size") + picked_before(F.col("_end")) - picked_before(F.col("_end") - F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
                         taken.cast("long").alias("taken"))


def whole_copies(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, copies: the mix of `mix_sources` in whole documents, which may stand in it twice or not at all.

    A document's share of a copy that is rounded away goes to the next one of its source in order of size.
    Neighbours are about as long, so a source's words differ from the mix by no more than its longest document.
    """
    shares = (mixed.filter("size > 0").select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("_seeded"), (F.col("taken") / F.col("size")).alias("_share")))
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1000)) / 1000
    placed = running_total(shares, "_share", "source", "size", "_seeded").withColumn("_from", F.col("before") + start)
    return placed.select("doc_id", (F.floor(F.col("_from") + F.col("_share")) - F.floor("_from")).cast("int").alias("copies"))
