"""Removes lines that many documents share, keeping one copy of each.

The lines' hashes are range-partitioned by (hash, document) and sorted by
position, so each document's first occurrence of a line streams past once and
even a line that a third of all documents hold is spread over many tasks.
Only hashes and positions move; the answer per document is a bitmap of the
lines to drop, of which only the 64-line words with a dropped line are kept.

Null and empty texts are one empty line.  Rows that repeat an id, or have none, are documents of
their own if their texts differ; copies of a row count as one.  A line stays in the greatest id
that holds it, and in one of its texts if several do; a null id comes before all others.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.tables import BLANKS, ascii_lower, digest, written

WORD_BITS = 64
# Lines that hold more than one in so many of all lines are joined by broadcast: there are fewer than this.
HOT_LINES = 10_000


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """One row per document that loses lines: doc_id, text_hash, dropped (array of
    {word, bits}: bit b of word w stands for line 64 * w + b).

    Lines compare without surrounding blanks and regardless of ASCII case.  A
    line of at least `min_chars` characters that `min_documents` documents
    hold stays only in the greatest of their ids.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))).alias("line", "raw"))
    keyed = lines.withColumn("key", ascii_lower(F.btrim("raw", F.lit(BLANKS)))).filter(F.length("key") >= min_chars)
    first, second = digest("key")
    # Written once: the texts are not split again to find the ranges.
    hashed = written(keyed.select(first.alias("h1"), second.alias("h2"), "doc_id", "text_hash", "line"), "lines")
    document = ["h1", "h2", "doc_id", "text_hash"]
    ranged = hashed.repartitionByRange(*document).sortWithinPartitions(*document, "line")
    occurrence = F.row_number().over(Window.partitionBy(*document).orderBy("line"))
    keepers = written(ranged.withColumn("occurrence", occurrence).filter("occurrence = 1")
                      .groupBy("h1", "h2").agg(F.count("*").alias("holders"), F.max(F.struct("doc_id", "text_hash")).alias("keeper"))
                      .filter(F.col("holders") >= min_documents), "keepers")
    is_hot = F.col("holders") > hashed.count() / HOT_LINES
    hot = F.broadcast(keepers.filter(is_hot))
    rest = hashed.join(hot.select("h1", "h2"), ["h1", "h2"], "left_anti").join(keepers.filter(~is_hot), ["h1", "h2"])
    dropped = hashed.join(hot, ["h1", "h2"]).unionByName(rest).filter(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("keeper")))
    words = (dropped.groupBy("doc_id", "text_hash", F.floor(F.col("line") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD_BITS})")).alias("bits")))
    return words.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`docs` with the columns n_lines and n_dropped, and `text` without the dropped lines."""
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.map_from_entries("dropped").alias("_map"),
                           F.element_at("dropped", -1)["word"].alias("_last"))
    # One dense array per document makes the look-up of a line constant-time.
    dense = marks.select("_id", "_hash", F.transform(
        F.sequence(F.lit(0), "_last"), lambda w: F.coalesce(F.col("_map")[w], F.lit(0).cast("long"))).alias("_bits"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(dense, same, "left").withColumn("_lines", text_lines(F.col("text")))
    kept = F.expr(f"filter(_lines, (x, i) -> coalesce(getbit(get(_bits, cast(i div {WORD_BITS} as int)), "
                  f"i % {WORD_BITS}), 0) = 0)")
    kept = F.when(F.col("_bits").isNull(), F.col("_lines")).otherwise(kept)
    return (joined.withColumn("_kept", kept)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
            .withColumn("text", F.array_join("_kept", "\n"))
            .drop("_id", "_hash", "_bits", "_lines", "_kept"))
