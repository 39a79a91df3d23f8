"""Helpers shared by the corpus operators: written steps, sizes and numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.session import run_folder

# The six ASCII characters that separate words and pad lines.
BLANKS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def written(frame: DataFrame, name: str) -> DataFrame:
    """`frame` as a Parquet table in the shared checkpoint folder: later steps
    read it back, so a lost executor never repeats what led to it."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def digest(*parts: Column | str) -> list[Column]:
    """Two 64-bit hashes that together identify a value (128 bits)."""
    return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; all other characters as they are."""
    return F.translate(text, UPPER, LOWER)


def numbered(frame: DataFrame, group: str, order: str, slot: str, rows_per_part: int = 20_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is dealt over parts of about `rows_per_part` rows by a hash of
    `order`; each part is numbered by itself and starts where the parts before
    it end, so no task ever holds a whole group.  Reruns agree as far as
    `order` tells rows apart.
    """
    parts = max(1, -(-frame.count() // rows_per_part))
    dealt = frame.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    starts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(group, "_part").orderBy(order)
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(starts.drop("_n"), [group, "_part"])
            .withColumn(slot, (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_part", "_row", "_start"))


# monotonically_increasing_id holds the partition above these bits, and the row within it below.
_ROW_BITS = 33


def _ranged(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` range-sorted into a written table, with their place in it as `_at`."""
    rows = written(rows, "unordered")  # finding the ranges reads all rows once more
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` numbered from 0 without gaps in `number`, by a range sort that no task holds alone."""
    ranged, partition = _ranged(rows, *order), F.shiftright("_at", _ROW_BITS)
    # One row a partition.
    sizes = sorted((r["partition"], r["n"]) for r in ranged.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).collect())
    starts, total = [], 0
    for number, n in sizes:
        starts.append((number, total))
        total += n
    before = F.broadcast(rows.sparkSession.createDataFrame(starts, "_partition long, _before long"))
    return (ranged.join(before, partition == F.col("_partition"))
            .withColumn("number", F.col("_before") + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)).drop("_at", "_partition", "_before"))


def running_total(rows: DataFrame, value: str, group: str, *order: str) -> DataFrame:
    """`rows` with `before`: the sum of `value` over the earlier rows of their group.  A large group is many parts."""
    ranged = _ranged(rows, group, *order).withColumn("_part", F.shiftright("_at", _ROW_BITS))
    earlier = lambda by, at: F.coalesce(F.sum(value).over(Window.partitionBy(*by).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    parts = ranged.groupBy(group, "_part").agg(F.sum(value).alias(value)).withColumn("_start", earlier([group], "_part"))
    starts = parts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), "_start")
    return (ranged.withColumn("_within", earlier([group, "_part"], "_at"))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn("before", F.col("_start") + F.col("_within")).drop("_at", "_part", "_within", "_group", "_of", "_start"))
