"""A catalogue of all stored ids, so that a load finds known records without reading the store.

Ids count upwards in base 36.  The catalogue keeps them in one folder for each range of
ids that differ in their last four characters only, about 1.7 million at most.
A load reads the ranges its own ids fall in: recent records touch one or two of
them, and a late record with an old id one more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.sources.stores import exists, finished

RANGE_CHARS = 4
# Ranges that are named to Spark one by one; a batch that touches more reads the whole catalogue.
MAX_NAMED_RANGES = 10_000


def id_range(c: str | Column = "id") -> Column:
    """The range an id belongs to: its length and all but its last characters."""
    text = F.col(c) if isinstance(c, str) else c
    return F.concat(F.length(text).cast("string"), F.lit("-"), F.substring(text, F.lit(1), F.greatest(F.length(text) - RANGE_CHARS, F.lit(0))))


@dataclass
class IdCatalogue:
    """One row for each stored key: `copies` stored rows carry it; `is_new` if a load added it since the catalogue was made.

    Keys are ids, or ids with further text columns, such as the user of a history.

    The catalogue at `location` consists of numbered versions; the newest finished one counts.
    A version grows by one folder a load; `compact` gathers them in the next version.
    """

    location: str
    keys: tuple[str, ...] = ("id",)

    def create(self, stored: DataFrame) -> None:
        """List all keys of a store's rows."""
        ids = stored.where(F.col("id").isNotNull()).groupBy(*self.keys).agg(F.count(F.lit(1)).alias("copies"))
        self._write_version(ids.withColumn("is_new", F.lit(False)), 0)

    def compact(self, spark: SparkSession) -> None:
        """Gather what loads have added in few sorted files.  The older version stays until its owner deletes it."""
        self._write_version(self.read(spark), self._version(spark) + 1)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._ranges(spark).drop("id_range")

    def covering(self, batch: DataFrame) -> DataFrame:
        """The catalogue's rows in the ranges that the batch's ids fall in."""
        touched = batch.where(F.col("id").isNotNull()).select(id_range().alias("r")).distinct().limit(MAX_NAMED_RANGES + 1).collect()
        rows = self._ranges(batch.sparkSession)
        return (rows.where(F.col("id_range").isin([r[0] for r in touched])) if len(touched) <= MAX_NAMED_RANGES else rows).drop("id_range")

    def add(self, keys: DataFrame, load: str) -> None:
        """List the keys that a load appended, each once.  The same load again replaces its own."""
        self._write(keys.select(*self.keys, F.lit(1).cast("long").alias("copies"), F.lit(True).alias("is_new")),
                    f"{self._folder(self._version(keys.sparkSession))}/load={load}")

    def _folder(self, version: int) -> str:
        return f"{self.location}/version-{version}"

    def _version(self, spark: SparkSession) -> int:
        version = 0
        while finished(spark, f"{self._folder(version + 1)}/load=all"):
            version += 1
        if not exists(spark, self._folder(version)):
            raise ValueError(f"no catalogue at {self.location}: create it from the store first")
        return version

    def _ranges(self, spark: SparkSession) -> DataFrame:
        columns = ", ".join(f"{k} string" for k in self.keys)
        rows = spark.read.schema(f"{columns}, copies bigint, is_new boolean, load string, id_range string").parquet(self._folder(self._version(spark)))
        return rows.drop("load")

    def _write_version(self, rows: DataFrame, version: int) -> None:
        self._write(rows, f"{self._folder(version)}/load=all")

    @staticmethod
    def _write(rows: DataFrame, folder: str) -> None:
        ranged = rows.withColumn("id_range", id_range()).hint("rebalance", F.col("id_range")).sortWithinPartitions("id_range", "id")
        ranged.write.mode("overwrite").partitionBy("id_range").parquet(folder)
