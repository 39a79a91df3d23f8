"""Stores: tables that grow by appends, partitioned by creation date.

A store is read as the union of its locations, so an existing snapshot (for
example a table written by another system) and the folder new rows go to can
form one logical table.  Appends assume one writer per store at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus import schemas
from chorus.functions.time import wall_date


def exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def finished(spark: SparkSession, location: str) -> bool:
    """Whether a table was written to its end."""
    return exists(spark, f"{location}/_SUCCESS")


@dataclass
class Store:
    """A stored table: `location` receives appends; `snapshots` are read along with it.

    With `partition_by_date` new rows go to `created_date` folders; without it
    they are written clustered by `cluster_by` (for example the user key of a
    history, whose rows span years), so each append writes few files and
    Parquet statistics still let lookups skip row groups.
    """

    schema: T.StructType
    location: str
    snapshots: list[str] = field(default_factory=list)
    partition_by_date: bool = True
    cluster_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows in the table layout; empty when nothing is stored yet.
        A snapshot that does not exist is an error: its rows would count as new."""
        return self._read(spark, False)

    def read_partitioned(self, spark: SparkSession) -> DataFrame:
        """The stored rows of the append folder with their `created_date`, so
        that date filters prune folders.  Snapshots are not included."""
        if not self.partition_by_date:
            raise ValueError("store is not partitioned by date")
        return Store(self.schema, self.location)._read(spark, True)

    def _read(self, spark: SparkSession, keep_date: bool) -> DataFrame:
        cols = [F.col(f.name) for f in self.schema.fields]
        if keep_date:
            cols.append(F.col(schemas.PARTITION_COLUMN))
        parts = [spark.read.schema(self.schema).parquet(p).select(*cols)
                 for p in self.snapshots]
        if exists(spark, self.location):
            layout = self.schema
            if self.partition_by_date:
                layout = T.StructType(list(self.schema.fields)
                                      + [T.StructField(schemas.PARTITION_COLUMN, T.DateType(), True)])
            parts.append(spark.read.schema(layout).parquet(self.location).select(*cols))
        if not parts:
            empty = self.schema
            if keep_date:
                empty = T.StructType(list(self.schema.fields)
                                     + [T.StructField(schemas.PARTITION_COLUMN, T.DateType(), True)])
            return spark.createDataFrame([], empty)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_appended(self, spark: SparkSession) -> DataFrame:
        """Only the rows appended to `location`; empty when none were."""
        return Store(self.schema, self.location).read(spark)

    def append(self, df: DataFrame) -> None:
        """Append rows, partitioned by the UTC date of `created_utc` or clustered."""
        if self.partition_by_date:
            append_partitioned(df, self.location)
        else:
            append_clustered(df, self.location, self.cluster_by)


def append_partitioned(df: DataFrame, location: str, ts_col: str = "created_utc") -> None:
    """Append rows to a Parquet table partitioned by the UTC creation date.

    Rebalancing gathers each date's rows in few files, and splits a date that
    holds most of the rows over many tasks.
    """
    out = df.withColumn(schemas.PARTITION_COLUMN, wall_date(ts_col)).hint("rebalance", F.col(schemas.PARTITION_COLUMN))
    out.write.mode("append").partitionBy(schemas.PARTITION_COLUMN).parquet(location)


def append_clustered(df: DataFrame, location: str, cluster_by: tuple[str, ...] = ()) -> None:
    """Append rows without partition folders, range-partitioned and sorted by
    `cluster_by`, so that statistics let a look-up skip most row groups."""
    keys = [F.lower(F.col(c)) if c == "author" else F.col(c) for c in cluster_by] or [F.col("id")]
    df.repartitionByRange(*keys, F.col("id")).sortWithinPartitions(*keys).write.mode("append").parquet(location)


def write_table(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table to a new folder (an existing one is an error unless `mode` says otherwise)."""
    df.write.mode(mode).parquet(location)
