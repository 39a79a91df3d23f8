"""A live topic trend over the landed comment stream.

Exact distinct counts over an unbounded stream: the stream is first
de-duplicated on (community, bucket, id), so a redelivered record counts
once, then counted per (community, bucket).  Both steps keep their state in
the checkpoint, so a restarted query resumes with the same counts.  There
is no watermark, because late records must still count; the dedup state
grows with the number of distinct matching comments, which the RocksDB
state store provider can hold on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.text import matches_any, strip_nul
from chorus.functions.time import bucket_key, epoch_to_instant
from chorus.sources.stores import exists, finished


def stream_community_trend(raw_stream: DataFrame, terms: Sequence[str], grain: str = "hour") -> DataFrame:
    """Running (subreddit, period, n) of distinct matching records; no zero rows."""
    return count_mentions(raw_stream.withColumn("created_utc", epoch_to_instant("created_utc")), terms, grain)


def count_mentions(stream: DataFrame, terms: Sequence[str], grain: str) -> DataFrame:
    """Running (subreddit, period, n) of distinct matching comments (id, subreddit, body, created_utc)."""
    rows = stream.select("id", "subreddit", strip_nul("body").alias("body"), "created_utc")
    keyed = (rows.where(matches_any("body", terms) & F.col("created_utc").isNotNull() & F.col("id").isNotNull())
             .select("subreddit", bucket_key("created_utc", grain).alias("period"), "id"))
    return (keyed.dropDuplicates(["subreddit", "period", "id"])
            .groupBy("subreddit", "period").agg(F.count(F.lit(1)).alias("n")))


def write_trend(trend: DataFrame, location: str, checkpoint: str, available_now: bool = False,
                processing_time: str | None = None) -> StreamingQuery:
    """Publish the whole current trend after each batch as `location/batch=<id>`.

    Each batch writes its own folder; `read_trend` reads the newest one.  A
    batch replayed after a failure rewrites only its own folder.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    writer = (trend.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_changes(trend: DataFrame, location: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Keep a table of the trend current: each batch writes only the rows whose count changed.

    The table is a log with one folder a batch; `read_current` takes each row's
    newest count.  A batch replayed after a failure rewrites only its own folder.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    writer = trend.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """(subreddit, period, n) as the newest batches left them; empty before the first one."""
    if not exists(spark, location):
        return spark.createDataFrame([], "subreddit string, period string, n bigint")
    changes = spark.read.schema("subreddit string, period string, n bigint, batch bigint").parquet(location)
    return changes.groupBy("subreddit", "period").agg(F.max_by("n", "batch").alias("n"))


def read_trend(spark: SparkSession, location: str) -> DataFrame:
    """The newest published trend under `location`; empty if none was published."""
    schema = "subreddit string, period string, n bigint"
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
               if st.getPath().getName().startswith("batch=") and finished(spark, st.getPath().toString())]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{location}/batch={max(batches)}")
