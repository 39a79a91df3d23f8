"""Readers for stored tables and landed record files, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus import schemas

STORED = {
    "comments": schemas.COMMENTS,
    "user_comments": schemas.USER_COMMENTS,
    "submissions": schemas.SUBMISSIONS,
    "communities": schemas.COMMUNITIES,
}
LANDED = {
    "raw_comments": schemas.RAW_COMMENT,
    "raw_history": schemas.RAW_COMMENT,
    "raw_submissions": schemas.RAW_SUBMISSION,
    "threads": schemas.THREADS,
    "tweets": schemas.TWEETS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan a stored table.  With a schema, only its columns are read, in its order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(location)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def read_records(spark: SparkSession, location: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read landed records (Parquet or JSON lines) with their declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(location)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` of a folder of Parquet tables with its declared schema."""
    schema = STORED.get(name) or LANDED.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    return read_table(spark, table_path(tables_dir, name), schema)


def read_comments(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Landed comment records."""
    return read_records(spark, location, schemas.RAW_COMMENT, fmt)


def read_history(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Landed user-history records (the comment record layout)."""
    return read_records(spark, location, schemas.RAW_COMMENT, fmt)


def read_submissions(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Landed submission records."""
    return read_records(spark, location, schemas.RAW_SUBMISSION, fmt)


def read_threads(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Fetched comment trees, one record per submission."""
    return read_records(spark, location, schemas.THREADS, fmt)


_RETWEET = schemas.TWEETS["retweeted_status"].dataType
_TWEET_JSON = T.StructType(
    [f for f in schemas.TWEETS.fields if f.name not in ("created_at", "retweeted_status")]
    + [T.StructField("retweeted_status", T.StructType(
        [*_RETWEET.fields, T.StructField("user", _RETWEET["author"].dataType, True)]), True)]
    + [T.StructField("created_at", T.StringType(), True),
       T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType(), True)]), True)]
)


def read_tweets(spark: SparkSession, location: str, users: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Timeline messages, optionally only those of the given screen names.

    JSON input may use the service's own layout, where the author is `user`, also that of a retweeted message,
    and `created_at` is text such as 'Wed Oct 10 20:19:24 +0000 2018'.
    """
    if fmt == "json":
        raw = spark.read.schema(_TWEET_JSON).json(location)
        # Spark does not parse weekday names, so the leading weekday is dropped.
        without_weekday = F.regexp_replace(F.col("created_at"), r"^[A-Za-z]{3} ", "")
        created = F.coalesce(
            F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy")),
            F.try_to_timestamp(F.col("created_at")),
        )
        retweet = F.col("retweeted_status")
        original = F.when(retweet.isNotNull(), F.struct(
            F.coalesce(retweet["author"], retweet["user"]).alias("author"))).alias("retweeted_status")
        df = raw.select(
            "id",
            F.coalesce(F.col("author"), F.col("user")).alias("author"),
            created.alias("created_at"),
            *[original if f.name == "retweeted_status" else F.col(f.name)
              for f in schemas.TWEETS.fields if f.name not in ("id", "author", "created_at")],
        )
    else:
        df = read_records(spark, location, schemas.TWEETS, fmt)
    if users:
        df = df.where(F.col("author.screen_name").isin(list(users)))
    return df


def read_community_tables(spark: SparkSession, url: str, tables: dict[str, str],
                          properties: dict[str, str] | None = None, num_partitions: int | None = None,
                          partition_bounds: tuple[str, str] | None = None) -> DataFrame:
    """Comments kept as one database table per community, read over JDBC as one set.

    `tables` maps each community name to its table.  Each table is read in
    the stored comment layout and labelled with its community.  With
    `num_partitions` and `partition_bounds` (low and high `created_utc` text), every
    table is read in that many ranges in parallel instead of through one connection.
    """
    from chorus.operators.registry import union_communities

    props = dict(properties or {})
    columns = [f.name for f in schemas.COMMENTS.fields if f.name != "subreddit"]
    inputs = {}
    for community, table in tables.items():
        if num_partitions and partition_bounds:
            df = spark.read.jdbc(url, table, column="created_utc", lowerBound=partition_bounds[0],
                                 upperBound=partition_bounds[1], numPartitions=num_partitions, properties=props)
        else:
            df = spark.read.jdbc(url, table, properties=props)
        inputs[community] = df.select(*[F.col(c).cast(schemas.COMMENTS[c].dataType) for c in columns])
    return union_communities(inputs, columns=[f.name for f in schemas.COMMENTS.fields])
