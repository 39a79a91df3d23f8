"""The tweet CSV export: header row, comma separator, '"' quoting only where
needed, values written exactly (outer spaces, quotes, commas and newlines
survive), and epoch times as plain decimals such as 1483228800.0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.operators.tweets import EXPORT_COLUMNS

_CSV_OPTIONS = dict(header=True, sep=",", quote='"', escape='"',
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")


def _epoch_text(c: str) -> F.Column:
    """Seconds as '1483228800.0', or with up to six decimals when fractional."""
    col = F.col(f"`{c}`")
    micros = F.round(col * F.lit(1e6)).cast("long")
    whole = F.format_string("%d.0", (micros / F.lit(1_000_000)).cast("long"))
    exact = F.regexp_replace(micros.cast("decimal(24,0)") / F.lit(1_000_000).cast("decimal(7,0)"), "0+$", "")
    return F.when(F.pmod(micros, F.lit(1_000_000)) == 0, whole).otherwise(exact.cast("string"))


def write_tweets_csv(flat: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write flattened tweets as CSV to a new folder `location`.

    By default an existing folder is an error; pass `mode='overwrite'` to
    replace an export on purpose.
    """
    cols = [(_epoch_text(c) if c == "created_at_utc" else F.col(f"`{c}`")).alias(c) for c in EXPORT_COLUMNS]
    flat.select(*cols).write.mode(mode).options(**_CSV_OPTIONS).csv(location)


EXPORT_SCHEMA = T.StructType([
    T.StructField("author.screen_name", T.StringType()),
    T.StructField("created_at_utc", T.DoubleType()),
    T.StructField("lang", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("retweet_status.author.name", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("text", T.StringType()),
])


def read_tweets_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read an export back; multi-line quoted values are kept whole."""
    read = (spark.read.schema(EXPORT_SCHEMA).options(**_CSV_OPTIONS).option("multiLine", True)
            .option("nullValue", None).csv(location))
    # An empty field is written bare; these columns are never null.
    return read.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("hashtags", "urls", "text")})
