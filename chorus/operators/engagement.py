"""How people take part: sittings, reach of communities, newcomers who stay, and first replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import author_key
from chorus.functions.time import wall_date

# Sketches of 2^14 registers: a standard error of 0.8 % at most, 16 KB at most; small ones are exact and shorter.
SKETCH_BITS = 14


def _dated(comments: DataFrame) -> DataFrame:
    """Rows of known users with a time: author_key, subreddit, id, ts."""
    return (comments.where("author IS NOT NULL AND created_utc IS NOT NULL")
            .select(author_key().alias("author_key"), "subreddit", "id", F.col("created_utc").alias("ts")))


def posting_sessions(comments: DataFrame, pause_minutes: float = 30) -> DataFrame:
    """(author_key, session_start, session_end, comments, communities): each user's
    comments split wherever more than the pause lies between two of them.

    Sittings are first found within each user and day.  Only these pieces are then
    lined up per user and joined across midnight, so the number of a user's comments doesn't matter.
    """
    pause = int(pause_minutes * 60_000_000)
    rows = _dated(comments).distinct().withColumn("day", wall_date("ts"))
    in_day = Window.partitionBy("author_key", "day").orderBy("ts")
    after_pause = lambda start, end: end.isNull() | (F.unix_micros(start) - F.unix_micros(end) > pause)
    rows = (rows.withColumn("piece", F.when(after_pause(F.col("ts"), F.lag("ts").over(in_day)), F.col("ts")))
            .withColumn("piece", F.last("piece", ignorenulls=True).over(in_day)))
    pieces = rows.groupBy("author_key", "piece").agg(F.max("ts").alias("end"))
    by_user = Window.partitionBy("author_key").orderBy("piece")
    sessions = (pieces.withColumn("session_start", F.when(after_pause(F.col("piece"), F.lag("end").over(by_user)), F.col("piece")))
                .withColumn("session_start", F.last("session_start", ignorenulls=True).over(by_user)).drop("end"))
    return (rows.join(sessions, ["author_key", "piece"]).groupBy("author_key", "session_start")
            .agg(F.max("ts").alias("session_end"), F.countDistinct("id").alias("comments"), F.countDistinct("subreddit").alias("communities")))


def daily_audience(comments: DataFrame) -> DataFrame:
    """(subreddit, day, audience): a sketch of the users who commented in each community
    on each UTC day.  Sketches of any days and communities can be united and counted."""
    return (_dated(comments).groupBy("subreddit", wall_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("author_key", F.lit(SKETCH_BITS)).alias("audience")))


def audience_of_period(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(subreddit, users): about how many users each community reached from the first to the last day."""
    chosen = summaries.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    return chosen.groupBy("subreddit").agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("users"))


def active_users(summaries: DataFrame, days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """(subreddit, period, users_<n>d ...): about how many users commented within the n days up to each day."""
    number = F.unix_date("day")
    window = lambda n: Window.partitionBy("subreddit").orderBy(number).rangeBetween(1 - n, 0)
    reach = [F.hll_sketch_estimate(F.hll_union_agg("audience").over(window(n))).alias(f"users_{n}d") for n in days]
    return summaries.select("subreddit", F.date_format("day", "yyyyMMdd").alias("period"), *reach)


def user_retention(comments: DataFrame) -> DataFrame:
    """(subreddit, cohort, months_since, cohort_size, users, retention): of the users who first
    commented in a community in one month, how many did so again each later month."""
    day = wall_date("ts")
    months = _dated(comments).select("subreddit", "author_key", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    joined = months.withColumn("first", F.min("month").over(Window.partitionBy("subreddit", "author_key")))
    users = joined.groupBy("subreddit", "first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("subreddit", "first"))
    cohort = F.format_string("%04d%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return users.withColumn("cohort_size", size).select(
        "subreddit", cohort.alias("cohort"), F.col("months_since").cast("int"), "cohort_size", "users", (F.col("users") / F.col("cohort_size")).alias("retention"))


def reply_delays(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """(subreddit, submissions, answered, median_wait, p90_wait): how many submissions got a
    comment, and the seconds until the first one that half, and nine in ten, of those took at most."""
    posted = (submissions.where("created_utc IS NOT NULL").groupBy("subreddit", F.concat(F.lit("t3_"), "id").alias("link_id"))
              .agg(F.min("created_utc").alias("posted")))
    answers = comments.where("created_utc IS NOT NULL").select("link_id", "created_utc")
    first = (posted.join(answers, "link_id").where("created_utc >= posted").groupBy("subreddit", "link_id")
             .agg(F.min((F.unix_micros("created_utc") - F.unix_micros("posted")) / 1e6).alias("wait")))
    waits = first.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("answered"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("median_wait"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)").alias("p90_wait")).withColumnRenamed("subreddit", "_subreddit")
    sizes = posted.groupBy("subreddit").agg(F.count(F.lit(1)).alias("submissions"))
    return sizes.join(waits, F.col("subreddit").eqNullSafe(F.col("_subreddit")), "left").select(
        "subreddit", "submissions", F.coalesce("answered", F.lit(0)).cast("long").alias("answered"), "median_wait", "p90_wait")
