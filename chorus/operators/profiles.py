"""Per-user profiles from the stored histories and the comment store:
community counts and shares, share listings, activity spans, posting gaps,
activity trends, newest comments and name lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.fmt import share_line
from chorus.functions.text import author_key
from chorus.functions.time import wall_date
from chorus.operators.buckets import period_buckets
from chorus.operators.trends import fill_gaps


def by_author(comments: DataFrame, users: Sequence[str] | DataFrame) -> DataFrame:
    """Rows of the chosen users, names compared lower-cased; null authors never match.

    `users` is a list of names, or a DataFrame with an `author` column for
    many users, which becomes a semi join.
    """
    if isinstance(users, DataFrame):
        keys = users.select(author_key("author").alias("_user")).where(F.col("_user").isNotNull()).distinct()
        return comments.join(keys, author_key(comments["author"]) == keys["_user"], "left_semi")
    names = list(dict.fromkeys(u.lower() for u in users))
    return comments.where(author_key().isin(names))


def _for_users(df: DataFrame, users: Sequence[str] | None) -> DataFrame:
    return df if users is None else by_author(df, users)


def community_counts(history: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """(author_key, subreddit, post_count): rows per user and community."""
    return (_for_users(history, users)
            .groupBy(author_key().alias("author_key"), "subreddit")
            .agg(F.count(F.lit(1)).alias("post_count")))


def community_share(history: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """Adds each user's total rows and the fraction of them in each community."""
    counts = community_counts(history, users)
    total = F.sum("post_count").over(Window.partitionBy("author_key"))
    return (counts.withColumn("total", total.cast("long"))
            .withColumn("share", (F.col("post_count") / F.col("total")).cast("double")))


def share_listing(history: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """Ranked, aligned text lines of each user's communities, most posts first."""
    shares = community_share(history, users)
    by_user = Window.partitionBy("author_key")
    ranked = Window.partitionBy("author_key").orderBy(F.desc("post_count"), F.asc("subreddit"))
    return (shares
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .withColumn("_width", F.max(F.length("subreddit")).over(by_user))
            .select("author_key", "subreddit", "rank", "post_count",
                    share_line("subreddit", "_width", "post_count", "total").alias("line")))


def activity_span(history: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """(author_key, oldest, newest) over dated rows; users with none have no row."""
    return (_for_users(history, users).where(F.col("created_utc").isNotNull())
            .groupBy(author_key().alias("author_key"))
            .agg(F.min("created_utc").alias("oldest"), F.max("created_utc").alias("newest")))


def longest_posting_gap(history: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """Longest silence between consecutive distinct post instants of each user.

    Two levels keep a prolific user off a single task: gaps inside each
    (user, UTC day) come from a window over that day only, and gaps between
    days from a window over the per-day first and last instants, at most one
    row per active day.  Ties go to the earliest gap start.
    """
    instants = (_for_users(history, users).where(F.col("created_utc").isNotNull())
                .select(author_key().alias("author_key"), F.col("created_utc").alias("ts"))
                .distinct()
                .withColumn("day", wall_date("ts")))
    in_day = Window.partitionBy("author_key", "day").orderBy("ts")
    inner = (instants.withColumn("prev", F.lag("ts").over(in_day))
             .where(F.col("prev").isNotNull())
             .select("author_key", "day", F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end")))
    days = instants.groupBy("author_key", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    across = Window.partitionBy("author_key").orderBy("day")
    between = (days.withColumn("gap_start", F.lag("last").over(across))
               .where(F.col("gap_start").isNotNull())
               .select("author_key", "day", "gap_start", F.col("first").alias("gap_end")))
    gaps = inner.unionByName(between).withColumn(
        "gap_micros", F.unix_micros("gap_end") - F.unix_micros("gap_start"))
    best = gaps.groupBy("author_key").agg(
        F.max_by(F.struct("gap_micros", "gap_start", "gap_end"),
                 F.struct(F.col("gap_micros"), F.negative(F.unix_micros("gap_start")))).alias("g"))
    return best.select("author_key", (F.col("g.gap_micros") / F.lit(1e6)).alias("gap_seconds"),
                       F.col("g.gap_start").alias("gap_start"), F.col("g.gap_end").alias("gap_end"))


def newest_ids(df: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """The n newest distinct ids (per `by` group), an id dated by its latest row.

    Order is time descending, then id descending; undated rows are never
    newest.  Per group, Spark applies the limit before the shuffle
    (WindowGroupLimit), so a hot group sends at most n rows per task.
    Without groups only the newest rows leave their tasks: the first n ids among them are
    certain, and more rows are taken only while repeats leave fewer.
    """
    if not by:
        newest_first = df.where(F.col("created_utc").isNotNull()).select("id", "created_utc").orderBy(F.desc("created_utc"), F.desc("id"))
        rows = 2 * n
        while True:
            found, ids = newest_first.limit(rows).agg(F.count(F.lit(1)), F.countDistinct("id")).first()
            if ids >= n or found < rows:
                break
            rows *= 4
        df = newest_first.limit(rows)
    latest = (df.where(F.col("created_utc").isNotNull())
              .groupBy(*by, "id").agg(F.max("created_utc").alias("created_utc")))
    order = [F.desc("created_utc"), F.desc("id")]
    if not by:
        top = latest.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return latest.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def recent_history(comments: DataFrame, n: int = 1000, users: Sequence[str] | None = None) -> DataFrame:
    """Each author's n newest comments, as a history listing returns them."""
    keyed = (_for_users(comments, users).where(F.col("author").isNotNull())
             .withColumn("author_key", author_key()))
    return newest_ids(keyed, n, ["author_key"]).select("author_key", "id", "created_utc", "rank")


def user_activity_trend(history: DataFrame, start: str | datetime, end: str | datetime,
                        grain: str = "week", users: Sequence[str] | None = None) -> DataFrame:
    """Distinct comments per user and bucket over a period, zero-filled for every history user."""
    spark = history.sparkSession
    period = period_buckets(spark, start, end, grain)
    rows = _for_users(history, users)
    ts = F.col("created_utc")
    counts = (period.prune(rows)
              .select(author_key().alias("author_key"), period.key(ts).alias("period"), "id")
              .where(F.col("period").isin(list(period.keys)))
              .groupBy("author_key", "period").agg(F.countDistinct("id").alias("n")))
    series = rows.select(author_key().alias("author_key")).distinct()
    return fill_gaps(counts, series, "author_key", period)
