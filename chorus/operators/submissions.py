"""Submission lookups: range scans, first posts, comments under submissions
and stored-versus-reported comment counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.buckets import ordered

SUBMISSION_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def submissions_in_range(submissions: DataFrame, start: str | datetime, end: str | datetime,
                         subreddits: Sequence[str] | None = None) -> DataFrame:
    """Rows created within [start, end] inclusive (bounds swapped if reversed),
    optionally only of the given communities (exact names).  Both tests reach
    the Parquet scan as pushed filters."""
    a, b = ordered(start, end)
    out = submissions.where(F.col("created_utc").between(F.lit(a), F.lit(b)))
    if subreddits is not None:
        out = out.where(F.col("subreddit").isin(list(subreddits)))
    return out


def newest_first(submissions: DataFrame) -> DataFrame:
    """Every submission of each community once, numbered from its newest.

    An id is dated by its latest row; undated ones come last.  Submissions are
    numbered within a day and follow those of later days, so that no task has
    to hold a busy community.
    """
    latest = submissions.groupBy("subreddit", "id").agg(F.max(F.struct("created_utc", "title", "url")).alias("s"))
    dated = latest.select("subreddit", "id", "s.*", F.coalesce(F.floor(F.unix_micros("s.created_utc") / 86_400_000_000),
                                                              F.lit(-(1 << 40))).alias("_day"))
    later = Window.partitionBy("subreddit").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (dated.groupBy("subreddit", "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(F.col("subreddit").alias("_community"), F.col("_day").alias("_on"),
                    F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later")))
    within = Window.partitionBy("subreddit", "_day").orderBy(F.desc_nulls_last("created_utc"), F.desc("id"))
    return (dated.withColumn("_place", F.row_number().over(within))
            .join(days, F.col("subreddit").eqNullSafe(F.col("_community")) & (F.col("_day") == F.col("_on")))
            .select("subreddit", (F.col("_later") + F.col("_place")).cast("int").alias("rank"), "id", "created_utc", "title", "url"))


def first_submission(submissions: DataFrame, start: str | datetime, end: str | datetime,
                     subreddits: Sequence[str] | None = None) -> DataFrame:
    """Each community's earliest submission in the range; ties by smallest id.
    A partial min per task keeps a busy community cheap."""
    rows = submissions_in_range(submissions, start, end, subreddits)
    first = rows.groupBy("subreddit").agg(F.min(F.struct("created_utc", "id")).alias("f"))
    return first.select("subreddit", F.col("f.id").alias("id"), F.col("f.created_utc").alias("created_utc"))


def comments_for_submissions(comments: DataFrame, submissions: DataFrame, start: str | datetime,
                             end: str | datetime, subreddits: Sequence[str] | None = None) -> DataFrame:
    """Every comment row under a submission created in the range, whenever it
    was written.  A semi join: a comment appears once however often its
    submission repeats."""
    links = (submissions_in_range(submissions, start, end, subreddits)
             .select(F.concat(F.lit(SUBMISSION_PREFIX), F.col("id")).alias("_link")).distinct())
    return comments.join(links, comments["link_id"] == links["_link"], "left_semi")


def thread_comment_counts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per distinct submission id: the largest reported `num_comments` and the
    number of distinct stored comment ids under it (comments are counted per
    thread before the join, so the join sees one row per thread)."""
    reported = submissions.groupBy("id").agg(F.max("num_comments").alias("reported_num_comments"))
    stored = (comments.where(F.col("link_id").startswith(SUBMISSION_PREFIX))
              .groupBy("link_id").agg(F.countDistinct("id").alias("stored_comments")))
    joined = reported.join(stored, F.concat(F.lit(SUBMISSION_PREFIX), reported["id"]) == stored["link_id"], "left")
    return joined.select("id", F.col("reported_num_comments").cast("int"),
                         F.coalesce(F.col("stored_comments"), F.lit(0)).cast("long").alias("stored_comments"))
