"""Topic trends: how often comments mention terms, per series and bucket.

Plan shape: one pruned scan of the comments (time range on `created_utc`,
LIKE tests on the lower-cased body), a distinct count per (series, bucket)
that Spark runs as two partial-then-final aggregations, and a zero-fill that
expands each series over the reported bucket keys and joins the counts to
them, so its cost grows with the rows it returns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import matched_labels, matches_any, term_labels
from chorus.functions.time import bucket_key
from chorus.operators.buckets import Period, period_buckets


def _distinct_ids(col: str, approx: bool, rsd: float) -> Column:
    return F.approx_count_distinct(col, rsd) if approx else F.countDistinct(col)


def _keys_array(period: Period) -> Column:
    return F.array(*[F.lit(k) for k in period.keys]) if period.keys else F.array().cast("array<string>")


def fill_gaps(counts: DataFrame, series: DataFrame, series_col: str, period: Period) -> DataFrame:
    """Zero-filled long trend: one row per series row and reported bucket.

    `counts` has (series_col, period, n); `series` lists the series (one row each).
    """
    return (series.select(series_col, F.explode(_keys_array(period)).alias("period"))
            .join(counts, [series_col, "period"], "left")
            .select(series_col, "period", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def community_trend(comments: DataFrame, terms: Sequence[str], start: str | datetime,
                    end: str | datetime, grain: str = "day", subreddits: Sequence[str] | None = None,
                    exclude: Sequence[str] = (), week_key: str = "iso", approx: bool = False,
                    rsd: float = 0.01, series: DataFrame | None = None,
                    also: Sequence[Sequence[str]] = (), tz: str | None = None) -> DataFrame:
    """Distinct comments mentioning any term, per community and bucket, zero-filled.

    Each group of terms in `also` narrows this down to comments that mention
    one of its terms too: (a OR b) AND (c OR d).  `tz` cuts the buckets by that
    zone's wall time.

    A comment matching several terms counts once; repeated rows of an id count
    once.  With `exclude`, a comment counts only if it matches none of those
    terms.  Series are `subreddits` (exact names, any order), a `series`
    DataFrame with a `subreddit` column (such as a maintained list of the
    store's communities, which spares a scan of the whole store), or every
    distinct community of `comments`.  `approx` uses HyperLogLog++ sketches
    with relative standard deviation `rsd`, which skips the shuffle by id.
    """
    spark = comments.sparkSession
    period = period_buckets(spark, start, end, grain, week_key, tz)
    ts = F.col("created_utc")
    wanted = matches_any("body", terms)
    for group in also:
        wanted = wanted & matches_any("body", group)
    if exclude:
        wanted = wanted & ~matches_any("body", exclude)
    rows = period.prune(comments).where(wanted)
    if subreddits is not None:
        rows = rows.where(F.col("subreddit").isin(list(subreddits)))
        series = spark.createDataFrame([(s,) for s in dict.fromkeys(subreddits)], "subreddit string")
    elif series is not None:
        series = series.select("subreddit").distinct()
    else:
        series = comments.select("subreddit").distinct()
    keyed = rows.select("subreddit", period.key(ts).alias("period"), "id")
    keyed = keyed.where(F.col("period").isin(list(period.keys)))
    counts = keyed.groupBy("subreddit", "period").agg(_distinct_ids("id", approx, rsd).alias("n"))
    return fill_gaps(counts, series, "subreddit", period)


def term_trend(comments: DataFrame, subreddit: str, terms: Sequence[str], start: str | datetime,
               end: str | datetime, grain: str = "day", week_key: str = "iso") -> DataFrame:
    """One zero-filled series per term inside one community.

    A comment matching two terms counts in both; repeats of an id count once.
    The series column is `term` (the label) at every grain; terms whose labels
    collide are rejected.
    """
    spark = comments.sparkSession
    labels = term_labels(terms)
    period = period_buckets(spark, start, end, grain, week_key)
    ts = F.col("created_utc")
    rows = period.prune(comments).where((F.col("subreddit") == F.lit(subreddit)) & matches_any("body", terms))
    tagged = rows.select(F.explode(matched_labels("body", terms)).alias("term"),
                         period.key(ts).alias("period"), "id")
    tagged = tagged.where(F.col("period").isin(list(period.keys)))
    counts = tagged.groupBy("term", "period").agg(F.countDistinct("id").alias("n"))
    series = spark.createDataFrame([(lab,) for lab in labels], "term string")
    return fill_gaps(counts, series, "term", period)


def term_matches(comments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(term label, id) for every distinct id with a row matching the term."""
    return (comments.where(matches_any("body", terms))
            .select(F.explode(matched_labels("body", terms)).alias("term"), "id")
            .distinct())


def stack_series(trend: DataFrame, series_col: str, order: Sequence[str] | None = None) -> DataFrame:
    """Adds stacked-bar bounds: y1 = running sum of n over the series within a
    period, in `order` (or ascending series value); y0 = y1 - n."""
    if order is not None:
        rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col(series_col))
        ordering = [rank, F.col(series_col)]
    else:
        ordering = [F.col(series_col)]
    w = (Window.partitionBy("period").orderBy(*ordering)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    y1 = F.sum("n").over(w).cast("long")
    return trend.withColumn("y1", y1).withColumn("y0", (F.col("y1") - F.col("n")).cast("long")) \
        .select(*trend.columns, "y0", "y1")


def trend_matrix(trend: DataFrame, series_col: str, periods: Sequence[str]) -> DataFrame:
    """Series x period matrix: one row per series, one column per period key."""
    return (trend.groupBy(series_col).pivot("period", list(periods)).agg(F.sum("n"))
            .fillna(0, subset=list(periods)))


def trend_axes(trend: DataFrame, series_col: str, periods: Sequence[str]) -> DataFrame:
    """(axis, position, value): the series ascending, then the period keys in order.

    Consecutive positions need one ordered pass over the distinct series.
    Series are communities or terms, few enough for a single partition; the
    rows of the trend never reach it.
    """
    spark = trend.sparkSession
    series = (trend.select(F.col(series_col).alias("value")).distinct()
              .withColumn("position", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))
              .select(F.lit("series").alias("axis"), "position", "value"))
    keys = spark.createDataFrame([("period", i, k) for i, k in enumerate(periods)],
                                 "axis string, position int, value string")
    return series.unionByName(keys)


def emerging_words(comments: DataFrame, top: int = 10) -> DataFrame:
    """The words whose use rose most, per community and ISO week, against all earlier weeks.

    A word's use is the number of distinct comments with it; its rise is scored
    by the log-likelihood ratio of both shares.  Comments are brought together
    by id first, so that word counts add up before they are shuffled, and a
    word that every comment has sends one row a task.
    """
    week = bucket_key("created_utc", "week")
    words = F.transform(F.regexp_extract_all("body", F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)
    by_id = (comments.where(F.col("created_utc").isNotNull() & F.col("id").isNotNull())
             .select("subreddit", week.alias("period"), "id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
             .groupBy("subreddit", "period", "id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    totals = (by_id.groupBy("subreddit", "period").agg(F.count(F.lit(1)).alias("t"))
              .withColumn("t0", F.sum("t").over(earlier("subreddit")))
              .withColumnsRenamed({"subreddit": "_subreddit", "period": "_period"}))
    used = (by_id.select("subreddit", "period", F.explode("words").alias("word"))
            .groupBy("subreddit", "period", "word").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("n0", F.coalesce(F.sum("n").over(earlier("subreddit", "word")), F.lit(0))))
    n, n0, t, t0 = (F.col(c) for c in ("n", "n0", "t", "t0"))
    expected, expected_before = t * (n + n0) / (t + t0), t0 * (n + n0) / (t + t0)
    before = F.when(n0 > 0, n0 * F.ln(n0 / expected_before)).otherwise(F.lit(0.0))
    risen = (used.join(totals, F.col("subreddit").eqNullSafe(F.col("_subreddit")) & (F.col("period") == F.col("_period")))
             .where(n * t0 > n0 * t).withColumn("score", 2 * (n * F.ln(n / expected) + before)))
    best = Window.partitionBy("subreddit", "period").orderBy(F.desc("score"), "word")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("subreddit", "period", "rank", "word", "n", "score"))
