"""Subjects by the thousand: phrases of a watchlist, and the weeks in which a word took hold of a community."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.time import bucket_key

WORD = r"([\p{L}\p{Nd}]+)"


def words_of(text: str) -> Column:
    """The lower-cased runs of letters and digits of a text; none for null."""
    return F.coalesce(F.transform(F.regexp_extract_all(text, F.lit(WORD)), F.lower), F.array().cast("array<string>"))


def title_phrases(submissions: DataFrame) -> DataFrame:
    """(phrase): every two words that follow each other in a title, once."""
    words = submissions.select(words_of("title").alias("words")).where(F.size("words") >= 2)
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1)))
    return words.select(F.explode(F.array_distinct(pairs)).alias("phrase")).distinct()


def phrase_trend(comments: DataFrame, phrases: DataFrame, grain: str = "month") -> DataFrame:
    """(term, period, n, communities): distinct comments, and their communities, that hold each phrase.

    A comment holds a phrase if its lower-cased body is LIKE '% phrase %'.  Such a phrase
    starts and ends at single spaces, so it equals a run of the words that spaces part.
    The runs are joined with the watchlist; the number of phrases hardly matters, where testing
    every pattern on every comment would multiply both.
    """
    watched = phrases.where("phrase IS NOT NULL").select("phrase", F.size(F.split("phrase", " ")).alias("length")).distinct()
    # Phrases have few different lengths, however many there are.
    lengths = [r["length"] for r in watched.select("length").distinct().collect()]
    parts = comments.where("body IS NOT NULL AND created_utc IS NOT NULL").select(
        "id", "subreddit", bucket_key("created_utc", grain).alias("period"), F.split(F.lower("body"), " ").alias("parts"))
    # The first and last part lack a space outside; a run lies between them.
    runs = lambda n: F.when(F.size("parts") >= n + 2, F.transform(
        F.sequence(F.lit(2), F.size("parts") - n), lambda i: F.array_join(F.slice("parts", i, n), " "))).otherwise(F.array().cast("array<string>"))
    held = parts.select("id", "subreddit", "period", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *[runs(n) for n in lengths]))).alias("phrase"))
    found = held.join(watched.select("phrase"), "phrase").groupBy("phrase", "period", "subreddit", "id").agg(F.lit(1))
    return found.groupBy(F.col("phrase").alias("term"), "period").agg(F.countDistinct("id").alias("n"), F.countDistinct("subreddit").alias("communities"))


def best_runs(gains: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """The runs (first, last) with the greatest sum of gains less `cost` a run; the shortest of equal ones.

    Two states, in a burst or not, with the best path to each.
    """
    calm, burst = (0.0, 0, None), None
    for i, gain in enumerate(gains):
        begun = (calm[0] - cost + gain, calm[1] - 1, (i, i, calm[2]))
        held = burst and (burst[0] + gain, burst[1] - 1, (burst[2][0], i, burst[2][2]))
        burst = begun if held is None else max(begun, held, key=lambda path: path[:2])
        calm = max(calm, burst, key=lambda path: path[:2])
    runs, last = [], calm[2]
    while last:
        runs.append(last[:2])
        last = last[2]
    return runs[::-1]


def topic_bursts(comments: DataFrame) -> DataFrame:
    """(subreddit, word, first_week, last_week, weeks, mentions, score): the weeks in which a word came up
    so often in a community that doubling its usual share explains it better.

    A week gains `r ln 2 - d ln(1 + p)`: d comments, r of them with the word, p its usual share.
    Each run of weeks costs ln T, for T weeks with comments.  Words whose gains can't pay for one run are dropped
    before their weeks are lined up.
    """
    by_id = (comments.where("created_utc IS NOT NULL AND id IS NOT NULL").select("subreddit", bucket_key("created_utc", "week").alias("week"), "id", words_of("body").alias("words"))
             .groupBy("subreddit", "week", "id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")))
    weekly = by_id.groupBy("subreddit", "week").agg(F.count(F.lit(1)).alias("d"))
    in_order = F.array_sort(F.collect_list(F.struct("week", "d")))
    # One entry a week: as long as the store is old, however many comments it has.
    calendars = weekly.groupBy("subreddit").agg(in_order.alias("calendar"), F.sum("d").alias("all")).withColumnRenamed("subreddit", "_subreddit")
    used = by_id.select("subreddit", "week", F.explode("words").alias("word")).groupBy("subreddit", "word", "week").agg(F.count(F.lit(1)).alias("r"))
    series = used.groupBy("subreddit", "word").agg(F.map_from_entries(F.collect_list(F.struct("week", "r"))).alias("r"), F.sum("r").alias("uses"))
    usual = F.ln(1 + F.col("uses") / F.col("all"))
    lined = (series.join(calendars, F.col("subreddit").eqNullSafe(F.col("_subreddit")))
             .withColumn("mentions", F.transform("calendar", lambda w: F.coalesce(F.col("r")[w["week"]], F.lit(0))))
             .withColumn("gains", F.zip_with("mentions", "calendar", lambda r, w: r * F.ln(F.lit(2.0)) - w["d"] * usual))
             .where(F.aggregate("gains", F.lit(0.0), lambda total, g: total + F.greatest(g, F.lit(0.0))) > F.ln(F.size("calendar"))))

    @F.pandas_udf("array<struct<first: int, last: int>>")
    def runs(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for gains in series:
            yield gains.map(lambda g: [{"first": a, "last": b} for a, b in best_runs(g, float(np.log(len(g))))])

    spans = lined.select("subreddit", "word", "calendar", "mentions", "gains", F.explode(runs("gains")).alias("run"))
    weeks = F.col("run.last") - F.col("run.first") + 1
    total = lambda values, zero: F.aggregate(F.slice(values, F.col("run.first") + 1, weeks), zero, lambda a, x: a + x)
    return spans.select("subreddit", "word", F.col("calendar")[F.col("run.first")]["week"].alias("first_week"), F.col("calendar")[F.col("run.last")]["week"].alias("last_week"),
                        weeks.cast("int").alias("weeks"), total("mentions", F.lit(0).cast("long")).alias("mentions"), total("gains", F.lit(0.0)).alias("score"))
