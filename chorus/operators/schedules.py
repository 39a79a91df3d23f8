"""Weekday-by-hour posting schedules.

Counting is a row count per (user, cell), cell = dow * 24 + hour, dow 0 =
Sunday.  Plan shape: a partial aggregation per (user, cell) that collapses
repeated rows and hot users map-side, then one row per user holding at most
169 (cell, n) entries, expanded into the 168 dense cells.  No calendar table
and no join with a 7 x 24 grid are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import author_key
from chorus.operators.dedup import fits
from chorus.functions.time import DAY_LABELS, day_label, week_cell

CELLS = 7 * 24


def _keyed(rows: DataFrame, tz: str | None, author_col: str = "author") -> DataFrame:
    return (rows.where(F.col(author_col).isNotNull())
            .select(author_key(author_col).alias("author_key"), week_cell("created_utc", tz).alias("cell")))


def cell_counts(rows: DataFrame, tz: str | None = None) -> DataFrame:
    """(author_key, cell, n) over rows with an author; undated rows form cell null."""
    return _keyed(rows, tz).groupBy("author_key", "cell").agg(F.count(F.lit(1)).alias("n"))


def per_user_cells(counts: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """(author_key, cells map) from (author_key, cell, n); undated rows are left out of the map."""
    return counts.groupBy("author_key").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("cell").isNotNull(), F.struct("cell", "n")))).alias("cells"),
        *extra,
    )


def _cell_value(cell: Column) -> Column:
    return F.coalesce(F.col("cells")[cell], F.lit(0)).cast("long")


def dense_cells(per_user: DataFrame) -> DataFrame:
    """(author_key, dow, hour, n): all 168 cells of every user, zero-filled."""
    return (per_user.select("author_key", "cells", F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1))).alias("cell"))
            .select("author_key",
                    (F.col("cell") / 24).cast("int").alias("dow"),
                    F.pmod(F.col("cell"), F.lit(24)).cast("int").alias("hour"),
                    _cell_value(F.col("cell")).alias("n")))


def matrix_cells(per_user: DataFrame) -> DataFrame:
    """(author_key, dow, day, h00..h23): seven rows per user."""
    days = per_user.select("author_key", "cells",
                           F.explode(F.sequence(F.lit(0), F.lit(len(DAY_LABELS) - 1))).alias("dow"))
    hours = [_cell_value(F.col("dow") * 24 + h).alias(f"h{h:02d}") for h in range(24)]
    return days.select("author_key", F.col("dow").cast("int").alias("dow"), day_label("dow").alias("day"), *hours)


def _named(users: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(u.lower() for u in users))


def _with_users(per_user: DataFrame, users: Sequence[str] | None) -> DataFrame:
    if users is None:
        return per_user
    spark = per_user.sparkSession
    named = spark.createDataFrame([(u,) for u in _named(users)], "author_key string")
    return named.join(per_user, "author_key", "left")


def posting_schedule(comments: DataFrame, users: Sequence[str] | None = None, tz: str | None = None,
                     dense: bool = True) -> DataFrame:
    """Rows per user, weekday and hour of `created_utc` (in zone `tz`, default UTC).

    Users are every lower-cased author, or the named `users` (a named user
    without rows gets 168 zeros).  Repeated rows count each time; undated
    rows count nowhere.  `dense=False` lists only cells with rows.
    """
    rows = comments if users is None else comments.where(author_key().isin(_named(users)))
    counts = cell_counts(rows, tz)
    if not dense:
        return counts.where(F.col("cell").isNotNull()).select(
            "author_key", (F.col("cell") / 24).cast("int").alias("dow"),
            F.pmod(F.col("cell"), F.lit(24)).cast("int").alias("hour"), F.col("n").cast("long").alias("n"))
    return dense_cells(_with_users(per_user_cells(counts), users))


def schedule_matrix(comments: DataFrame, users: Sequence[str] | None = None, tz: str | None = None) -> DataFrame:
    """The posting schedule as a 7 x 24 matrix per user."""
    rows = comments if users is None else comments.where(author_key().isin(_named(users)))
    return matrix_cells(_with_users(per_user_cells(cell_counts(rows, tz)), users))


# Registered names broadcast at most; a longer registry is joined with a shuffle.
REGISTRY_BROADCAST_LIMIT = 1_000_000


def registered_comments(comments: DataFrame, communities: DataFrame,
                        broadcast_limit: int = REGISTRY_BROADCAST_LIMIT) -> DataFrame:
    """Comments whose community is registered, compared lower-cased.

    The registry is de-duplicated and its size checked; within the limit it
    is broadcast, so the comments are filtered where they are read, without a shuffle.
    """
    names = (communities.where(F.col("subreddit").isNotNull())
             .select(F.lower("subreddit").alias("_registered")).distinct())
    if fits(communities, names, broadcast_limit):
        names = F.broadcast(names)
    return comments.join(names, F.lower(comments["subreddit"]) == names["_registered"], "left_semi")


def history_pairs(history: DataFrame) -> DataFrame:
    """Distinct (id, author_key) pairs of a history."""
    return history.select("id", author_key().alias("author_key")).distinct()


# History pairs broadcast at most when comment rows are filtered against them.
PAIRS_BROADCAST_LIMIT = 2_000_000


def exclude_history(comments: DataFrame, history: DataFrame,
                    broadcast_limit: int = PAIRS_BROADCAST_LIMIT) -> DataFrame:
    """Comments rows whose (id, lower(author)) pair is not in the history.

    Rows without an author can never match; they bypass the join, which also
    keeps the null key from gathering in one partition.  The history pairs'
    size is checked: within the limit they are broadcast, so the wide
    comment rows are filtered where they are read instead of being shuffled.
    """
    pairs = history_pairs(history).withColumnRenamed("id", "_hid").withColumnRenamed("author_key", "_hkey")
    if fits(history, pairs, broadcast_limit):
        pairs = F.broadcast(pairs)
    with_author = comments.where(F.col("author").isNotNull())
    kept = with_author.join(pairs, (with_author["id"] == pairs["_hid"])
                            & (author_key(with_author["author"]) == pairs["_hkey"]), "left_anti")
    return kept.unionByName(comments.where(F.col("author").isNull()))


def of_users(rows: DataFrame, users: Sequence[str] | DataFrame | None) -> DataFrame:
    """The rows of chosen users; named ones are filtered where the rows are read."""
    if users is None:
        return rows
    if isinstance(users, DataFrame):
        wanted = users.select(F.col("author_key").alias("_wanted")).distinct()
        return rows.join(wanted, author_key(rows["author"]) == wanted["_wanted"], "left_semi")
    return rows.where(author_key().isin(_named(users)))


def _community_side(comments: DataFrame, communities: DataFrame | None) -> DataFrame:
    return comments if communities is None else registered_comments(comments, communities)


def _in_history(side: DataFrame, history: DataFrame, broadcast_limit: int = PAIRS_BROADCAST_LIMIT) -> DataFrame:
    """The comments whose (id, lower(author)) pair is in the history.  Only these are
    told apart by id, so counts of all comments never need a shuffle by id."""
    pairs = history_pairs(history)
    if fits(history, pairs, broadcast_limit):
        pairs = F.broadcast(pairs)
    rows = side.where(F.col("author").isNotNull()).select("id", "author", "created_utc", author_key().alias("author_key"))
    return rows.join(pairs, ["id", "author_key"], "left_semi")


def _history_users(history: DataFrame, users: Sequence[str] | DataFrame | None) -> DataFrame:
    if users is None:
        return history.select(author_key().alias("author_key")).distinct()
    if isinstance(users, DataFrame):
        return users.select("author_key").distinct()
    spark = history.sparkSession
    return spark.createDataFrame([(u,) for u in _named(users)], "author_key string")


def merged_cells(history: DataFrame, comments: DataFrame, communities: DataFrame | None = None,
                 users: Sequence[str] | DataFrame | None = None, tz: str | None = None) -> DataFrame:
    """(author_key, cells) of the merged schedule: all history rows plus the
    registered-community rows whose (id, author) pair is not in the history."""
    history, comments = of_users(history, users), of_users(comments, users)
    side = _community_side(comments, communities)
    # Everything is counted where it is read; what stands on both sides is taken off once.
    overlap = cell_counts(_in_history(side, history), tz).withColumn("n", -F.col("n"))
    merged = (cell_counts(history, tz).unionByName(cell_counts(side, tz)).unionByName(overlap)
              .groupBy("author_key", "cell").agg(F.sum("n").alias("n")))
    return _history_users(history, users).join(per_user_cells(merged), "author_key", "left")


def merged_schedule(history: DataFrame, comments: DataFrame, communities: DataFrame | None = None,
                    users: Sequence[str] | DataFrame | None = None, tz: str | None = None) -> DataFrame:
    """Merged posting schedule of every history user: history rows plus the
    community comments not already in the history, all 168 cells per user.

    Comparing lower-cased names on both sides of the overlap test keeps a
    mixed-case user's comments from being counted twice.
    """
    return dense_cells(merged_cells(history, comments, communities, users, tz))


def merged_schedule_matrix(history: DataFrame, comments: DataFrame, communities: DataFrame | None = None,
                           users: Sequence[str] | DataFrame | None = None, tz: str | None = None) -> DataFrame:
    return matrix_cells(merged_cells(history, comments, communities, users, tz))


def merged_schedule_sources(history: DataFrame, comments: DataFrame, communities: DataFrame | None = None,
                            users: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Per history user: dated history rows, dated community rows, the overlap
    among them, and the merged total (history + community - overlap)."""
    hist = (history.where(F.col("created_utc").isNotNull())
            .groupBy(author_key().alias("author_key")).agg(F.count(F.lit(1)).alias("history_rows")))
    side = _community_side(comments, communities)
    dated = lambda rows, name: (rows.where(F.col("created_utc").isNotNull() & F.col("author").isNotNull())
                                .groupBy(author_key().alias("author_key")).agg(F.count(F.lit(1)).alias(name)))
    community = dated(side, "community_rows").join(dated(_in_history(side, history), "overlap_rows"), "author_key", "left")
    out = _history_users(history, users).join(hist, "author_key", "left").join(community, "author_key", "left")
    h, c, o = (F.coalesce(F.col(x), F.lit(0)).cast("long") for x in ("history_rows", "community_rows", "overlap_rows"))
    return out.select("author_key", h.alias("history_rows"), c.alias("community_rows"), o.alias("overlap_rows"),
                      (h + c - o).alias("merged_rows"))
