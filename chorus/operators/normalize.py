"""Landed records to the stored layouts.

One `select` per layout, shared by batch loads and streams: NULs removed from
the free-text columns, epoch seconds to UTC instants, the edit marker to a
flag, and the flair css class renamed.  Nothing is dropped or validated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.flags import edited_flag
from chorus.functions.text import strip_nul
from chorus.functions.time import epoch_to_instant


def _author(missing_author: str | None) -> F.Column:
    a = strip_nul("author")
    return a if missing_author is None else F.coalesce(a, F.lit(missing_author))


def normalize_comments(raw: DataFrame, missing_author: str | None = None) -> DataFrame:
    """Landed comment records to the `comments` layout.

    `missing_author='None'` stores a deleted author as the text 'None', the
    way older loads did; by default it stays null.
    """
    return raw.select(
        F.col("id"),
        F.col("subreddit"),
        F.col("parent_id"),
        F.col("link_id"),
        _author(missing_author).alias("author"),
        epoch_to_instant("created").alias("created"),
        epoch_to_instant("created_utc").alias("created_utc"),
        F.col("author_flair_text"),
        F.col("author_flair_css_class").alias("author_flair_css"),
        edited_flag("edited").alias("edited"),
        strip_nul("body").alias("body"),
    )


def normalize_history(raw: DataFrame, missing_author: str | None = None) -> DataFrame:
    """Landed user-history records to the `user_comments` layout."""
    return raw.select(
        F.col("id"),
        _author(missing_author).alias("author"),
        F.col("subreddit"),
        epoch_to_instant("created").alias("created"),
        epoch_to_instant("created_utc").alias("created_utc"),
        F.col("author_flair_text"),
        F.col("author_flair_css_class").alias("author_flair_css"),
        F.col("link_permalink"),
        strip_nul("body").alias("body"),
    )


def normalize_submissions(raw: DataFrame, missing_author: str | None = None) -> DataFrame:
    """Landed submission records to the `submissions` layout."""
    return raw.select(
        F.col("id"),
        F.col("subreddit"),
        _author(missing_author).alias("author"),
        F.col("author_flair_text"),
        F.col("author_flair_css_class").alias("author_flair_css"),
        epoch_to_instant("created").alias("created"),
        epoch_to_instant("created_utc").alias("created_utc"),
        F.col("domain"),
        F.col("downs"),
        F.col("ups"),
        F.col("score"),
        F.col("num_comments"),
        F.col("name"),
        F.col("permalink"),
        F.col("url"),
        strip_nul("selftext").alias("selftext"),
        F.col("title"),
    )
