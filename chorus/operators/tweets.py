"""Timeline messages flattened to the nine-column export layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.time import instant_to_epoch

EXPORT_COLUMNS = (
    "author.screen_name", "created_at_utc", "lang", "favorite_count", "retweet_count",
    "retweet_status.author.name", "hashtags", "urls", "text",
)
RETWEET_RULES = ("retweeted", "status")


def flatten_tweets(tweets: DataFrame, retweet_rule: str = "retweeted") -> DataFrame:
    """One flat row per message, repeats included.

    Hashtags and link targets are joined with single spaces (an empty list
    gives empty text; null entries are skipped).  The original author of a
    retweet is filled when the `retweeted` flag is set (`retweet_rule=
    'retweeted'`, the flag meaning "the fetching account retweeted it"), or
    whenever a retweeted status is present (`retweet_rule='status'`).
    The dotted column names are literal; select them with backticks.
    """
    if retweet_rule == "retweeted":
        is_retweet = F.coalesce(F.col("retweeted"), F.lit(False))
    elif retweet_rule == "status":
        is_retweet = F.col("retweeted_status").isNotNull()
    else:
        raise ValueError(f"unknown retweet rule {retweet_rule!r}; use one of {RETWEET_RULES}")
    return tweets.select(
        F.col("author.screen_name").alias("author.screen_name"),
        instant_to_epoch("created_at").alias("created_at_utc"),
        F.col("lang"),
        F.col("favorite_count"),
        F.col("retweet_count"),
        F.when(is_retweet, F.col("retweeted_status.author.name")).alias("retweet_status.author.name"),
        F.coalesce(F.array_join(F.col("entities.hashtags.text"), " "), F.lit("")).alias("hashtags"),
        F.coalesce(F.array_join(F.col("entities.urls.expanded_url"), " "), F.lit("")).alias("urls"),
        F.col("text"),
    )
