"""Declared schemas of the stored tables and the landed records, and the
length limits a stored value must respect.

The stores keep ids as base-36 text and every time as a UTC instant.  Landed
records carry times as epoch seconds and the edit marker as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


COMMENTS = _struct(
    ("id", S), ("subreddit", S), ("parent_id", S), ("link_id", S), ("author", S),
    ("created", TS), ("created_utc", TS), ("author_flair_text", S),
    ("author_flair_css", S), ("edited", B), ("body", S),
)

USER_COMMENTS = _struct(
    ("id", S), ("author", S), ("subreddit", S), ("created", TS), ("created_utc", TS),
    ("author_flair_text", S), ("author_flair_css", S), ("link_permalink", S), ("body", S),
)

SUBMISSIONS = _struct(
    ("id", S), ("subreddit", S), ("author", S), ("author_flair_text", S),
    ("author_flair_css", S), ("created", TS), ("created_utc", TS), ("domain", S),
    ("downs", I), ("ups", I), ("score", I), ("num_comments", I), ("name", S),
    ("permalink", S), ("url", S), ("selftext", S), ("title", S),
)

COMMUNITIES = _struct(("subreddit", S))

RAW_COMMENT = _struct(
    ("id", S), ("subreddit", S), ("parent_id", S), ("link_id", S), ("author", S),
    ("author_flair_text", S), ("author_flair_css_class", S), ("link_permalink", S),
    ("body", S), ("created", D), ("created_utc", D), ("edited", S),
)

RAW_SUBMISSION = _struct(
    ("id", S), ("subreddit", S), ("author", S), ("author_flair_text", S),
    ("author_flair_css_class", S), ("domain", S), ("name", S), ("permalink", S),
    ("url", S), ("selftext", S), ("title", S), ("created", D), ("created_utc", D),
    ("downs", I), ("ups", I), ("score", I), ("num_comments", I),
)

# One node of a fetched comment tree.  `replies` stays JSON text: Spark schemas
# cannot recurse, so the tree is parsed one level at a time.
THREAD_NODE_DATA = _struct(*[(f.name, f.dataType) for f in RAW_COMMENT.fields], ("replies", S))
THREAD_NODE = _struct(("kind", S), ("data", THREAD_NODE_DATA))
THREADS = T.StructType([
    T.StructField("id", S, True),
    T.StructField("comments", T.ArrayType(THREAD_NODE, True), True),
])
# The JSON of a non-empty `replies` value: {"kind": "Listing", "data": {"children": [node, ...]}}
REPLIES_LISTING = _struct(("kind", S), ("data", _struct(("children", T.ArrayType(THREAD_NODE, True)))))

TWEETS = T.StructType([
    T.StructField("id", L, True),
    T.StructField("author", _struct(("screen_name", S)), True),
    T.StructField("created_at", TS, True),
    T.StructField("lang", S, True),
    T.StructField("favorite_count", L, True),
    T.StructField("retweet_count", L, True),
    T.StructField("retweeted", B, True),
    T.StructField("retweeted_status", _struct(("author", _struct(("name", S)))), True),
    T.StructField("entities", _struct(
        ("hashtags", T.ArrayType(_struct(("text", S)), True)),
        ("urls", T.ArrayType(_struct(("expanded_url", S)), True)),
    ), True),
    T.StructField("text", S, True),
])

# Length limits, in characters, of the stored columns.  Values are checked in
# this order, so a record's reject reason names the first column over its limit.
COMMENT_LIMITS = (
    ("id", 15), ("subreddit", 50), ("parent_id", 15), ("link_id", 15), ("author", 20),
    ("author_flair_text", 100), ("author_flair_css", 100), ("body", 50000),
)
HISTORY_LIMITS = (
    ("id", 15), ("subreddit", 50), ("author", 20),
    ("author_flair_text", 100), ("author_flair_css", 100), ("body", 50000),
)
SUBMISSION_LIMITS = (
    ("id", 15), ("subreddit", 50), ("author", 20), ("author_flair_text", 100),
    ("author_flair_css", 100), ("domain", 1000), ("name", 15), ("permalink", 100),
    ("url", 1000), ("selftext", 40000), ("title", 1000),
)

# Name of the date partition column of every store.
PARTITION_COLUMN = "created_date"


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
