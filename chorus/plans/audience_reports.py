"""Reports on how users take part and influence each other, and on what communities turn to, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import engagement, network, topics
from chorus.session import run_folder
from chorus.sources.stores import write_table
from chorus.sources.tables import load


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's influence in the reply network."""
    return network.user_influence(load(spark, tables_dir, "comments"), load(spark, tables_dir, "submissions"))


def community_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common users of every two communities that have any."""
    return network.community_overlap(load(spark, tables_dir, "comments"))


def posting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sittings, apart by more than half an hour."""
    return engagement.posting_sessions(load(spark, tables_dir, "comments"))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reached per community within 1, 7 and 28 days, counted from stored daily summaries."""
    summaries = f"{run_folder(spark, 'active_users')}/daily_audience"
    write_table(engagement.daily_audience(load(spark, tables_dir, "comments")), summaries)
    return engagement.active_users(spark.read.parquet(summaries))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's newcomers who comment again in later months."""
    return engagement.user_retention(load(spark, tables_dir, "comments"))


def reply_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many submissions got a comment, and how soon."""
    return engagement.reply_delays(load(spark, tables_dir, "submissions"), load(spark, tables_dir, "comments"))


def watchlist_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mentions of every phrase that submission titles use."""
    return topics.phrase_trend(load(spark, tables_dir, "comments"), topics.title_phrases(load(spark, tables_dir, "submissions")))


def topic_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which a word took hold of a community."""
    return topics.topic_bursts(load(spark, tables_dir, "comments"))


# DuckDB statements of what the jobs above return, over views named after the tables.

COMMUNITY_OVERLAP_SQL = """
    WITH members AS (SELECT DISTINCT subreddit, lower(author) AS author_key FROM comments WHERE author IS NOT NULL),
    sizes AS (SELECT subreddit, count(*) AS users FROM members GROUP BY 1),
    shared AS (SELECT a.subreddit AS a, b.subreddit AS b, count(*) AS n FROM members a JOIN members b
               ON a.author_key = b.author_key AND a.subreddit < b.subreddit GROUP BY ALL)
    SELECT a AS subreddit_a, b AS subreddit_b, x.users AS users_a, y.users AS users_b, n AS shared, n / (x.users + y.users - n) AS jaccard
    FROM shared JOIN sizes x ON x.subreddit = a JOIN sizes y ON y.subreddit = b"""

POSTING_SESSIONS_SQL = """
    WITH dated AS (SELECT lower(author) AS author_key, created_utc AS ts, id, subreddit FROM comments WHERE author IS NOT NULL AND created_utc IS NOT NULL),
    flagged AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY author_key ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM dated),
    numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY author_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM flagged)
    SELECT author_key, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT id) AS comments, count(DISTINCT subreddit) AS communities
    FROM numbered GROUP BY author_key, session"""

# Exact counts; the job's may differ by 5 % and one.
ACTIVE_USERS_SQL = """
    WITH active AS (SELECT DISTINCT subreddit, lower(author) AS author_key, CAST(created_utc AT TIME ZONE 'UTC' AS DATE) AS day
                    FROM comments WHERE author IS NOT NULL AND created_utc IS NOT NULL),
    days AS (SELECT DISTINCT subreddit, day FROM active)
    SELECT d.subreddit, strftime(d.day, '%Y%m%d') AS period, count(DISTINCT author_key) FILTER (WHERE a.day = d.day) AS users_1d,
           count(DISTINCT author_key) FILTER (WHERE a.day > d.day - 7) AS users_7d, count(DISTINCT author_key) AS users_28d
    FROM days d JOIN active a ON a.subreddit = d.subreddit AND a.day <= d.day AND a.day > d.day - 28 GROUP BY d.subreddit, d.day"""

USER_RETENTION_SQL = """
    WITH active AS (SELECT DISTINCT subreddit, lower(author) AS author_key, date_trunc('month', created_utc AT TIME ZONE 'UTC') AS month
                    FROM comments WHERE author IS NOT NULL AND created_utc IS NOT NULL),
    cohorts AS (SELECT *, min(month) OVER (PARTITION BY subreddit, author_key) AS cohort FROM active),
    sizes AS (SELECT subreddit, cohort, count(DISTINCT author_key) AS size FROM cohorts GROUP BY ALL)
    SELECT subreddit, strftime(cohort, '%Y%m') AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, any_value(size) AS cohort_size,
           count(*) AS users, count(*) / any_value(size) AS retention
    FROM cohorts JOIN sizes USING (subreddit, cohort) GROUP BY subreddit, cohort, month"""

REPLY_DELAYS_SQL = """
    WITH posted AS (SELECT subreddit, id, min(created_utc) AS posted FROM submissions WHERE created_utc IS NOT NULL GROUP BY ALL),
    waits AS (SELECT p.subreddit, p.id, min(epoch_us(c.created_utc) - epoch_us(p.posted)) / 1e6 AS wait
              FROM posted p LEFT JOIN comments c ON c.link_id = 't3_' || p.id AND c.created_utc >= p.posted GROUP BY ALL)
    SELECT subreddit, count(*) AS submissions, count(wait) AS answered, quantile_disc(wait, 0.5) AS median_wait, quantile_disc(wait, 0.9) AS p90_wait
    FROM waits GROUP BY subreddit"""

WATCHLIST_TREND_SQL = r"""
    WITH titles AS (SELECT DISTINCT [lower(replace(w, chr(304), 'i' || chr(775))) FOR w IN regexp_extract_all(title, '[\p{L}\p{Nd}]+')] AS words FROM submissions),
    terms AS (SELECT DISTINCT words[i] || ' ' || words[i + 1] AS term FROM titles, unnest(range(1, len(words))) t(i)),
    bodies AS (SELECT id, subreddit, strftime(created_utc AT TIME ZONE 'UTC', '%Y%m') AS period, lower(replace(body, chr(304), 'i' || chr(775))) AS body
               FROM comments WHERE created_utc IS NOT NULL AND body IS NOT NULL)
    SELECT term, period, count(DISTINCT id) AS n, count(DISTINCT subreddit) AS communities
    FROM bodies JOIN terms ON contains(body, ' ' || term || ' ') GROUP BY term, period"""
