"""User reports: posting schedules, merged schedules, community shares and
activity over the comment store and the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import profiles, schedules
from chorus.sources.tables import load

REPORT_ZONE = "America/New_York"
NAMED_USERS = ("AutoTidyBot", "NIGHT_OWL_QUILL", "nobody_here_000")
LOOKED_UP_USERS = ("night_owl_quill", "Verdant_Lantern")
HISTORY_CAP = 1000
ACTIVITY_PERIOD = ("2017-01-01 00:00:00", "2017-03-31 23:59:59")


def posting_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per comment author, weekday (0 = Sunday) and hour in UTC: all 168 cells per author."""
    return schedules.posting_schedule(load(spark, tables_dir, "comments"))


def posting_schedule_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting schedule listing only the cells with rows."""
    return schedules.posting_schedule(load(spark, tables_dir, "comments"), dense=False)


def posting_schedule_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting schedule on the wall clock of New York, with its daylight-saving rules."""
    return schedules.posting_schedule(load(spark, tables_dir, "comments"), tz=REPORT_ZONE)


def named_user_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting schedules of three named users; a name without comments gets 168 zeros."""
    return schedules.posting_schedule(load(spark, tables_dir, "comments"), users=NAMED_USERS)


def schedule_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting schedule as seven rows per author (one per weekday) and 24 hour columns."""
    return schedules.schedule_matrix(load(spark, tables_dir, "comments"))


def _merged_inputs(spark: SparkSession, tables_dir: str):
    return (load(spark, tables_dir, "user_comments"), load(spark, tables_dir, "comments"),
            load(spark, tables_dir, "communities"))


def merged_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history user: history rows plus registered-community comments not already in the
    history, per weekday and hour."""
    return schedules.merged_schedule(*_merged_inputs(spark, tables_dir))


def merged_schedule_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history user: history rows, community rows, their overlap and the merged total."""
    return schedules.merged_schedule_sources(*_merged_inputs(spark, tables_dir))


def user_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged schedule of every history user as a 7 x 24 matrix."""
    return schedules.merged_schedule_matrix(*_merged_inputs(spark, tables_dir))


def exclude_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows whose (id, author) pair is not in the stored histories; authors compare
    lower-cased."""
    return schedules.exclude_history(load(spark, tables_dir, "comments"), load(spark, tables_dir, "user_comments"))


def registered_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows of registered communities, names compared lower-cased."""
    return schedules.registered_comments(load(spark, tables_dir, "comments"), load(spark, tables_dir, "communities"))


def community_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per user and community."""
    return profiles.community_counts(load(spark, tables_dir, "user_comments"))


def community_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's history total and each community's share of it."""
    return profiles.community_share(load(spark, tables_dir, "user_comments"))


def share_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked, aligned share lines per user, such as ' 475 (49.2%)'."""
    return profiles.share_listing(load(spark, tables_dir, "user_comments"))


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history user's oldest and newest comment time."""
    return profiles.activity_span(load(spark, tables_dir, "user_comments"))


def longest_posting_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history user's longest silence between consecutive distinct post times."""
    return profiles.longest_posting_gap(load(spark, tables_dir, "user_comments"))


def user_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history comments per user and ISO week over the first quarter of 2017, zero-filled."""
    return profiles.user_activity_trend(load(spark, tables_dir, "user_comments"), *ACTIVITY_PERIOD)


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's 1,000 newest comment ids in the comment store, ranked newest first."""
    return profiles.recent_history(load(spark, tables_dir, "comments"), HISTORY_CAP)


def by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All comment rows of two looked-up users, names compared lower-cased."""
    return profiles.by_author(load(spark, tables_dir, "comments"), LOOKED_UP_USERS)


# DuckDB statements of what the reports above return, over views named after
# the tables.  Schedules are written as the full user x 168-cell grid joined
# to the rows, the way the schedule was first specified.

_CELLS_SQL = "cells AS (SELECT CAST(d AS INT) AS dow, CAST(h AS INT) AS hour FROM range(7) a(d), range(24) b(h))"


def _schedule_sql(zone: str = "UTC", named: tuple[str, ...] | None = None) -> str:
    if named is None:
        users = "SELECT DISTINCT lower(author) AS author_key FROM comments WHERE author IS NOT NULL"
    else:
        users = " UNION ".join(f"SELECT lower('{u}') AS author_key" for u in named)
    return f"""
    WITH users AS ({users}), {_CELLS_SQL},
    rows AS (SELECT lower(author) AS author_key,
                    dayofweek(created_utc AT TIME ZONE '{zone}') AS dow, hour(created_utc AT TIME ZONE '{zone}') AS hour
             FROM comments WHERE author IS NOT NULL AND created_utc IS NOT NULL)
    SELECT u.author_key, c.dow, c.hour, CAST(count(r.author_key) AS BIGINT) AS n
    FROM users u CROSS JOIN cells c
    LEFT JOIN rows r ON r.author_key = u.author_key AND r.dow = c.dow AND r.hour = c.hour
    GROUP BY u.author_key, c.dow, c.hour"""


def _matrix_sql(schedule: str) -> str:
    hours = ",\n           ".join(
        f"CAST(sum(CASE WHEN hour = {h} THEN n ELSE 0 END) AS BIGINT) AS h{h:02d}" for h in range(24))
    return f"""
    WITH schedule AS ({schedule})
    SELECT author_key, dow,
           CASE dow WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
                    WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' ELSE 'Sat' END AS day,
           {hours}
    FROM schedule GROUP BY author_key, dow"""


POSTING_SCHEDULE_SQL = _schedule_sql()
POSTING_SCHEDULE_NEW_YORK_SQL = _schedule_sql(REPORT_ZONE)
NAMED_USER_SCHEDULE_SQL = _schedule_sql(named=NAMED_USERS)
POSTING_SCHEDULE_CELLS_WITH_ROWS_SQL = f"SELECT * FROM ({POSTING_SCHEDULE_SQL}) WHERE n > 0"
SCHEDULE_MATRIX_SQL = _matrix_sql(POSTING_SCHEDULE_SQL)

_MERGED_ROWS_SQL = """
    registered AS (SELECT DISTINCT lower(subreddit) AS name FROM communities WHERE subreddit IS NOT NULL),
    history_pairs AS (SELECT DISTINCT id, lower(author) AS author_key FROM user_comments),
    community AS (
        SELECT c.id, lower(c.author) AS author_key, c.created_utc
        FROM comments c
        WHERE c.author IS NOT NULL AND lower(c.subreddit) IN (SELECT name FROM registered)),
    merged AS (
        SELECT lower(author) AS author_key, created_utc FROM user_comments
        UNION ALL
        SELECT author_key, created_utc FROM community c
        WHERE NOT EXISTS (SELECT 1 FROM history_pairs h WHERE h.id = c.id AND h.author_key = c.author_key))"""

MERGED_SCHEDULE_SQL = f"""
    WITH {_MERGED_ROWS_SQL},
    users AS (SELECT DISTINCT lower(author) AS author_key FROM user_comments), {_CELLS_SQL}
    SELECT u.author_key, c.dow, c.hour, CAST(count(m.author_key) AS BIGINT) AS n
    FROM users u CROSS JOIN cells c
    LEFT JOIN merged m ON m.author_key = u.author_key AND m.created_utc IS NOT NULL
        AND dayofweek(m.created_utc AT TIME ZONE 'UTC') = c.dow AND hour(m.created_utc AT TIME ZONE 'UTC') = c.hour
    GROUP BY u.author_key, c.dow, c.hour"""

MERGED_SCHEDULE_MATRIX_SQL = _matrix_sql(MERGED_SCHEDULE_SQL)

MERGED_SCHEDULE_SOURCES_SQL = f"""
    WITH {_MERGED_ROWS_SQL},
    users AS (SELECT DISTINCT lower(author) AS author_key FROM user_comments),
    h AS (SELECT lower(author) AS author_key, count(*) AS n FROM user_comments
          WHERE created_utc IS NOT NULL GROUP BY 1),
    c AS (SELECT author_key, count(*) AS n,
                 count(*) FILTER (WHERE EXISTS (SELECT 1 FROM history_pairs p
                                               WHERE p.id = community.id AND p.author_key = community.author_key)) AS o
          FROM community WHERE created_utc IS NOT NULL GROUP BY 1)
    SELECT u.author_key, CAST(coalesce(h.n, 0) AS BIGINT) AS history_rows,
           CAST(coalesce(c.n, 0) AS BIGINT) AS community_rows, CAST(coalesce(c.o, 0) AS BIGINT) AS overlap_rows,
           CAST(coalesce(h.n, 0) + coalesce(c.n, 0) - coalesce(c.o, 0) AS BIGINT) AS merged_rows
    FROM users u LEFT JOIN h USING (author_key) LEFT JOIN c USING (author_key)"""

EXCLUDE_HISTORY_SQL = """
    SELECT * FROM comments c
    WHERE NOT EXISTS (SELECT 1 FROM user_comments h WHERE h.id = c.id AND lower(h.author) = lower(c.author))"""

REGISTERED_COMMENTS_SQL = """
    SELECT * FROM comments
    WHERE lower(subreddit) IN (SELECT lower(subreddit) FROM communities WHERE subreddit IS NOT NULL)"""

COMMUNITY_COUNTS_SQL = """
    SELECT lower(author) AS author_key, subreddit, CAST(count(*) AS BIGINT) AS post_count
    FROM user_comments GROUP BY 1, 2"""

COMMUNITY_SHARE_SQL = f"""
    WITH counts AS ({COMMUNITY_COUNTS_SQL})
    SELECT *, CAST(sum(post_count) OVER (PARTITION BY author_key) AS BIGINT) AS total,
           post_count / sum(post_count) OVER (PARTITION BY author_key) AS share
    FROM counts"""

SHARE_LISTING_SQL = f"""
    WITH shares AS ({COMMUNITY_SHARE_SQL}),
    tenths AS (
        SELECT *, (1000 * post_count) // total AS q, (1000 * post_count) % total AS r,
               max(length(subreddit)) OVER (PARTITION BY author_key) AS width,
               CAST(row_number() OVER (PARTITION BY author_key ORDER BY post_count DESC, subreddit) AS INT) AS rank
        FROM shares),
    rounded AS (
        SELECT *, q + CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN 1 ELSE 0 END AS t FROM tenths)
    SELECT author_key, subreddit, rank, post_count,
           ' ' || rpad(subreddit, CAST(width AS INT), ' ') || ' ' || printf('%5d', post_count) || ' ('
               || printf('%5s', CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || '%') || ')' AS line
    FROM rounded"""

ACTIVITY_SPAN_SQL = """
    SELECT lower(author) AS author_key, min(created_utc) AS oldest, max(created_utc) AS newest
    FROM user_comments WHERE created_utc IS NOT NULL GROUP BY 1"""

LONGEST_POSTING_GAP_SQL = """
    WITH instants AS (SELECT DISTINCT lower(author) AS author_key, created_utc AS ts
                      FROM user_comments WHERE created_utc IS NOT NULL),
    gaps AS (SELECT author_key, lag(ts) OVER (PARTITION BY author_key ORDER BY ts) AS gap_start, ts AS gap_end
             FROM instants),
    ranked AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS us,
                      row_number() OVER (PARTITION BY author_key
                                         ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) AS rn
               FROM gaps WHERE gap_start IS NOT NULL)
    SELECT author_key, us / 1e6 AS gap_seconds, gap_start, gap_end FROM ranked WHERE rn = 1"""

USER_ACTIVITY_TREND_SQL = """
    WITH ticks AS (SELECT t FROM generate_series(TIMESTAMP '2017-01-01 00:00:00', TIMESTAMP '2017-03-31 23:59:59',
                                                 INTERVAL 1 HOUR) g(t)),
    buckets AS (SELECT DISTINCT strftime(t, '%G%V') AS period FROM ticks),
    users AS (SELECT DISTINCT lower(author) AS author_key FROM user_comments)
    SELECT u.author_key, b.period, CAST(count(DISTINCT h.id) AS BIGINT) AS n
    FROM users u CROSS JOIN buckets b
    LEFT JOIN user_comments h ON lower(h.author) = u.author_key
        AND strftime(h.created_utc AT TIME ZONE 'UTC', '%G%V') = b.period
    GROUP BY u.author_key, b.period"""

RECENT_HISTORY_SQL = """
    WITH latest AS (SELECT lower(author) AS author_key, id, max(created_utc) AS created_utc
                    FROM comments WHERE author IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2),
    ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY author_key ORDER BY created_utc DESC, id DESC) AS INT)
                         AS rank FROM latest)
    SELECT author_key, id, created_utc, rank FROM ranked WHERE rank <= 1000"""

BY_AUTHOR_SQL = """
    SELECT * FROM comments WHERE lower(author) IN ('night_owl_quill', 'verdant_lantern')"""
