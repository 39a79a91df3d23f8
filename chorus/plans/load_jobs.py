"""Load jobs over a folder of tables: the given stored tables are the
stores' existing snapshots, and new rows go to a fresh folder of this run
under the session's checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions.time import day_label
from chorus.operators import registry
from chorus.operators.dedup import audit_counts, new_records as unstored_ids
from chorus.operators.normalize import normalize_comments, normalize_history, normalize_submissions
from chorus.operators.threads import flatten_threads
from chorus.operators.validate import rejected_records as rejects
from chorus.plans.loading import (UserProfile, classify, comment_store, history_store, load_batch,
                                  newest_history, submission_store, user_profile)
from chorus.plans.store_reports import FLATTEN_THREADS_SQL
from chorus.session import run_folder
from chorus.sources.stores import write_table
from chorus.sources.tables import load, table_path

HISTORY_CAP = 1000
PROFILED_USER = "pebblemarmot"


def _load(spark, tables_dir, job, normalized, table, store_factory, limits, keys=("id",)) -> DataFrame:
    """Load a batch; returns what the store's append folder holds after it."""
    run = run_folder(spark, job)
    store = store_factory(f"{run}/{table}", [table_path(tables_dir, table)])
    load_batch(normalized, store, f"{run}/staging", limits, keys,
               rejected_location=f"{run}/{table}_rejected", audit_location=f"{run}/{table}_audit")
    return store.read_appended(spark)


def append_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment records appended to the comment store; returns the rows appended."""
    raw = normalize_comments(load(spark, tables_dir, "raw_comments"))
    return _load(spark, tables_dir, "append_comments", raw, "comments", comment_store,
                 schemas.COMMENT_LIMITS)


def comment_backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of fetched trees appended to the comment store; returns the rows appended."""
    flat = flatten_threads(load(spark, tables_dir, "threads"))
    return _load(spark, tables_dir, "comment_backfill_load", flat, "comments", comment_store,
                 schemas.COMMENT_LIMITS)


def submission_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed submissions appended to the submission store; returns the rows appended."""
    raw = normalize_submissions(load(spark, tables_dir, "raw_submissions"))
    return _load(spark, tables_dir, "submission_load", raw, "submissions", submission_store,
                 schemas.SUBMISSION_LIMITS)


def _profile(spark: SparkSession, tables_dir: str, job: str, users: list[str] | None = None) -> UserProfile:
    run = run_folder(spark, job)
    store = history_store(f"{run}/user_comments", [table_path(tables_dir, "user_comments")])
    return user_profile(load(spark, tables_dir, "raw_history"), load(spark, tables_dir, "comments"),
                        load(spark, tables_dir, "communities"), store, f"{run}/staging", HISTORY_CAP, users=users)


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed histories (newest 1,000 per user) appended to the history store."""
    raw = load(spark, tables_dir, "raw_history")
    listing = newest_history(normalize_history(raw), HISTORY_CAP)
    return _load(spark, tables_dir, "history_load", listing, "user_comments", history_store,
                 schemas.HISTORY_LIMITS, ("author_key", "id"))


def user_profile_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed histories, then the merged schedule of their users."""
    return _profile(spark, tables_dir, "user_profile_schedule").schedule


def user_profile_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed histories, then each of their users' community shares."""
    return _profile(spark, tables_dir, "user_profile_share").share


def named_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of one named user: load their landed history, then list their communities with
    each one's share of their posts, and their merged schedule by weekday and hour."""
    profile = _profile(spark, tables_dir, "named_user_profile", [PROFILED_USER])
    communities = profile.share.select(F.lit("community").alias("section"), F.col("subreddit").alias("item"),
                                       F.col("post_count").alias("n"), "share")
    hour = F.lpad(F.col("hour").cast("string"), 2, "0")
    cells = profile.schedule.select(F.lit("schedule").alias("section"), F.concat_ws(" ", day_label("dow"), hour).alias("item"),
                                    "n", F.lit(None).cast("double").alias("share"))
    return communities.unionByName(cells)


def normalize_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment records in the stored comment layout, one row per record."""
    return normalize_comments(load(spark, tables_dir, "raw_comments"))


def normalize_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed submission records in the stored submission layout, one row per record."""
    return normalize_submissions(load(spark, tables_dir, "raw_submissions"))


def normalize_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed history records in the stored history layout, one row per record."""
    return normalize_history(load(spark, tables_dir, "raw_history"))


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment ids not yet stored, each with the number of records carrying it."""
    return unstored_ids(load(spark, tables_dir, "raw_comments"), load(spark, tables_dir, "comments"))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment records that cannot be stored, with the first reason each fails."""
    return rejects(normalize_comments(load(spark, tables_dir, "raw_comments")), schemas.COMMENT_LIMITS)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted / skipped / failed counts a load of the landed comments would report."""
    batch = normalize_comments(load(spark, tables_dir, "raw_comments"))
    classified = classify(batch, load(spark, tables_dir, "comments"), ["id"], schemas.COMMENT_LIMITS)
    return audit_counts(classified, ["id"])


def register_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry updated with the comment store's communities, written to this run's folder."""
    updated = registry.register_communities(load(spark, tables_dir, "communities"), load(spark, tables_dir, "comments"))
    location = f"{run_folder(spark, 'register_communities')}/communities"
    write_table(updated, location)
    return spark.read.schema(schemas.COMMUNITIES).parquet(location)


# DuckDB statements of what the jobs above return, over views named after the tables.

_EDITED_SQL = """CASE WHEN edited IS NULL OR edited IN ('', 'false') THEN false
                WHEN try_cast(edited AS DOUBLE) = 0 THEN false ELSE true END"""

NORMALIZED_COMMENTS_SQL = f"""
    SELECT id, subreddit, parent_id, link_id, replace(author, chr(0), '') AS author,
           to_timestamp(created) AS created, to_timestamp(created_utc) AS created_utc,
           author_flair_text, author_flair_css_class AS author_flair_css,
           {_EDITED_SQL} AS edited,
           replace(body, chr(0), '') AS body
    FROM raw_comments"""

NORMALIZED_SUBMISSIONS_SQL = """
    SELECT id, subreddit, replace(author, chr(0), '') AS author, author_flair_text,
           author_flair_css_class AS author_flair_css, to_timestamp(created) AS created,
           to_timestamp(created_utc) AS created_utc, domain, downs, ups, score, num_comments, name, permalink, url,
           replace(selftext, chr(0), '') AS selftext, title
    FROM raw_submissions"""

NORMALIZED_HISTORY_SQL = """
    SELECT id, replace(author, chr(0), '') AS author, subreddit, to_timestamp(created) AS created,
           to_timestamp(created_utc) AS created_utc, author_flair_text, author_flair_css_class AS author_flair_css,
           link_permalink, replace(body, chr(0), '') AS body
    FROM raw_history"""

NEW_RECORDS_SQL = """
    SELECT id, CAST(count(*) AS BIGINT) AS records FROM raw_comments r
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.id = r.id)
    GROUP BY id"""

REASON_SQL = """CASE WHEN id IS NULL THEN 'null_id'
             WHEN length(id) > 15 THEN 'too_long:id'
             WHEN length(subreddit) > 50 THEN 'too_long:subreddit'
             WHEN length(parent_id) > 15 THEN 'too_long:parent_id'
             WHEN length(link_id) > 15 THEN 'too_long:link_id'
             WHEN length(author) > 20 THEN 'too_long:author'
             WHEN length(author_flair_text) > 100 THEN 'too_long:author_flair_text'
             WHEN length(author_flair_css) > 100 THEN 'too_long:author_flair_css'
             WHEN length(body) > 50000 THEN 'too_long:body'
             WHEN contains(id, chr(0)) OR contains(subreddit, chr(0)) OR contains(parent_id, chr(0))
                  OR contains(link_id, chr(0)) OR contains(author, chr(0)) OR contains(author_flair_text, chr(0))
                  OR contains(author_flair_css, chr(0)) OR contains(body, chr(0)) THEN 'nul'
        END"""

REJECTED_RECORDS_SQL = f"""
    WITH normalized AS ({NORMALIZED_COMMENTS_SQL})
    SELECT id, reject_reason FROM (SELECT id, {REASON_SQL} AS reject_reason FROM normalized)
    WHERE reject_reason IS NOT NULL"""

INGEST_AUDIT_SQL = f"""
    WITH normalized AS ({NORMALIZED_COMMENTS_SQL}),
    tagged AS (SELECT id, {REASON_SQL} IS NULL AS valid,
                      id IN (SELECT id FROM comments WHERE id IS NOT NULL) AS known FROM normalized),
    per_id AS (SELECT id, count(*) AS n, bool_or(valid) AS any_valid, bool_or(known) AS known
               FROM tagged WHERE id IS NOT NULL GROUP BY id),
    statuses(status) AS (VALUES ('inserted'), ('skipped'), ('failed')),
    counts AS (
        SELECT 'inserted' AS status, count(*) FILTER (WHERE NOT known AND any_valid) AS n FROM per_id
        UNION ALL
        SELECT 'skipped', coalesce(sum(CASE WHEN known THEN n ELSE n - 1 END), 0) FROM per_id
        UNION ALL
        SELECT 'failed', count(*) FILTER (WHERE NOT known AND NOT any_valid)
                         + (SELECT count(*) FROM tagged WHERE id IS NULL) FROM per_id)
    SELECT s.status, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM statuses s LEFT JOIN counts c USING (status)"""

UPDATED_REGISTRY_SQL = """
    WITH names AS (
        SELECT subreddit, 0 AS source FROM communities WHERE subreddit IS NOT NULL
        UNION ALL
        SELECT DISTINCT subreddit, 1 FROM comments),
    ranked AS (SELECT subreddit, row_number() OVER (PARTITION BY lower(subreddit) ORDER BY source, subreddit) AS rn
               FROM names)
    SELECT subreddit FROM ranked WHERE rn = 1"""

# The loads keep, of several valid records of one new key, the greatest by
# their columns in layout order (nulls lowest).  Ordering every column
# descending with nulls last picks the same record in DuckDB.


def _greatest_first(columns: list[str], keys: tuple[str, ...]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in keys)


def _nul_in(columns: list[str]) -> str:
    return " OR ".join(f"contains({c}, chr(0))" for c in columns)


_COMMENT_COLUMNS = schemas.column_names(schemas.COMMENTS)
_HISTORY_COLUMNS = schemas.column_names(schemas.USER_COMMENTS)
_SUBMISSION_COLUMNS = schemas.column_names(schemas.SUBMISSIONS)


def appended_sql(normalized: str, stored: str, columns: list[str], reason: str) -> str:
    return f"""
    WITH normalized AS ({normalized}),
    fresh AS (SELECT * FROM normalized
              WHERE id IS NOT NULL AND ({reason}) IS NULL
                AND id NOT IN (SELECT id FROM {stored} WHERE id IS NOT NULL)),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_greatest_first(columns, ('id',))}) AS rn
               FROM fresh)
    SELECT {', '.join(columns)} FROM ranked WHERE rn = 1"""


SUBMISSION_REASON_SQL = f"""CASE WHEN id IS NULL THEN 'null_id'
             WHEN length(id) > 15 OR length(subreddit) > 50 OR length(author) > 20
                  OR length(author_flair_text) > 100 OR length(author_flair_css) > 100 OR length(domain) > 1000
                  OR length(name) > 15 OR length(permalink) > 100 OR length(url) > 1000
                  OR length(selftext) > 40000 OR length(title) > 1000 THEN 'too_long'
             WHEN {_nul_in(['id', 'subreddit', 'author', 'author_flair_text', 'author_flair_css', 'domain', 'name',
                            'permalink', 'url', 'selftext', 'title'])} THEN 'nul' END"""

HISTORY_REASON_SQL = f"""CASE WHEN id IS NULL THEN 'null_id'
             WHEN length(id) > 15 OR length(subreddit) > 50 OR length(author) > 20
                  OR length(author_flair_text) > 100 OR length(author_flair_css) > 100
                  OR length(body) > 50000 THEN 'too_long'
             WHEN {_nul_in(['id', 'author', 'subreddit', 'author_flair_text', 'author_flair_css', 'link_permalink',
                            'body'])} THEN 'nul' END"""

APPENDED_COMMENTS_SQL = appended_sql(NORMALIZED_COMMENTS_SQL, "comments", _COMMENT_COLUMNS, REASON_SQL)
APPENDED_SUBMISSIONS_SQL = appended_sql(NORMALIZED_SUBMISSIONS_SQL, "submissions", _SUBMISSION_COLUMNS,
                                         SUBMISSION_REASON_SQL)


APPENDED_THREAD_COMMENTS_SQL = appended_sql(FLATTEN_THREADS_SQL, "comments", _COMMENT_COLUMNS, REASON_SQL)


APPENDED_HISTORY_SQL = f"""
    WITH normalized AS ({NORMALIZED_HISTORY_SQL}),
    keyed AS (SELECT *, lower(author) AS author_key FROM normalized),
    latest AS (SELECT author_key, id, max(created_utc) AS t FROM keyed WHERE created_utc IS NOT NULL GROUP BY 1, 2),
    kept AS (SELECT author_key, id FROM (
                 SELECT *, row_number() OVER (PARTITION BY author_key ORDER BY t DESC, id DESC) AS rn FROM latest)
             WHERE rn <= {HISTORY_CAP}),
    fresh AS (SELECT k.* FROM keyed k JOIN kept USING (author_key, id)
              WHERE ({HISTORY_REASON_SQL}) IS NULL
                AND NOT EXISTS (SELECT 1 FROM user_comments u WHERE u.id = k.id AND lower(u.author) = k.author_key)),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY author_key, id
                                            ORDER BY {_greatest_first(_HISTORY_COLUMNS, ('id',))}) AS rn
               FROM fresh)
    SELECT {', '.join(_HISTORY_COLUMNS)} FROM ranked WHERE rn = 1"""

_PROFILE_HISTORY_SQL = f"""
    loaded AS (SELECT * FROM user_comments UNION ALL SELECT * FROM ({APPENDED_HISTORY_SQL})),
    users AS (SELECT DISTINCT lower(replace(author, chr(0), '')) AS author_key FROM raw_history)"""

PROFILE_SHARE_SQL = f"""
    WITH {_PROFILE_HISTORY_SQL},
    counts AS (SELECT lower(author) AS author_key, subreddit, count(*) AS post_count FROM loaded
               WHERE lower(author) IN (SELECT author_key FROM users) GROUP BY 1, 2)
    SELECT author_key, subreddit, CAST(post_count AS BIGINT) AS post_count,
           CAST(sum(post_count) OVER (PARTITION BY author_key) AS BIGINT) AS total,
           post_count / sum(post_count) OVER (PARTITION BY author_key) AS share
    FROM counts"""

PROFILE_SCHEDULE_SQL = f"""
    WITH {_PROFILE_HISTORY_SQL},
    registered AS (SELECT DISTINCT lower(subreddit) AS name FROM communities WHERE subreddit IS NOT NULL),
    pairs AS (SELECT DISTINCT id, lower(author) AS author_key FROM loaded),
    merged AS (
        SELECT lower(author) AS author_key, created_utc FROM loaded
        UNION ALL
        SELECT lower(c.author), c.created_utc FROM comments c
        WHERE c.author IS NOT NULL AND lower(c.subreddit) IN (SELECT name FROM registered)
          AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.id = c.id AND p.author_key = lower(c.author))),
    cells AS (SELECT CAST(d AS INT) AS dow, CAST(h AS INT) AS hour FROM range(7) a(d), range(24) b(h))
    SELECT u.author_key, c.dow, c.hour, CAST(count(m.author_key) AS BIGINT) AS n
    FROM users u CROSS JOIN cells c
    LEFT JOIN merged m ON m.author_key = u.author_key AND m.created_utc IS NOT NULL
        AND dayofweek(m.created_utc AT TIME ZONE 'UTC') = c.dow AND hour(m.created_utc AT TIME ZONE 'UTC') = c.hour
    GROUP BY u.author_key, c.dow, c.hour"""

NAMED_USER_PROFILE_SQL = f"""
    SELECT 'community' AS section, subreddit AS item, post_count AS n, share
    FROM ({PROFILE_SHARE_SQL}) WHERE author_key = '{PROFILED_USER}'
    UNION ALL
    SELECT 'schedule', ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dow + 1] || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0'), n, NULL
    FROM ({PROFILE_SCHEDULE_SQL}) WHERE author_key = '{PROFILED_USER}'"""
