"""Jobs that keep all stores current: the id catalogue, and the nightly run over every store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import registry
from chorus.operators.normalize import normalize_comments, normalize_history, normalize_submissions
from chorus.operators.threads import flatten_threads
from chorus.operators.validate import rejected_records
from chorus.plans import load_jobs
from chorus.plans.loading import comment_store, history_store, load_batch, newest_history, submission_store
from chorus.plans.store_reports import FLATTEN_THREADS_SQL
from chorus.session import run_folder
from chorus.sources.catalogue import IdCatalogue
from chorus.sources.stores import write_table
from chorus.sources.tables import load, table_path


def id_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List all stored comment ids, load the landed comments through that list, and return it as it stands then."""
    run = run_folder(spark, "id_catalogue")
    store = comment_store(f"{run}/comments", [table_path(tables_dir, "comments")])
    catalogue = IdCatalogue(f"{run}/ids")
    catalogue.create(store.read(spark))
    load_batch(normalize_comments(load(spark, tables_dir, "raw_comments")), store, f"{run}/staging", schemas.COMMENT_LIMITS,
               rejected_location=f"{run}/comments_rejected", audit_location=f"{run}/comments_audit", catalogue=catalogue)
    return catalogue.read(spark)


def nightly_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything that landed into its store, then update the registry; one row
    per store says how it grew and how many landed records it turned away."""
    run = run_folder(spark, "nightly_update")
    landed = normalize_comments(load(spark, tables_dir, "raw_comments")).unionByName(flatten_threads(load(spark, tables_dir, "threads")))
    histories = normalize_history(load(spark, tables_dir, "raw_history"))
    loads = [("comments", landed, landed, comment_store, schemas.COMMENT_LIMITS, ("id",)),
             ("submissions", *[normalize_submissions(load(spark, tables_dir, "raw_submissions"))] * 2, submission_store, schemas.SUBMISSION_LIMITS, ("id",)),
             ("user_comments", histories, newest_history(histories, load_jobs.HISTORY_CAP), history_store, schemas.HISTORY_LIMITS, ("author_key", "id"))]
    report, stores = [], {}
    for name, records, batch, factory, limits, keys in loads:
        store = stores[name] = factory(f"{run}/{name}", [table_path(tables_dir, name)])
        before = store.read(spark).count()
        load_batch(batch, store, f"{run}/{name}_staging", limits, keys, f"{run}/{name}_rejected", f"{run}/{name}_audit")
        report.append((name, before, store.read_appended(spark).count(), rejected_records(records, limits).count(), store.read(spark).count()))
    known = load(spark, tables_dir, "communities")
    write_table(registry.register_communities(known, stores["comments"].read(spark)), f"{run}/communities")
    registered = spark.read.schema(schemas.COMMUNITIES).parquet(f"{run}/communities")
    folded = lambda names: names.select(F.lower("subreddit").alias("name")).where("name IS NOT NULL").distinct()
    report.append(("communities", known.count(), folded(registered).join(folded(known), "name", "left_anti").count(), 0, registered.count()))
    return spark.createDataFrame(report, "store string, rows_before bigint, inserted bigint, rejected bigint, rows_after bigint")


# DuckDB statements of what the jobs above return, over views named after the tables.

ID_CATALOGUE_SQL = f"""
    SELECT id, CAST(count(*) AS BIGINT) AS copies, false AS is_new FROM comments GROUP BY id
    UNION ALL
    SELECT id, CAST(1 AS BIGINT), true FROM ({load_jobs.APPENDED_COMMENTS_SQL})"""

_LANDED_COMMENTS_SQL = f"SELECT * FROM ({load_jobs.NORMALIZED_COMMENTS_SQL}) UNION ALL BY NAME SELECT * FROM ({FLATTEN_THREADS_SQL})"
_APPENDED_SQL = load_jobs.appended_sql(_LANDED_COMMENTS_SQL, "comments", schemas.column_names(schemas.COMMENTS), load_jobs.REASON_SQL)
_GROWN = "SELECT '{0}' AS store, (SELECT count(*) FROM {0}) AS before, (SELECT count(*) FROM ({1})) AS inserted, (SELECT count(*) FROM ({2}) WHERE ({3}) IS NOT NULL) AS rejected"

NIGHTLY_UPDATE_SQL = f"""
    WITH grown AS (
        {_GROWN.format("comments", _APPENDED_SQL, _LANDED_COMMENTS_SQL, load_jobs.REASON_SQL)}
        UNION ALL {_GROWN.format("submissions", load_jobs.APPENDED_SUBMISSIONS_SQL, load_jobs.NORMALIZED_SUBMISSIONS_SQL, load_jobs.SUBMISSION_REASON_SQL)}
        UNION ALL {_GROWN.format("user_comments", load_jobs.APPENDED_HISTORY_SQL, load_jobs.NORMALIZED_HISTORY_SQL, load_jobs.HISTORY_REASON_SQL)}),
    known AS (SELECT DISTINCT lower(subreddit) AS name FROM communities WHERE subreddit IS NOT NULL),
    seen AS (SELECT DISTINCT lower(subreddit) AS name FROM (SELECT subreddit FROM comments UNION ALL SELECT subreddit FROM ({_APPENDED_SQL})))
    SELECT store, before AS rows_before, inserted, rejected, before + inserted AS rows_after FROM grown
    UNION ALL
    SELECT 'communities', (SELECT count(*) FROM communities), (SELECT count(*) FROM seen WHERE name NOT IN (SELECT name FROM known)), 0,
           (SELECT count(*) FROM (SELECT name FROM known UNION SELECT name FROM seen))"""
