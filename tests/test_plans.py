"""Physical-plan checks: no Python in the plans, filters reach the scan,
one comment scan per term comparison, the registry is broadcast."""

from __future__ import annotations

from chorus.plans import trend_reports, user_reports
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_scan_is_pruned_and_has_no_python(spark, data_root):
    p = plan(trend_reports.community_trend_day(spark, tables_dir(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc" in p
    assert "ReadSchema: struct<id:string,subreddit:string,created_utc:timestamp,body:string>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_term_trend_reads_the_comments_once(spark, data_root):
    p = plan(trend_reports.term_trend_day(spark, tables_dir(data_root, "sf0.001")))
    assert p.count("FileScan parquet") == 1


def test_registry_is_broadcast(spark, data_root):
    p = plan(user_reports.registered_comments(spark, tables_dir(data_root, "sf0.001")))
    assert "BroadcastExchange" in p and "SortMergeJoin" not in p


def test_schedule_needs_no_join(spark, data_root):
    p = plan(user_reports.posting_schedule(spark, tables_dir(data_root, "sf0.001")))
    assert "Join" not in p
