"""Trend semantics on the small fixture: distinct ids, whole edge buckets,
the whole-hour tick rule, ISO and calendar week keys, raw LIKE patterns."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from chorus.functions.text import like_pattern, term_label, term_labels
from chorus.operators import trends
from chorus.operators.buckets import period_buckets
from tests.fixtures import golden_comments

CIA, FBI = "% cia %", "% fbi %"


def series(df, col):
    out: dict[str, list[int]] = {}
    for r in df.orderBy(col, "period").collect():
        out.setdefault(r[col], []).append(r["n"])
    return out


def periods(df):
    return sorted({r["period"] for r in df.collect()})


def test_any_term_counts_distinct_ids(spark):
    t = trends.community_trend(golden_comments(spark), [CIA, FBI], "2017-01-01", "2017-01-04 23:59:59", "day")
    assert series(t, "subreddit") == {"alpha": [1, 1, 0, 0], "beta": [0, 1, 0, 1]}


def test_one_series_per_term(spark):
    t = trends.term_trend(golden_comments(spark), "alpha", [CIA, FBI], "2017-01-01", "2017-01-04 23:59:59", "day")
    assert series(t, "term") == {"cia": [1, 1, 0, 0], "fbi": [0, 1, 0, 0]}


def test_edge_day_counts_whole(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-02 11:00", "2017-01-02 12:00", "day")
    assert periods(t) == ["20170102"]
    assert series(t, "subreddit") == {"alpha": [1], "beta": [1]}


def test_hour_needs_a_whole_hour_tick(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-02 10:30", "2017-01-02 11:30", "hour")
    assert periods(t) == ["2017010211"]
    assert series(t, "subreddit") == {"alpha": [0], "beta": [0]}


def test_iso_week_key(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-01", "2017-01-08 23:59:59", "week")
    assert periods(t) == ["201652", "201701"]
    assert series(t, "subreddit") == {"alpha": [1, 1], "beta": [0, 1]}


def test_calendar_week_key_merges_year_ends(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-01", "2017-01-08 23:59:59", "week",
                               week_key="calendar")
    assert periods(t) == ["201701", "201752"]
    assert series(t, "subreddit") == {"alpha": [1, 2], "beta": [1, 0]}


def test_pattern_is_not_lower_cased(spark):
    t = trends.community_trend(golden_comments(spark), ["%CIA%"], "2017-01-01", "2017-01-04 23:59:59", "day")
    assert {r["n"] for r in t.collect()} == {0}


def test_hourly_terms_keep_the_term_label(spark):
    t = trends.term_trend(golden_comments(spark), "alpha", [CIA, FBI], "2017-01-02 10:00", "2017-01-02 11:00", "hour")
    assert t.columns == ["term", "period", "n"]
    assert series(t, "term") == {"cia": [1, 0], "fbi": [1, 0]}


def test_excluded_terms(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-01", "2017-01-04 23:59:59", "day",
                               exclude=["%fbi%"])
    assert series(t, "subreddit") == {"alpha": [1, 0, 0, 0], "beta": [0, 1, 0, 0]}


def test_month_grain(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2016-12-31 10:30", "2017-02-01 00:00", "month")
    assert periods(t) == ["201612", "201701", "201702"]


def test_reversed_bounds_and_rows_are_series_times_buckets(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-04 23:59:59", "2017-01-01", "day")
    assert t.count() == 2 * 4


def test_approximate_counts_are_close(spark):
    exact = {(r[0], r[1]): r[2] for r in trends.community_trend(
        golden_comments(spark), [CIA, FBI], "2017-01-01", "2017-01-04 23:59:59", "day").collect()}
    approx = {(r[0], r[1]): r[2] for r in trends.community_trend(
        golden_comments(spark), [CIA, FBI], "2017-01-01", "2017-01-04 23:59:59", "day", approx=True).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1 and (approx[k] == 0) == (n == 0)


def test_stacking_follows_given_order(spark):
    t = trends.community_trend(golden_comments(spark), [CIA, FBI], "2017-01-02", "2017-01-02 23:00", "day")
    stacked = {r["subreddit"]: (r["y0"], r["y1"]) for r in trends.stack_series(t, "subreddit", ["beta", "alpha"]).collect()}
    assert stacked == {"beta": (0, 1), "alpha": (1, 2)}


def test_matrix_has_no_null_cells(spark):
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-01", "2017-01-08 23:59:59", "week")
    m = trends.trend_matrix(t, "subreddit", ["201652", "201701"]).orderBy("subreddit").collect()
    assert [tuple(r) for r in m] == [("alpha", 1, 1), ("beta", 0, 1)]


def test_term_labels():
    assert term_label(" %it's% ") == "its"
    with pytest.raises(ValueError):
        term_labels(["%cia%", "% cia %"])


def test_backslash_before_ordinary_character_is_dropped():
    assert like_pattern(r"%a\bc%") == "%abc%"
    assert like_pattern(r"%100\%%") == r"%100\%%"


def test_period_keys_come_from_whole_hours(spark):
    p = period_buckets(spark, "2016-12-30 10:30:00", "2017-01-17 12:00:00", "hour")
    assert p.keys[0] == "2016123011" and p.keys[-1] == "2017011712"
    assert period_buckets(spark, "2017-01-01 10:10", "2017-01-01 10:50", "hour").keys == ()


def test_store_partitions_are_pruned(spark):
    from chorus.plans.loading import comment_store
    from chorus.session import run_folder

    store = comment_store(f"{run_folder(spark, 'test-prune')}/comments")
    store.append(golden_comments(spark))
    stored = store.read_partitioned(spark)
    t = trends.community_trend(stored, [CIA, FBI], "2017-01-01", "2017-01-04 23:59:59", "day")
    assert series(t, "subreddit") == {"alpha": [1, 1, 0, 0], "beta": [0, 1, 0, 1]}
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        scan = re.sub(r"#\d+", "", t._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(created_date), (created_date >= 2017-01-01), (created_date <= 2017-01-04)]" in scan


def test_series_can_come_from_a_list_of_communities(spark):
    listed = spark.createDataFrame([("alpha",), ("gamma",)], "subreddit string")
    t = trends.community_trend(golden_comments(spark), [CIA], "2017-01-01", "2017-01-02 23:00", "day", series=listed)
    assert series(t, "subreddit") == {"alpha": [1, 1], "gamma": [0, 0]}


@pytest.mark.parametrize("grain,week_key", [("hour", "iso"), ("day", "iso"), ("week", "iso"), ("week", "calendar"),
                                            ("month", "iso")])
def test_period_keys_equal_the_row_keys(spark, grain, week_key):
    from pyspark.sql import functions as F

    from chorus.functions.time import bucket_key
    from chorus.operators.buckets import time_spine

    start, end = "2015-12-20 00:00:00", "2021-01-10 23:00:00"
    spine = time_spine(spark, start, end)
    expected = sorted(r[0] for r in spine.select(bucket_key("base", grain, week_key).alias("k")).distinct().collect())
    assert list(period_buckets(spark, start, end, grain, week_key).keys) == expected
    bounds = spine.agg(F.min(F.unix_micros("base")), F.max(F.unix_micros("base"))).first()
    assert tuple(bounds) == tuple(int(datetime(*d, tzinfo=timezone.utc).timestamp()) * 1_000_000
                                  for d in ((2015, 12, 20), (2021, 1, 10, 23)))
