"""Schedules, merged schedules, shares and spans on the small fixture."""

from __future__ import annotations

from chorus.functions.fmt import percent_text
from chorus.operators import profiles, schedules
from tests.fixtures import at, golden_comments, golden_communities, golden_history, rows_of
from chorus import schemas


def cells(df):
    return {(r["dow"], r["hour"]): r["n"] for r in df.collect()}


def test_repeated_rows_count_each_time(spark):
    s = schedules.posting_schedule(golden_comments(spark), users=["bob"])
    c = cells(s)
    assert len(c) == 168
    assert {k: v for k, v in c.items() if v} == {(1, 10): 2, (3, 9): 1, (3, 12): 1}


def test_sparse_schedule_lists_only_busy_cells(spark):
    s = schedules.posting_schedule(golden_comments(spark), dense=False).where("author_key = 'bob'")
    assert cells(s) == {(1, 10): 2, (3, 9): 1, (3, 12): 1}


def test_merged_schedule_counts_an_overlap_once(spark):
    s = schedules.merged_schedule(golden_history(spark), golden_comments(spark), golden_communities(spark))
    c = {k: v for k, v in cells(s.where("author_key = 'ann'")).items() if v}
    assert c == {(0, 0): 1, (1, 10): 1, (1, 23): 1, (6, 23): 1}
    sources = schedules.merged_schedule_sources(golden_history(spark), golden_comments(spark),
                                                golden_communities(spark)).collect()
    assert [tuple(r) for r in sources] == [("ann", 3, 3, 2, 4)]


def test_matrix_has_seven_labelled_days(spark):
    m = schedules.schedule_matrix(golden_comments(spark), users=["bob"]).orderBy("dow").collect()
    assert [r["day"] for r in m] == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
    assert m[1]["h10"] == 2 and m[3]["h09"] == 1 and m[3]["h12"] == 1


def test_share_and_span(spark):
    share = {r["subreddit"]: (r["post_count"], r["total"]) for r in profiles.community_share(golden_history(spark)).collect()}
    assert share == {"alpha": (2, 3), "gamma": (1, 3)}
    span = profiles.activity_span(golden_history(spark)).collect()
    assert [tuple(r) for r in span] == [("ann", at("2017-01-01 00:00:00").replace(tzinfo=None),
                                         at("2017-01-07 23:30:00").replace(tzinfo=None))]


def test_published_share_listing(spark):
    counts = {"CasualCoffeeTalk": 475, "PixelGardening": 76, "MapMakers": 52, "ChessPuzzlesDaily": 47,
              "AquascapeArt": 34, "BoardGameNights": 34, "LanguageSwap": 26}
    filler = 966 - sum(counts.values())
    extra = {f"filler{i:02d}": min(25, filler - 25 * i) for i in range((filler + 24) // 25)}
    rows = []
    for name, n in {**counts, **extra}.items():
        rows += [dict(id=f"{name}{k}", author="reader", subreddit=name) for k in range(n)]
    listing = profiles.share_listing(rows_of(spark, schemas.USER_COMMENTS, rows)).orderBy("rank").collect()
    tails = [r["line"][-14:] for r in listing[:7]]
    assert tails == ["   475 (49.2%)", "    76 ( 7.9%)", "    52 ( 5.4%)", "    47 ( 4.9%)",
                     "    34 ( 3.5%)", "    34 ( 3.5%)", "    26 ( 2.7%)"]
    assert listing[4]["subreddit"] == "AquascapeArt" and listing[5]["subreddit"] == "BoardGameNights"
    width = max(len(n) for n in {**counts, **extra})
    assert all(len(r["line"]) == 1 + width + 1 + 5 + 2 + 5 + 1 for r in listing)


def test_percent_rounds_exact_ties_to_even(spark):
    got = spark.createDataFrame([(1, 16), (7, 2000), (3, 16), (1, 3), (2, 3), (966, 966)], "p long, t long") \
        .select(percent_text("p", "t")).collect()
    assert [r[0] for r in got] == ["6.2%", "0.4%", "18.8%", "33.3%", "66.7%", "100.0%"]


def test_old_rows_count_and_unknown_named_users_get_zeros(spark):
    old = rows_of(spark, schemas.COMMENTS, [dict(id="o1", subreddit="alpha", author="Old",
                                                 created_utc=at("2009-05-03 07:00:00"))])
    s = schedules.posting_schedule(old, users=["old", "ghost"])
    by_user: dict[str, int] = {}
    for r in s.collect():
        by_user[r["author_key"]] = by_user.get(r["author_key"], 0) + r["n"]
    assert by_user == {"old": 1, "ghost": 0}
    assert s.count() == 2 * 168


def test_exclude_history_keeps_authorless_rows(spark):
    kept = schedules.exclude_history(golden_comments(spark), golden_history(spark))
    ids = sorted(r["id"] for r in kept.collect())
    assert ids == ["c3", "c3", "c4", "c5", "c6", "c7"]


def test_longest_gap_prefers_earliest(spark):
    rows = [dict(id=str(i), author="Gap", subreddit="a", created_utc=at(t)) for i, t in enumerate(
        ["2017-01-01 00:00:00", "2017-01-01 01:00:00", "2017-01-02 01:00:00", "2017-01-03 01:00:00",
         "2017-01-03 01:00:00"])]
    g = profiles.longest_posting_gap(rows_of(spark, schemas.USER_COMMENTS, rows)).collect()[0]
    assert g["gap_seconds"] == 86400.0
    assert g["gap_start"] == at("2017-01-01 01:00:00").replace(tzinfo=None)


def test_recent_history_ranks_newest_first(spark):
    rows = [dict(id=i, author="Top", subreddit="a", created_utc=at(t)) for i, t in
            [("a", "2017-01-01 00:00:00"), ("b", "2017-01-02 00:00:00"), ("c", "2017-01-02 00:00:00"),
             ("a", "2017-01-03 00:00:00")]]
    r = profiles.recent_history(rows_of(spark, schemas.COMMENTS, rows), n=2).orderBy("rank").collect()
    assert [(x["id"], x["rank"]) for x in r] == [("a", 1), ("c", 2)]


def test_newest_ids_among_many_repeats(spark):
    from chorus.operators.profiles import newest_ids

    rows = [dict(id=f"c{i}", subreddit="a", created_utc=at(f"2017-01-{1 + i:02}")) for i in range(20) for _ in range(1 + 40 * (i > 16))]
    frame = rows_of(spark, schemas.COMMENTS, rows + [dict(id="undated", subreddit="a")])
    assert [r["id"] for r in newest_ids(frame, 5).orderBy("rank").collect()] == ["c19", "c18", "c17", "c16", "c15"]
    assert newest_ids(frame, 100).count() == 20
