"""Influence, overlaps, sittings, phrases and bursts on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import engagement, network, topics
from chorus.session import setting
from chorus.sources.tables import load
from tests.conftest import tables_dir
from tests.fixtures import at, rows_of


def solved(edges, users, damping=0.85):
    """Influence by a direct solution of its equations."""
    n, place = len(users), {u: i for i, u in enumerate(users)}
    moves = np.zeros((n, n))
    for (u, v), w in edges.items():
        moves[place[v], place[u]] = w
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_influence_solves_its_equations(spark):
    comment = lambda i, author, parent: dict(id=i, subreddit="a", author=author, parent_id=parent)
    comments = [comment("1", "Ann", "t3_s"), comment("1", "ann", "t3_s"), comment("2", "bob", "t1_1"), comment("3", "cat", "t1_1"), comment("4", "cat", "t1_2"),
                comment("5", "ANN", "t1_1"), comment("6", "dan", "t1_6x"), comment("7", None, "t1_2"), comment("8", "cat", "t1_7"), comment("9", "eve", "t1_10"),
                comment("10", "fay", "t1_9")]
    submissions = [dict(id="s", subreddit="a", author="Gus"), dict(id="t", subreddit="a", author=None)]
    got = {r["author_key"]: r for r in network.user_influence(rows_of(spark, schemas.COMMENTS, comments), rows_of(spark, schemas.SUBMISSIONS, submissions)).collect()}
    edges = {("ann", "gus"): 1, ("bob", "ann"): 1, ("cat", "ann"): 1, ("cat", "bob"): 1, ("eve", "fay"): 1, ("fay", "eve"): 1}
    expected = solved(edges, sorted(["ann", "bob", "cat", "dan", "eve", "fay", "gus"]))
    assert got.keys() == expected.keys()
    assert all(abs(got[u]["influence"] - expected[u]) < 1e-8 for u in expected)
    assert abs(sum(r["influence"] for r in got.values()) - 1) < 1e-9
    assert {u: (r["repliers"], r["replies"]) for u, r in got.items() if r["replies"]} == {"gus": (1, 1), "ann": (2, 2), "bob": (1, 1), "eve": (1, 1), "fay": (1, 1)}


def test_influence_passes_no_table_through_the_driver(spark):
    comments = [dict(id=str(i), subreddit="a", author=f"user{i % 7}", parent_id=f"t1_{i // 2}") for i in range(1, 40)]
    with setting(spark, "spark.sql.maxBroadcastTableSize", "1b"):  # any broadcast fails
        found = network.user_influence(rows_of(spark, schemas.COMMENTS, comments), rows_of(spark, schemas.SUBMISSIONS, [])).collect()
    assert len(found) == 7 and abs(sum(r["influence"] for r in found) - 1) < 1e-9


def test_influence_without_users(spark):
    none = rows_of(spark, schemas.COMMENTS, [])
    assert network.user_influence(none, rows_of(spark, schemas.SUBMISSIONS, [])).count() == 0


def test_a_user_of_very_many_communities_is_paired_in_blocks(spark):
    names = [f"c{i:03}" for i in range(350)]
    rows = [dict(id=n, subreddit=n, author="Everywhere") for n in names] + [dict(id="x", subreddit=n, author=a) for n, a in (("c001", "ann"), ("c002", "Ann"), ("c003", None))]
    got = {(r["subreddit_a"], r["subreddit_b"]): (r["users_a"], r["users_b"], r["shared"]) for r in network.community_overlap(rows_of(spark, schemas.COMMENTS, rows)).collect()}
    assert got.keys() == set(itertools.combinations(names, 2))
    assert got["c001", "c002"] == (2, 2, 2) and got["c003", "c004"] == (1, 1, 1) and got["c000", "c001"] == (1, 2, 1)


def test_a_sitting_ends_after_more_than_the_pause(spark):
    times = ["2017-01-01 23:20:00", "2017-01-01 23:50:00", "2017-01-02 00:20:00", "2017-01-02 00:50:00.000001", "2017-01-04 12:00:00"]
    rows = [dict(id=str(i), subreddit="ab"[i % 2], author="AnN"[:3], created_utc=at(t)) for i, t in enumerate(times)]
    got = engagement.posting_sessions(rows_of(spark, schemas.COMMENTS, rows * 2)).orderBy("session_start").collect()
    assert [(r["comments"], r["communities"]) for r in got] == [(3, 2), (1, 1), (1, 1)]
    assert [(r["session_end"] - r["session_start"]).total_seconds() for r in got] == [3600, 0, 0]


def test_summaries_answer_any_period(spark, data_root):
    comments = load(spark, tables_dir(data_root, "sf0.01"), "comments")
    about = {r["subreddit"]: r["users"] for r in engagement.audience_of_period(engagement.daily_audience(comments), "2017-03-05", "2017-09-12").collect()}
    chosen = comments.where("created_utc >= '2017-03-05' AND created_utc < '2017-09-13'")
    exact = {r[0]: r[1] for r in chosen.groupBy("subreddit").agg(F.countDistinct(F.lower("author"))).collect() if r[1]}
    assert about.keys() == exact.keys() and all(abs(about[k] - n) <= 0.05 * n + 1 for k, n in exact.items())


def test_phrases_match_like_their_patterns(spark):
    bodies = ["a solar panel array", "solar panel", "the Solar Panel is", "x solar  panel y", "one solar panel", " solar panel ", "go solar go", None, "a b c solar panel c a b c"]
    comments = rows_of(spark, schemas.COMMENTS, [dict(id=str(i), subreddit="a", created_utc=at("2017-01-01"), body=b) for i, b in enumerate(bodies)])
    phrases = ["solar panel", "solar", "panel", "b c solar", "never said"]
    got = {r["term"]: r["n"] for r in topics.phrase_trend(comments, spark.createDataFrame([(p,) for p in phrases], "phrase string")).collect()}
    assert got == {p: n for p in phrases if (n := sum(f" {p} " in (b or "").lower() for b in bodies))}


def all_sets(gains, cost):
    """The best total of any set of weeks, and the least weeks that reach it."""
    best = (0.0, 0)
    for chosen in itertools.product([False, True], repeat=len(gains)):
        runs = sum(on and not before for on, before in zip(chosen, [False, *chosen]))
        best = max(best, (round(sum(g for g, on in zip(gains, chosen) if on) - cost * runs, 9), -sum(chosen)))
    return best


@pytest.mark.parametrize("seed", range(30))
def test_bursts_are_the_best_of_all_sets(seed):
    rng = random.Random(seed)
    gains = [rng.choice([-2, -1, -0.5, 0, 1, 2, 3]) for _ in range(rng.randrange(1, 11))]
    runs = topics.best_runs(np.array(gains, float), 1.5)
    total = sum(sum(gains[a:b + 1]) - 1.5 for a, b in runs)
    assert (round(total, 9), -sum(b - a + 1 for a, b in runs)) == all_sets(gains, 1.5)
    assert all(b + 1 < c for (_, b), (c, _) in zip(runs, runs[1:]))


def test_a_word_bursts_where_it_is_used_most(spark):
    rows = [dict(id=f"{week}-{i}", subreddit="a", created_utc=at(f"2017-{1 + week // 4:02}-{1 + week % 4 * 7:02}"), body="Comet! comet" if week in (5, 6) and i < 8 or i == week == 0 else "else")
            for week in range(12) for i in range(10)]
    got = topics.topic_bursts(rows_of(spark, schemas.COMMENTS, rows + rows[:3])).where("word = 'comet'").collect()
    assert [(r["first_week"], r["last_week"], r["weeks"], r["mentions"]) for r in got] == [("201706", "201707", 2, 16)]
    assert abs(got[0]["score"] - (16 * math.log(2) - 20 * math.log(1 + 17 / 120))) < 1e-9
