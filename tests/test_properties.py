"""Properties over generated rows: exact percentages, schedule and share
laws, and trends that add up across grains.  The generated names and times
are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chorus import schemas
from chorus.functions.fmt import percent_text
from chorus.operators import profiles, schedules, trends
from tests.fixtures import rows_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
START = datetime(2016, 12, 25, tzinfo=timezone.utc)
AUTHORS = st.sampled_from(["Ann", "ann", "BOB", "bob", "Cy", None])
COMMUNITIES = st.sampled_from(["alpha", "beta", "Gamma"])
BODIES = st.sampled_from(["a solar panel", "rocket", "nothing", None, "Solar rocket news", "x solar "])
OFFSETS = st.one_of(st.none(), st.integers(min_value=0, max_value=40 * 24 * 3600))


def half_even_tenths(p: int, t: int) -> int:
    exact = Fraction(1000 * p, t)
    q, r = divmod(exact.numerator, exact.denominator)
    twice = 2 * r
    return q + (1 if twice > exact.denominator or (twice == exact.denominator and q % 2) else 0)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=60))
def test_percent_is_exact_half_even(spark, pairs):
    pairs = [(min(p, t), t) for p, t in pairs]
    got = spark.createDataFrame(pairs, "p long, t long").select("p", "t", percent_text("p", "t").alias("s")).collect()
    for r in got:
        tenths = half_even_tenths(r["p"], r["t"])
        assert r["s"] == f"{tenths // 10}.{tenths % 10}%"


def comment_rows(draw_rows):
    return [dict(id=f"c{i % 17}", subreddit=s, author=a, body=b,
                 created_utc=None if o is None else START + timedelta(seconds=o))
            for i, (s, a, b, o) in enumerate(draw_rows)]


ROWS = st.lists(st.tuples(COMMUNITIES, AUTHORS, BODIES, OFFSETS), min_size=1, max_size=40)


@SETTINGS
@given(ROWS)
def test_schedule_cells_sum_to_dated_rows(spark, rows):
    data = comment_rows(rows)
    df = rows_of(spark, schemas.COMMENTS, data)
    got = schedules.posting_schedule(df).collect()
    users = {r["author"].lower() for r in data if r["author"] is not None}
    assert len(got) == 168 * len(users)
    totals: dict[str, int] = {}
    for r in got:
        totals[r["author_key"]] = totals.get(r["author_key"], 0) + r["n"]
    expected = {u: sum(1 for r in data if r["author"] and r["author"].lower() == u and r["created_utc"])
                for u in users}
    assert totals == expected


@SETTINGS
@given(ROWS)
def test_shares_sum_to_one(spark, rows):
    data = [dict(r, author=r["author"] or "anon") for r in comment_rows(rows)]
    df = rows_of(spark, schemas.USER_COMMENTS, data)
    sums: dict[str, float] = {}
    for r in profiles.community_share(df).collect():
        assert r["post_count"] <= r["total"]
        sums[r["author_key"]] = sums.get(r["author_key"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


@SETTINGS
@given(st.lists(st.tuples(COMMUNITIES, AUTHORS, BODIES, OFFSETS), min_size=1, max_size=40, unique_by=lambda x: x))
def test_hours_add_up_to_days_when_ids_are_unique(spark, rows):
    data = [dict(r, id=f"u{i}") for i, r in enumerate(comment_rows(rows))]
    df = rows_of(spark, schemas.COMMENTS, data)
    args = (["% solar %", "%rocket%"], "2016-12-25 00:00:00", "2017-02-02 23:00:00")
    hours = trends.community_trend(df, *args, grain="hour").collect()
    days = trends.community_trend(df, *args, grain="day").collect()
    by_day: dict[tuple[str, str], int] = {}
    for r in hours:
        key = (r["subreddit"], r["period"][:8])
        by_day[key] = by_day.get(key, 0) + r["n"]
    assert by_day == {(r["subreddit"], r["period"]): r["n"] for r in days}
    assert len(days) == len({r["subreddit"] for r in data}) * 40


IDS = st.sampled_from(["a", "b", "c", "d", None])
RECORDS = st.lists(st.tuples(IDS, st.booleans(), st.booleans()), min_size=1, max_size=30)


@SETTINGS
@given(RECORDS, st.sets(st.sampled_from(["a", "b", "x"])))
def test_audit_and_choice_match_a_plain_count(spark, records, stored_ids):
    from chorus.operators.dedup import audit_counts, choose_one
    from chorus.operators.normalize import normalize_comments
    from chorus.plans.loading import classify

    # Made-up records: a long author makes a record invalid, a NUL in the flair text too.
    raw = rows_of(spark, schemas.RAW_COMMENT, [
        dict(id=i, subreddit="s", author="x" * 21 if long_author else "ok",
             author_flair_text="f\x00" if nul else "f", created_utc=1483228800.0 + k)
        for k, (i, long_author, nul) in enumerate(records)])
    stored = rows_of(spark, schemas.COMMENTS, [dict(id=i, subreddit="s") for i in sorted(stored_ids)])
    classified = classify(normalize_comments(raw), stored, ["id"], schemas.COMMENT_LIMITS)
    got = {r["status"]: r["n"] for r in audit_counts(classified, ["id"]).collect()}

    valid_ids = {i for i, long_author, nul in records if i is not None and not long_author and not nul}
    new_ids = {i for i, _, _ in records if i is not None and i not in stored_ids}
    expected = {"inserted": len(new_ids & valid_ids), "failed": len(new_ids - valid_ids)
                + sum(1 for i, _, _ in records if i is None)}
    expected["skipped"] = len(records) - expected["inserted"] - expected["failed"]
    assert got == expected

    fresh = classified.where("NOT _known AND reject_reason IS NULL AND id IS NOT NULL")
    chosen = choose_one(fresh, ["id"], schemas.column_names(schemas.COMMENTS))
    assert sorted(r["id"] for r in chosen.collect()) == sorted(new_ids & valid_ids)


def tree_json(draw_shape, prefix: str) -> tuple[dict, list[str]]:
    """A comment node with random children; returns it and the ids of its comment nodes."""
    kind, children = draw_shape
    node_id = prefix
    if kind == "more":
        return {"kind": "more", "data": {"id": node_id, "parent_id": "t1_x", "count": 2, "replies": ""}}, []
    kids, ids = [], [node_id]
    for k, child in enumerate(children):
        kid, kid_ids = tree_json(child, f"{prefix}_{k}")
        kids.append(kid)
        ids += kid_ids
    replies = {"kind": "Listing", "data": {"children": kids}} if kids else ""
    data = {"id": node_id, "parent_id": "t3_s", "link_id": "t3_s", "subreddit": "s", "author": "a",
            "body": "b", "created": 1.0, "created_utc": 1.0, "edited": False, "replies": replies}
    return {"kind": "t1", "data": data}, ids


SHAPES = st.recursive(st.just(("t1", [])) | st.just(("more", [])),
                      lambda inner: st.tuples(st.just("t1"), st.lists(inner, max_size=3)), max_leaves=25)


@SETTINGS
@given(st.lists(SHAPES, min_size=0, max_size=4))
def test_flattening_finds_every_comment_node(spark, shapes):
    import json

    from chorus.operators.threads import tree_nodes

    top, expected = [], []
    for k, shape in enumerate(shapes):
        node, ids = tree_json(shape, f"n{k}")
        if node["kind"] == "t1":
            node["data"]["replies"] = json.dumps(node["data"]["replies"]) if node["data"]["replies"] else ""
            node["data"] = {**{f.name: None for f in schemas.RAW_COMMENT.fields}, **node["data"]}
        else:
            node["data"] = {**{f.name: None for f in schemas.RAW_COMMENT.fields}, "id": node["data"]["id"],
                            "replies": ""}
        node["data"].pop("count", None)
        top.append(node)
        expected += ids
    threads = spark.createDataFrame([("s", top)], schemas.THREADS)
    got = tree_nodes(threads, unroll=2).where("kind = 't1'").collect()
    assert sorted(r["id"] for r in got) == sorted(expected)


def walk_depth(rows: list[tuple[str, str | None]]) -> dict[str, tuple[int | None, str | None]]:
    """Depth and root of every id by walking parents one at a time."""
    parents: dict[str, set] = {}
    for i, p in rows:
        parents.setdefault(i, set()).add(p)
    single = {i: next(iter(ps)) for i, ps in parents.items() if len(ps) == 1 and None not in ps}
    out = {}
    for start in parents:
        cur, depth, seen = start, 0, set()
        result = (None, None)
        while cur in single and cur not in seen:
            seen.add(cur)
            p = single[cur]
            if p.startswith("t3_"):
                result = (depth, cur)
                break
            if not p.startswith("t1_"):
                break
            cur, depth = p[3:], depth + 1
        out[start] = result
    return out


PARENTS = st.lists(st.tuples(st.sampled_from([f"c{k}" for k in range(8)]),
                             st.sampled_from([None, "t3_s", "zz_c1", "t1_gone"] + [f"t1_c{k}" for k in range(8)])),
                   min_size=1, max_size=20)


@SETTINGS
@given(PARENTS)
def test_depth_matches_a_walk_up_the_parents(spark, rows):
    from chorus.operators.threads import thread_depth

    comments = rows_of(spark, schemas.COMMENTS, [dict(id=i, parent_id=p, subreddit="s") for i, p in rows])
    got = {r["id"]: (r["depth"], r["root_id"]) for r in thread_depth(comments).collect()}
    assert got == walk_depth(rows)
