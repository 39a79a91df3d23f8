"""Comment trees: flattening nested replies and walking parent links.
The trees are made up for the tests."""

from __future__ import annotations

import json

from chorus import schemas
from chorus.operators.threads import flatten_threads, thread_depth
from tests.fixtures import rows_of


def node(kind, id_, parent, replies=None):
    data = {"id": id_, "parent_id": parent, "link_id": "t3_s1", "subreddit": "alpha", "author": "Ann",
            "body": f"text of {id_}", "created_utc": 1483228800.0, "created": 1483228800.0, "edited": False}
    if kind == "more":
        data = {"id": id_, "parent_id": parent, "count": 3}
    data["replies"] = replies if replies is not None else ""
    return {"kind": kind, "data": data}


def listing(children):
    return {"kind": "Listing", "data": {"children": children}}


def test_three_levels_and_a_stub(spark):
    grandchild = node("t1", "c3", "t1_c2")
    child = node("t1", "c2", "t1_c1", listing([grandchild, node("more", "m1", "t1_c2")]))
    top = {"kind": "t1", "data": {
        "id": "c1", "subreddit": "alpha", "parent_id": "t3_s1", "link_id": "t3_s1", "author": "Ann",
        "author_flair_text": None, "author_flair_css_class": None, "link_permalink": None,
        "body": "top\x00", "created": 1483228800.0, "created_utc": 1483228800.0, "edited": "1483229000.0",
        "replies": json.dumps(listing([child]))}}
    threads = spark.createDataFrame([("s1", [top]), ("s2", [])], schemas.THREADS)
    flat = {r["id"]: r for r in flatten_threads(threads).collect()}
    assert sorted(flat) == ["c1", "c2", "c3"]
    assert flat["c1"]["body"] == "top" and flat["c1"]["edited"] is True and flat["c2"]["edited"] is False
    assert flat["c3"]["parent_id"] == "t1_c2"


def test_depth_root_and_broken_chains(spark):
    rows = [
        ("a", "t3_s"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_c"),
        ("x", "t1_missing"), ("y", "t1_x"),
        ("l1", "t1_l2"), ("l2", "t1_l1"), ("t", "t1_l1"),
        ("m", "t1_a"), ("m", "t1_b"),
        ("n", None), ("o", "zz_a"),
    ]
    comments = rows_of(spark, schemas.COMMENTS, [dict(id=i, parent_id=p, subreddit="s") for i, p in rows])
    got = {r["id"]: (r["depth"], r["root_id"]) for r in thread_depth(comments).collect()}
    assert got["a"] == (0, "a") and got["b"] == (1, "a") and got["c"] == (2, "a") and got["d"] == (3, "a")
    for broken in ("x", "y", "l1", "l2", "t", "m", "n", "o"):
        assert got[broken] == (None, None), broken


def test_deep_chains_need_several_steps(spark):
    from chorus.operators.threads import tree_nodes

    node_json = None
    for k in range(12, 0, -1):
        node_json = node("t1", f"d{k}", f"t1_d{k - 1}", listing([node_json]) if node_json else None)
    top = {"kind": "t1", "data": {"id": "d0", "parent_id": "t3_s1", "link_id": "t3_s1", "subreddit": "alpha",
                                  "author": None, "author_flair_text": None, "author_flair_css_class": None,
                                  "link_permalink": None, "body": "root", "created": 1.0, "created_utc": 1.0,
                                  "edited": None, "replies": json.dumps(listing([node_json]))}}
    threads = spark.createDataFrame([("s1", [top])], schemas.THREADS)
    for unroll in (1, 3, 8):
        ids = sorted(r["id"] for r in tree_nodes(threads, unroll=unroll).collect())
        assert ids == sorted(f"d{k}" for k in range(13)), unroll


def test_a_chain_of_500_levels_keeps_every_comment(spark):
    text = '""'
    for k in range(500, 1, -1):
        text = ('{"kind": "Listing", "data": {"children": [{"kind": "t1", "data": {"id": "c%d", "parent_id": "t1_c%d", '
                '"created_utc": 1483228800.0, "edited": false, "replies": %s}}]}}' % (k, k - 1, text))
    comment = dict.fromkeys([f.name for f in schemas.THREADS["comments"].dataType.elementType["data"].dataType.fields])
    threads = spark.createDataFrame([("s1", [{"kind": "t1", "data": comment | {"id": "c1", "replies": text}},
                                             {"kind": "t1", "data": comment | {"id": "d1", "replies": '{"kind": "Lis'}}])], schemas.THREADS)
    flat = flatten_threads(threads).collect()
    assert sorted(r["id"] for r in flat if r["id"]) == sorted(["d1", *(f"c{k}" for k in range(1, 501))])
    assert {r["parent_id"] for r in flat if r["id"] == "c500"} == {"t1_c499"}
    # Cut-off text comes out as a comment without an id, which loads reject.
    assert [r["body"] for r in flat if r["id"] is None] == ['{"kind": "Lis']
