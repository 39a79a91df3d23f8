"""The Merkle manifest against a plain version that folds lists.  All documents are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.llm import manifest

# `node`, `part` and `copy` clash with names that the manifest uses inside.
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, node string, part int, copy string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def folded(digests):
    """The levels above `digests`, each node with the range of the level below that it covers."""
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[i:i + 16]) for i in range(0, len(below), 16)])
    return levels


def siblings(levels, place):
    out = []
    for level in levels[:-1]:
        run = place // 16 * 16
        out += [d for i, d in enumerate(level[run:run + 16], run) if i != place]
        place //= 16
    return out


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: folded([r[2] for r in sorted(sources[s], key=lambda r: r[:3])]) for s in order}
    top = folded([trees[s][-1][0] for s in order])
    return sorted(((r[3], r[2], trees[s][-1][0], top[-1][0], h(*siblings(trees[s], i), *siblings(top, k))) for k, s in enumerate(order)
                   for i, r in enumerate(sorted(sources[s], key=lambda r: r[:3]))), key=str)


def documents(n, sources):
    return [(i * 7, sources[i % len(sources)], "en" if i % 3 else None, i, f"Text {i} é\n", "x", 1, "y") for i in range(n)]


ODD = [(None, "a", None, None, None, "x", 1, "y"), (None, "a", "en", 3, "other", "x", 1, "y"), (None, None, "en", 3, "other", "x", 1, "y"),
       (14, "a", "en", 3, "repeated id", "x", 1, "y"), (21, "a", "en", 0, "", "x", 1, "y"), (21, "a", "en", 0, "", "x", 1, "y"),
       (-5, "é", "en", 3, "L" * 100_000, "x", 1, "y"), (5, "alone", "en", 3, "one", "x", 1, "y")]


@pytest.mark.parametrize("rows", [documents(700, ["a", "b", None, "", "é"]) + ODD, documents(5_000, ["a"]), documents(1, ["a"]),
                                  documents(17, [f"s{i}" for i in range(17)]), documents(16, ["a"])],
                         ids=["odd", "one-source", "one-document", "lone-leaves", "one-run"])
def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    nodes = manifest.build(docs)
    got = manifest.check(nodes, docs).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got), key=str) == expected(rows)


def test_changed_and_unknown_documents_do_not_reach_the_root(spark):
    rows = documents(300, ["a", "b"])
    nodes = manifest.build(spark.createDataFrame(rows, COLUMNS))
    now = [(*r[:4], "tampered", *r[5:]) if r[0] % 5 == 0 else r for r in rows] + [(10 ** 9, "a", "en", 1, "never listed", "x", 1, "y")]
    got = {r["doc_id"]: r for r in manifest.check(nodes, spark.createDataFrame(now, COLUMNS)).collect()}
    assert {i for i, r in got.items() if not r["verified"]} == {r[0] for r in rows if r[0] % 5 == 0} | {10 ** 9}
    assert len({r["folded_root"] for r in got.values()}) == 60 + 1 + 1
    assert got[10 ** 9]["proof_sha256"] is None and got[10 ** 9]["root"] is None


def test_a_part_of_the_documents_can_be_checked(spark):
    docs = spark.createDataFrame(documents(300, ["a", "b"]), COLUMNS)
    assert manifest.check(manifest.build(docs), docs.filter(F.col("doc_id") % 3 == 0)).filter("verified").count() == 100


def test_no_documents_have_no_manifest(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert manifest.check(manifest.build(none), none).count() == 0
