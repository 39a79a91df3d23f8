"""Documents that share an id, or have none, keep what never repeated.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.llm import line_dedup, source_mix, substring_dedup
from chorus.llm.tables import running_total

COLUMNS = "doc_id long, text string, text_hash string, number int"


def made_up():
    rng = random.Random(8)
    say = lambda n: " ".join("w%d" % rng.randrange(5_000) for _ in range(n))
    line, passage = "this line stands in very many documents", say(25)
    texts = [f"{say(30)}\n{line}\n{say(5)}" for _ in range(12)] + [f"{say(15)} {passage} {say(15)}" for _ in range(12)] + [say(40) for _ in range(12)]
    rows = [(rng.choice([None, 3, 3, 4, i]), t, "x", 1) for i, t in enumerate(texts, 10)]
    return rows + rows[:2] + rows[12:14] + [(None, None, "x", 1), (3, "", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), COLUMNS).repartition(4).cache()


@pytest.fixture(scope="module")
def order(docs):
    """(doc_id, text) of the different documents; those that share an id follow the hash of their text."""
    rows = docs.select("doc_id", "text", F.xxhash64("text")).distinct().collect()
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]


def bag(frame):
    return Counter(tuple(r) for r in frame.collect())


def copies(expected):
    return Counter((i, *expected[i, t]) for i, t, *_ in made_up())


def test_only_shared_lines_go(docs, order):
    holders = defaultdict(list)
    for doc in order:
        for line in set((doc[1] or "").split("\n")):
            holders[line].append(doc)
    kept = {doc: [x for x in (doc[1] or "").split("\n") if len(x) < 20 or len(holders[x]) < 3 or holders[x][-1] == doc] for doc in order}
    got = line_dedup.without_lines(docs, line_dedup.shared_lines(docs)).select("doc_id", "text", "n_dropped")
    assert bag(got) == copies({doc: ("\n".join(x), (doc[1] or "").count("\n") + 1 - len(x)) for doc, x in kept.items()})
    assert got.agg(F.sum("n_dropped")).first()[0] >= 11


def test_only_repeated_passages_go(docs, order):
    seen, expected = set(), {}
    for doc in order:
        words = re.findall(r"\S+", doc[1] or "")
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        expected[doc] = (" ".join(w for j, w in enumerate(words) if j not in gone), len(gone))
    got = substring_dedup.without_repeats(docs).select("doc_id", "text", "n_removed")
    assert bag(got) == copies(expected)
    assert got.agg(F.sum("n_removed")).first()[0] >= 11 * 25


def test_running_totals_span_partitions(spark):
    rows = [(g, i, float(i % 7)) for g, n in (("a", 3_000), ("b", 5), (None, 40)) for i in range(n)]
    got = running_total(spark.createDataFrame(rows, "g string, i int, v double").repartition(9), "v", "g", "i").collect()
    assert len(got) == len(rows) and all(r["before"] == sum(float(j % 7) for j in range(r["i"])) for r in got)


def test_whole_copies_meet_the_mix_to_one_document(spark):
    rng = random.Random(1)
    rows = [(i, "one two " * int(rng.paretovariate(0.8)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    whole = mixed.join(source_mix.whole_copies(mixed), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.sum(F.col("copies") * F.col("size")).alias("whole"), F.max("size").alias("longest"), F.max("copies").alias("most")).collect()
    assert len(whole) == 4 and all(abs(r["whole"] - r["taken"]) <= r["longest"] and r["most"] <= 2 for r in whole)
