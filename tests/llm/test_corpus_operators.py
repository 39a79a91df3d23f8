"""The corpus operators against brute-force versions on small, odd tables."""

from __future__ import annotations

import math
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chorus.llm import (decontamination, language_id, license_scan, line_dedup, near_duplicates, ngram_lm, sharding, source_mix,
                        substring_dedup, vector_search)
from chorus.llm.words import word_hashes

# `h1`, `id`, `key` and `block` clash with names that the operators use inside.
COLUMNS = "doc_id long, text string, lang string, source string, h1 string, id int, key string, block int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_documents():
    """Invented texts with shared passages, lines, copies, nulls, blanks and one long text."""
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = text(30), "A line that is in many of the documents  "
    texts = [text(rng.randrange(1, 120)) for _ in range(40)]
    texts += [f"{text(9)} {passage} {text(7)}" for _ in range(8)]
    texts += [f"{text(12)}\n{line}\n{text(3)}\n{line.upper()}" for _ in range(5)]
    base = text(100).split()
    texts += [" ".join(base[:i] + ["changed%d" % i] + base[i + 1:]) for i in range(10, 60, 10)] + [" ".join(base)] * 3
    texts += [None, "", " \t\n", "\n\n", "é\x0bÉ ü", "one two", "One TWO", passage + " " + passage, text(30_000), None]
    return [(i * 3 + 1, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "x", 1, "y", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] for r in made_up_documents()}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(frame, *columns):
    rows = frame.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in rows}


def test_lines_that_many_documents_share_stay_in_the_last(docs, texts, no_docs):
    plain = lambda x: x.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, t in texts.items():
        for x in (t or "").split("\n"):
            if len(plain(x)) >= 20:
                holders[plain(x)].add(i)
    stays = lambda i, x: len(holders[plain(x)]) < 3 or max(holders[plain(x)]) == i
    expected = {i: "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in texts.items()}
    kept = line_dedup.without_lines(docs, line_dedup.shared_lines(docs))
    assert by_id(kept, "text") == expected
    assert sum(by_id(kept, "n_dropped").values()) == 10
    assert line_dedup.without_lines(no_docs, line_dedup.shared_lines(no_docs)).count() == 0


def test_passages_that_occurred_earlier_go(docs, texts, no_docs):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        w = words(t)
        gone = set()
        for j in range(len(w) - 19):
            window = tuple(w[j:j + 20])
            if window in seen:
                gone |= set(range(j, j + 20))
            seen.add(window)
        expected[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    assert by_id(substring_dedup.without_repeats(docs), "text", "n_words", "n_removed") == expected
    assert substring_dedup.without_repeats(no_docs).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, no_docs):
    def grams(t):
        w = words((t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = {i: grams(t) for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in linked[i])]) for i in sets}
    assert max(map(len, linked.values())) >= 7
    assert by_id(near_duplicates.near_duplicates(docs), "class_id", "n_links") == {i: (root[i], len(linked[i])) for i in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    lengths = [near_duplicates.prefix_length(s, 0.99) for s in (0.5, 0.8, 0.95)]
    assert lengths == sorted(lengths) and lengths[0] < lengths[2]


def test_language_model_scores(docs, texts, no_docs, monkeypatch):
    # Few frequent tokens and small buckets, so that trigrams go by each of their tokens.
    monkeypatch.setattr(ngram_lm, "FREQUENT", 20)
    monkeypatch.setattr(ngram_lm, "SHARES", 150)
    monkeypatch.setattr(ngram_lm, "BUCKET_TEXT_BYTES", 50_000)
    learned = lambda i: zlib.crc32(str(i).encode()) % 7 != 2
    tokens = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(t)] + ["</s>"]
    counts, pairs, triples, starts = Counter(), Counter(), Counter(), 0
    for i, t in texts.items():
        if learned(i):
            own = tokens(t)
            counts.update(own)
            pairs.update(zip(["<s>", *own], own))
            triples.update(zip(["<s>", "<s>", *own], ["<s>", *own], own))
            starts += 1
    size, pair_prior, trigram_prior = sum(counts.values()) + len(counts) + 1, 50.0, 5.0
    contexts, pairs["<s>", "<s>"] = {**counts, "<s>": starts}, starts
    least = sorted(counts.values(), reverse=True)[149]
    assert sum(n >= least for n in counts.values()) >= 150
    scores, model = ngram_lm.fit_and_score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, pair_prior, trigram_prior)
    assert model.buckets > 2
    found = by_id(scores, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    # Which tokens' shares every task knows is decided by count; equal counts at the edge by hash.
    own_share = {w for w in counts if _has_share(model, w)}
    others = [w for w in counts if w not in own_share]
    assert len(own_share) == 150 and all(counts[w] <= least for w in others)
    share = lambda w: (counts[w] + 1) / size

    def chance(a, b, c):
        after_pair = (pairs[b, c] + pair_prior * share(c)) / (contexts.get(b, 0) + pair_prior)
        return (triples[a, b, c] + trigram_prior * after_pair) / (pairs[a, b] + trigram_prior)

    for i, t in texts.items():
        own = tokens(t)
        base = sum(math.log10((counts[w] + 1) / size) for w in own)
        score = sum(math.log10(chance(*x)) for x in zip(["<s>", "<s>", *own], ["<s>", *own], own))
        assert found[i][:3] == (len(own), sum(counts[w] > 0 for w in own), sum(counts.values()))
        assert found[i][3] == pytest.approx(base) and found[i][4] == pytest.approx(score, rel=1e-3)
    # The probabilities of all tokens, and of one unknown token for all others, add up to 1.
    assert sum(chance("w1", "w2", w) for w in [*counts, "unknown"]) == pytest.approx(1)
    # The written levels give the same scores again, without learning.
    again = by_id(ngram_lm.score_texts(docs, model), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert all(again[i] == pytest.approx(found[i]) for i in found) and len(again) == len(found)
    nothing, untrained = ngram_lm.fit_and_score(no_docs, F.lit(True))
    assert nothing.count() == 0
    assert by_id(ngram_lm.score_texts(docs, untrained), "n_known")[1] == 0


def _has_share(model, word):
    token = np.uint64(ngram_lm.END) if word == "</s>" else word_hashes(pa.array([word]))[1][0]
    return bool(np.isin(token & ngram_lm.KEY, model.ranked))


def test_every_token_has_its_own_probability(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "FREQUENT", 1)
    monkeypatch.setattr(ngram_lm, "SHARES", 2)
    # Made-up texts: "often" occurs 9 times, "once" once, "never" not at all; none of them after "start".
    learned = ["the start the"] * 20 + [f"x{i} often" for i in range(9)] + ["y once"]
    rows = [(i, t, True) for i, t in enumerate(learned)] + [(100 + i, f"start {w}", False) for i, w in enumerate(["often", "once", "never"])]
    scores, model = ngram_lm.fit_and_score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    size, starts = sum(len(t.split()) + 1 for t in learned) + 15 + 1, 20
    assert model.size == size
    tokens = {r["doc_id"]: r["score"] for r in scores.collect()}
    end = (30 + 1) / size
    for i, (count, after) in enumerate([(9, 9), (1, 1), (0, 0)]):
        chance = 200 * (count + 1) / size / (starts + 200)
        last = (after + 200 * end) / (count + 200)
        first = (2 * 200 * 21 / size / (30 + 200)) / (30 + 2)
        assert tokens[100 + i] == pytest.approx(math.log10(first * chance * last), rel=1e-3)


def test_sorted_sequences_find_their_members():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 10), (1, 1), (500, 1 << 40), (400, 401)):
        values = np.unique(rng.integers(0, universe, n, dtype=np.uint64))
        code = ngram_lm.EliasFano.of(values, universe)
        asked = np.concatenate([values, rng.integers(0, universe, 50, dtype=np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert code.find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_mix_comes_near_its_targets(docs, texts, no_docs):
    rows = source_mix.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, of = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        of[r["source"]] = (r["source_size"], r["target"])
    assert all(abs(taken[s] - t) <= 0.01 * t + 5 for s, (_, t) in of.items())
    assert sum(t for _, t in of.values()) == pytest.approx(1.5 * sum(n for n, _ in of.values()))
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    open_ = {of[s][1] / weights[s] for s in of if of[s][1] < 2 * of[s][0] - 1e-6}
    assert max(open_) == pytest.approx(min(open_))
    assert sorted(rows, key=str) == sorted(source_mix.mix_sources(docs.repartition(5)).collect(), key=str)
    assert source_mix.mix_sources(no_docs).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, docs, texts, no_docs):
    many = spark.createDataFrame([(i, "t%d " % (i // 3) * (i // 3 % 50 + 1), "en", "s%d" % (i % 7)) for i in range(3_000)],
                                 "doc_id long, text string, lang string, source string")
    rows = sharding.kd_shards(many, shards=6).collect()
    sizes, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[r["doc_id"] // 3].add(r["shard"])
    assert max(sizes.values()) < 1.05 * min(sizes.values()) and len(sizes) == 6
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.kd_shards(docs, shards=4).count() == len(texts)
    assert sharding.kd_shards(no_docs, shards=4).count() == 0


def test_licences_match_in_any_usual_spelling(spark, docs, texts):
    mit = dict(license_scan.TEXTS)["MIT"]
    rows = [(1, "Copyright (c) 2020 Somebody\n" + mit.upper()), (2, "text\n released under the mit licence!\n"), (3, None), (4, ""), (5, mit + " and more"),
            (6, "# SPDX-License-Identifier: MIT\nimport os"), (7, 'x\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use'), (6, "MIT")]
    found = license_scan.license_matches(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.licence_digests(spark))
    assert by_id(found, "licenses", "whole_text") == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False), 5: ([], False),
                                                                 6: (["MIT"], False), 7: (["Apache-2.0"], False)}
    assert license_scan.license_matches(docs, license_scan.licence_digests(spark)).count() == len(texts)


def test_whole_licence_texts_match_with_and_without_title_and_in_any_line_width(spark):
    texts = {f.stem: f.read_text() for f in license_scan.FOLDER.glob("*.txt")} | dict(license_scan.TEXTS)
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows, expected = [], {}
    for name, text in texts.items():
        untitled = text.split("\n\n", 1)[1]
        copies = [text, untitled]
        if name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT"):
            copies += ["\n\n".join(textwrap.fill(x, width) for x in untitled.split("\n\n")) for width in (50, 61, 72, 100)]
        for copy in copies:
            expected[len(rows)] = ([name.split("_")[0]], True)
            rows.append((len(rows), "Copyright 2020 Somebody\n\n" + copy))
    found = license_scan.license_matches(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.licence_digests(spark))
    whole = {i: ([x for x in names if x in expected[i][0]], whole) for i, (names, whole) in by_id(found, "licenses", "whole_text").items()}
    assert whole == expected


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    values = [rng.integers(-200, 200, 6).astype(float).tolist() for _ in range(300)] + [[1.0] * 6] * 60
    values += [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    vectors = spark.createDataFrame(list(enumerate(values)), "id long, vector array<double>")
    usable = np.array(values[:360])
    expected = set()
    for q in range(0, 360, 20):
        scores = usable @ usable[q]
        best = [i for i in np.lexsort((np.arange(360), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), scores[i]) for rank, i in enumerate(best)}
    found = vector_search.nearest(vectors, vectors.filter("id % 20 = 0"))
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.nearest(vectors.filter("id < 0"), vectors).count() == 0


def test_vectors_without_an_id_and_queries_of_zeros(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(200)] + [(None, [9.0, 9.0]), (3, None), (500, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest(vectors, vectors.filter("id = 500 or id is null"), k=3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(500, i + 1, i, 0.0) for i in range(3)]


def test_languages_are_told_apart_on_held_out_texts(spark, no_docs):
    rng = random.Random(2)
    common = {"en": "the of and with that this from have", "de": "der die und nicht mit auch eine von",
              "fr": "les des une dans pour que avec est", "es": "los las una para con por como esta"}
    rows = [(i, " ".join(rng.choice(common[x].split()) for _ in range(12)), x) for i, x in enumerate(list(common) * 60)]
    rows += [(1000, None, "en"), (1001, "123 ... !", "de"), (1002, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table.filter("doc_id % 5 != 2 or doc_id >= 240"))
    found = by_id(language_id.identify(table, model), "lang_pred", "score")
    assert all(found[i][0] == x for i, _, x in rows[:240]) and all(0 <= s <= 1 for _, s in found.values())
    assert [found[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in language_id.identify(table, language_id.fit(no_docs)).collect()} == {"und"}


def test_reworded_benchmark_items_are_found(spark, docs, no_docs):
    rng = random.Random(8)
    items = [(i, " ".join("q%d" % rng.randrange(900) for _ in range(40))) for i in range(12)] + [(90, None), (91, "")]
    reworded = [w if n % 7 else "other" for n, w in enumerate(items[3][1].split())]
    rows = [(5000, "w1 w2 " * 30 + items[2][1].upper() + " w3" * 50), (5001, "w4 " * 20 + " ".join(reworded)), (5002, " ".join(items[4][1].split()[:12]))]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(corpus, benchmark).collect()} == {(5000, 2), (5001, 3)}
    assert decontamination.leaks(no_docs, benchmark).count() == 0
    assert decontamination.leaks(corpus, benchmark.filter("item_id > 80")).count() == 0


def found_leaks(spark, texts, items):
    """(place of the text, place of the item) of every leak."""
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(corpus, benchmark).collect()}


def made_up_text(rng, n, size=3000):
    return " ".join("v%d" % rng.randrange(size) for _ in range(n))


def test_an_item_in_a_third_of_the_documents_is_found_in_each(spark):
    rng = random.Random(11)
    items = [made_up_text(rng, 20) for _ in range(30)]
    texts = [f"{made_up_text(rng, 40)} {items[7] if i % 3 == 0 else ''} {made_up_text(rng, 40)}" for i in range(90)]
    assert found_leaks(spark, texts, items) == {(i, 7) for i in range(0, 90, 3)}


def test_verbatim_leaks_of_a_thousand_items_are_found(spark):
    rng = random.Random(12)
    items = [made_up_text(rng, 25) for _ in range(1000)]
    texts = [f"{made_up_text(rng, 30)} {item} {made_up_text(rng, 30)}" for item in items]
    assert found_leaks(spark, texts, items) == {(i, i) for i in range(1000)}


def test_everyday_questions_are_not_found_in_prose(spark):
    # Made-up questions and answers as short benchmarks hold them, against the licence texts' prose.
    questions = ["Where is the source of the river", "yes", "no", "What is the name of the work", "Who may use the software", "Is it free of charge", "all of the above",
                 "What is the purpose of this section", "When does the term of the license end", "How many copies are in the library", "the following conditions",
                 "What is the best way to make a copy of the key", "Which part of the program is under the control of the user", "none of these"]
    words = " ".join(f.read_text() for f in sorted(license_scan.FOLDER.glob("*.txt"))).split()
    prose = [" ".join(words[i:i + 150]) for i in range(0, len(words), 150)]
    alone = ["yes we can do this", "Yes!", "He asked: what is the name of the work? Nobody knew, and so we went on."]
    found = found_leaks(spark, prose + alone, questions)
    assert {x for x in found if x[0] >= len(prose)} == {(len(prose) + 1, 1), (len(prose) + 2, 3)}
    assert {x for x in found if x[0] < len(prose) and questions[x[1]].lower() not in prose[x[0]].lower()} == set()


def test_long_items_are_found(spark):
    rng = random.Random(13)
    items = [made_up_text(rng, n) for n in (20, 400, 1500)]
    texts = [made_up_text(rng, 2000), *(f"{made_up_text(rng, 100)} {item} {made_up_text(rng, 100)}" for item in items)]
    assert found_leaks(spark, texts, items) == {(1, 0), (2, 1), (3, 2)}


def test_pipeline_stages_pass_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0.8 * before < docs.count() < before
    assert set(corpus_pipeline.run(spark, folder).select("shard").distinct().toPandas()["shard"]) <= set(range(16))


def test_pipeline_keeps_clean_rows_with_missing_or_repeated_ids(spark, data_root):
    folder = f"{data_root}/sf0.001"
    # Invented rows: two ids are missing, one id has two texts, one row stands twice.
    rng = random.Random(9)
    text = lambda: " ".join("w%d" % rng.randrange(10_000) for _ in range(60))
    rows = [(None, text()), (None, text()), (5, text()), (5, text()), (7, text())]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in [*rows, rows[-1]]], "doc_id long, text string, lang string, source string, id int")
    wordless = spark.createDataFrame([(8, None, None, None, 1), (9, "", "en", "web", 1), (9, " ", "en", None, 1)], docs.schema)
    (_, languages), (_, copies), (_, leaks), (_, mix), (_, shards) = corpus_pipeline.STAGES
    found = lambda stage, frame: sorted((r[0] or 0, r[1] or "") for r in stage(spark, frame, folder).select("doc_id", "text").collect())
    once = sorted((i or 0, t) for i, t in rows)
    assert found(languages, docs.union(wordless)) == sorted([*once, (7, rows[-1][1])])
    assert found(copies, docs) == once
    assert found(leaks, docs.union(wordless)) == sorted([*once, (7, rows[-1][1]), (8, ""), (9, ""), (9, " ")])
    assert set(found(mix, docs.union(wordless))) <= set(once)
    assert len(found(shards, docs.union(wordless))) == 9
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
