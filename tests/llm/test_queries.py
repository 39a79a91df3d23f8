"""The corpus queries over folders of small tables: their columns against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from chorus.llm import queries

LINE = "A line that several documents share"


def documents():
    """Made-up texts with a shared line, a shared passage, nulls and blanks."""
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(60)}" for _ in range(n))
    passage = text(25)
    texts = [text(rng.randrange(1, 40)) for _ in range(30)]
    texts += [f"{text(3)}\n {LINE}\t\n{text(2)}" for _ in range(4)] + [f"{text(4)} {passage}  {text(2)}" for _ in range(3)] + [None, "", " \n"]
    return {i * 7 + 2: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in documents().items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    rng = random.Random(7)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(200)] + [(200, None), (250, [math.nan] * 8), (251, [None] + [0.5] * 7)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_deduplicated_lines(spark, folder):
    last = max(i for i, t in documents().items() if LINE in (t or ""))
    expected = {}
    for i, t in documents().items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if LINE not in x or i == last]
        expected[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    found = queries.deduplicated_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_deduplicated_passages(spark, folder):
    seen, expected = set(), {}
    for i, t in sorted(documents().items()):
        w, covered = words(t), set()
        for at in range(len(w) - 19):
            window = tuple(w[at:at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(w), len(covered), digest(" ".join(x for at, x in enumerate(w) if at not in covered)))
    assert sum(n > 0 for _, n, _ in expected.values()) == 2
    found = queries.deduplicated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_scored_documents(spark, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in documents()}
    tokens = {i: [x.lower() for x in words(t)] + ["</end>"] for i, t in documents().items()}
    counts = Counter(x for i, t in tokens.items() if not held_out[i] for x in t)
    size = sum(counts.values())
    found = {r["doc_id"]: r for r in queries.scored_documents(spark, folder).collect()}
    assert set(found) == set(tokens) and len(set(held_out.values())) == 2
    for i, t in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(t), sum(x in counts for x in t), size)
        assert math.isclose(r["base_score"], sum(math.log10((counts[x] + 1) / (size + len(counts) + 1)) for x in t), rel_tol=1e-9)
        assert r["score"] < 0


def test_nearest_embeddings(spark, folder):
    stored = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    units = {i: [math.floor(256 * x) for x in v] for i, v in stored.items() if i < 200}
    expected = set()
    for q in range(0, 200, 50):
        scores = sorted((-sum(a * b for a, b in zip(units[q], v)), i) for i, v in units.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    found = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == expected and len(found) == 20


def test_sharded_documents(spark, folder):
    texts = documents()
    found = queries.sharded_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in found} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts.items()}
    shards = Counter(r["shard"] for r in found)
    assert set(shards) <= set(range(16)) and {(r["shard"], r["slot"]) for r in found} == {(s, i) for s, n in shards.items() for i in range(n)}
