"""The forest of MinHash prefixes: recall against all pairs, and groups cut over many tasks."""

from __future__ import annotations

import random

import pytest

from chorus.llm import near_duplicates


def test_prefixes_shorten_while_too_many_pairs_are_missed():
    shortened = near_duplicates.shortened
    assert shortened(8, 1000, {7: 2, 6: 1}, 0.995) == 8
    assert shortened(8, 1000, {7: 20, 6: 1}, 0.995) == 7
    assert shortened(8, 0, {5: 3}, 0.995) == 5
    assert shortened(8, 0, {}, 0.995) == 8


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pairs_at_the_threshold_are_found(spark, threshold):
    """Made-up texts of 104 words (100 five-word shingles) with a copy that ends otherwise."""
    rng = random.Random(8)
    rows, shared = [], {0.8: 89, 0.5: 67}[threshold]
    for i in range(0, 1200, 2):
        text = [f"w{rng.randrange(10**6)}" for _ in range(104)]
        copy = text[:shared + 4] + [f"v{rng.randrange(10**6)}" for _ in range(100 - shared)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(copy))]
    assert threshold <= shared / (200 - shared) < threshold + 0.01
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), threshold=threshold)
    links = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found.collect()}
    assert sum(links[i] == (i - i % 2, 1) for i in links) >= 0.99 * len(rows)
    assert all(links[i] in [(i - i % 2, 1), (i, 0)] for i in links)


def test_a_large_group_is_matched_across_tasks(spark):
    """Made-up near copies: 600 texts that differ in one word each, among 600 others."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i % 190] + [f"x{i}"] + base[i % 190 + 1:])) for i in range(600)]
    rows += [(i, " ".join(f"u{rng.randrange(10**6)}" for _ in range(50))) for i in range(600, 1200)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (0, 599) if i < 600 else (i, 0) for i in range(1200)}
