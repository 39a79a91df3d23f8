"""Joins documents whose sets of word n-grams are alike, with a MinHash LSH forest.

Each text's n-grams give a MinHash signature.  Every tree of the forest puts the
signature's digits in an order of its own and sorts all texts by them, so that
texts with a common prefix stand side by side: a prefix trie without pointers.
Texts that match in a whole label in any tree are candidates.  Labels are as long
as pairs at the similarity threshold allow for the target recall, if digits agree
by chance alone.  The data then decide: neighbours whose match is shorter, but
whose whole signatures agree as those of a pair at the threshold do, are matches
that the labels missed.  Prefixes are shortened digit by digit until such misses
are too few to matter for the target recall, and the misses that remain become
candidates too.

Texts with equal n-gram sets are one class from the start.  Candidates are
gathered to groups, and every pair of a group is compared exactly, by the true
n-gram sets, as a matrix of shared n-grams per block of the group.  Only the
number of links of each class and a spanning set of links leave a block, so a
group of many near copies makes no row per pair, and it is spread over tasks.

N-grams compare regardless of ASCII case.  A text with fewer words than n is one
n-gram; a null text or one without words is alike to none.  Rows that repeat a
doc_id count as copies.  A null doc_id is an id of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.components import connected_components
from chorus.llm.tables import written
from chorus.llm.words import buffer, mix, pieces, window_hashes, word_hashes

DIGITS, TREES, DEPTH = 128, 48, 16
# Matches of fewer digits say nothing: in a tree, one pair in 2^40 has them by chance.
SHORTEST = 5
# A block of a group: bounded in texts and in n-grams.
BLOCK_TEXTS, BLOCK_GRAMS = 1_000, 400_000
GRAM_COLUMNS = 4_096
NO_ID = -(1 << 63)


def _agreeing(similarity: float) -> np.ndarray:
    """The chance of each number of agreeing digits in the signatures of a pair."""
    return np.array([comb(DIGITS, i) * similarity**i * (1 - similarity) ** (DIGITS - i) for i in range(DIGITS + 1)], float)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this similarity is found with this recall.

    Of the signature's digits, a binomial number agree; each tree then matches
    with the chance that all digits of its prefix are among them.
    """
    agree, weight = np.arange(DIGITS + 1), _agreeing(similarity)
    for depth in range(DEPTH, 1, -1):
        match = np.prod([np.maximum(agree - i, 0) / (DIGITS - i) for i in range(depth)], axis=0)
        if (weight * (1 - (1 - match) ** TREES)).sum() >= recall:
            return depth
    return 1


def shortened(depth: int, matches: int, misses: dict[int, int], recall: float) -> int:
    """The longest prefix, `depth` at most, at which the share of pairs found reaches `recall`.

    `matches` pairs match in `depth` digits, and `misses` counts the others by
    the digits in which they match.
    """
    total = matches + sum(misses.values())
    while matches < recall * total:
        depth -= 1
        matches += misses.get(depth, 0)
    return depth


def _forest() -> np.ndarray:
    """For each tree, the signature digits in the order of its trie."""
    draw = np.random.Generator(np.random.PCG64(11))
    return np.stack([draw.permutation(DIGITS)[:DEPTH] for _ in range(TREES)])


def text_grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram hash), distinct and sorted, for all texts of a batch."""
    rows, words = word_hashes(texts, lower=True)
    first, grams = window_hashes(rows, words, n)
    owner = rows[first]
    counts = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        starts = (np.cumsum(counts) - counts)[short]
        extra = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            has = counts[short] > i
            extra[has] = mix(extra[has] + words[starts[has] + i] + np.uint64(i + 1))
        owner, grams = np.concatenate([owner, short]), np.concatenate([grams, extra])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])]) if len(grams) else np.zeros(0, bool)
    return owner[new], grams[new]


def _signatures(n: int):
    draw = np.random.Generator(np.random.PCG64(7))
    factors = draw.integers(1, 1 << 62, DIGITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, grams = text_grams(piece.column("text"), n)
            counts = np.bincount(rows, minlength=piece.num_rows)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            digits = np.zeros((piece.num_rows, DIGITS), np.uint8)
            h1, h2 = np.zeros(piece.num_rows, np.uint64), np.zeros(piece.num_rows, np.uint64)
            if len(full):
                h1[full], h2[full] = np.add.reduceat(mix(grams), starts), np.add.reduceat(mix(grams ^ np.uint64(0xA5A5A5A5)), starts)
                for i, factor in enumerate(factors):
                    # The low byte of a mixed minimum; high bits of a minimum are mostly zero.
                    least = np.minimum.reduceat((grams * factor) >> np.uint64(24), starts)
                    digits[full, i] = mix(least).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), pa.array(counts.astype(np.int64)),
                 pa.array([d.tobytes() for d in digits], pa.binary())], ["id", "h1", "h2", "grams", "digits"])
    return run


def _labels(depth: int):
    """Each text's label in every tree: the tree's number, then its first digits there."""
    forest = _forest()[:, :depth]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits = np.frombuffer(b"".join(batch.column("digits").to_pylist()), np.uint8).reshape(-1, DIGITS)
            labels = np.empty((len(digits), TREES, depth + 1), np.uint8)
            labels[:, :, 0] = np.arange(TREES)
            labels[:, :, 1:] = digits[:, forest]
            ends = np.arange(len(digits) * TREES + 1, dtype=np.int32) * (depth + 1)
            column = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(labels)])
            yield pa.RecordBatch.from_arrays([column, pa.array(np.repeat(batch.column("class").to_numpy(), TREES))], ["label", "class"])
    return run


def _matched(label: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many digits labels match from the start; -1 in different trees."""
    differ = np.ones((len(label), label.shape[1] + 1), bool)
    differ[:, :-1] = label != other
    return differ.argmax(axis=1) - 1


def _neighbours(depth: int, shortest: int):
    """Matches among labels that arrive in order: of whole labels with the first
    text that has the label, of shorter prefixes with the text before.  The first
    and the last label of each task follow, to be matched across tasks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = head = None
        for batch in batches:
            if not batch.num_rows:
                continue
            data, at = buffer(batch.column("label"))
            labels = data[at[0]:at[-1]].reshape(-1, depth + 1)
            classes = batch.column("class").to_numpy()
            if first is None:
                first = last = (labels[0].copy(), classes[0])
                head = classes[0]
            match = _matched(labels, np.concatenate([last[0][None], labels[:-1]]))
            before = np.append(last[1], classes[:-1])
            start = np.maximum.accumulate(np.where(match < depth, np.arange(len(classes)), -1))
            heads = np.where(start >= 0, classes[start], head)
            last, head = (labels[-1].copy(), classes[-1]), heads[-1]
            near = np.flatnonzero(match >= shortest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes[near]), pa.array(np.where(match >= depth, heads, before)[near]), pa.array(match[near].astype(np.int32)),
                 pa.nulls(len(near), pa.binary())], ["a", "b", "match", "label"])
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first[1], last[1]]), pa.nulls(2, pa.int64()), pa.nulls(2, pa.int32()),
                                              pa.array([first[0].tobytes(), last[0].tobytes()])], ["a", "b", "match", "label"])
    return run


def _alike(least: int):
    """The pairs whose whole signatures agree in at least so many digits."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, DIGITS) for name in ("digits", "others"))
            yield batch.select(["a", "b", "match"]).filter(pa.array((one == other).sum(axis=1) >= least))
    return run


def _candidates(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs (a, b) that connect all classes which may be linked."""
    depth = prefix_length(threshold, recall)
    shortest = min(SHORTEST, depth)
    labels = written(classes.select("digits", "class").mapInArrow(_labels(depth), "label binary, class long"), "labels")
    # Equal labels are cut by class, so that no task holds a large group alone.
    tries = labels.repartitionByRange("label", "class").sortWithinPartitions("label", "class")
    near = written(tries.mapInArrow(_neighbours(depth, shortest), "a long, b long, match int, label binary"), "neighbours")
    # Two rows a task.
    ends = sorted((bytes(r["label"]), r["a"]) for r in near.filter("label is not null").select("label", "a").collect())
    across = [(a, b, int(_matched(*(np.frombuffer(x, np.uint8)[None] for x in (one, other)))[0])) for (one, a), (other, b) in zip(ends, ends[1:])]
    across = classes.sparkSession.createDataFrame(across, "a long, b long, match int").filter(F.col("match") >= shortest)
    pairs = written(near.filter("label is null").select("a", "b", "match").unionByName(across).filter("a != b")
                    .groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.max("match").alias("match")), "matches")
    whole, short = pairs.filter(F.col("match") >= depth), pairs.filter(F.col("match") < depth)
    # So many digits agree, or more, in a pair at the threshold with the target recall.
    least = int(np.flatnonzero(np.cumsum(_agreeing(threshold)[::-1])[::-1] >= recall)[-1])
    missed = written(short.join(classes.select(F.col("class").alias("a"), "digits"), "a")
                     .join(classes.select(F.col("class").alias("b"), F.col("digits").alias("others")), "b")
                     .select("a", "b", "match", "digits", "others").mapInArrow(_alike(least), "a long, b long, match int"), "missed")
    misses = {r["match"]: r["n"] for r in missed.groupBy("match").agg(F.count("*").alias("n")).collect()}
    depth = shortened(depth, whole.count(), misses, recall)
    return pairs.filter(F.col("match") >= depth).unionByName(missed).select("a", "b")


def _compared(n: int, threshold: float):
    """Links among the texts of a block, or between those of two blocks."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        classes, first = np.unique(table.column("class").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        rows, grams = text_grams(table.column("text").combine_chunks(), n)
        sizes = np.bincount(rows, minlength=len(classes))
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        names, column, times = np.unique(grams, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(times > 1)
        place = np.full(len(names), -1)
        place[shared] = np.arange(len(shared))
        rows, column = rows[place[column] >= 0], place[column][place[column] >= 0]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, len(shared), GRAM_COLUMNS):
            a, b = np.searchsorted(column, [start, start + GRAM_COLUMNS])
            has = np.zeros((len(classes), min(GRAM_COLUMNS, len(shared) - start)), np.float32)
            has[rows[a:b], column[a:b] - start] = 1
            common += has[left] @ has[right].T
        linked = common * (1 + threshold) >= threshold * (sizes[left][:, None] + sizes[right][None, :]) - 1e-3
        linked &= left[:, None] != right[None, :]
        links = np.zeros(len(classes), np.int64)
        links[left] += linked @ copies[right]
        if len(left) < len(classes):
            links[right] += copies[left] @ linked
        root = np.arange(len(classes))
        while True:  # the smallest class that can be reached inside the block
            now = root.copy()
            now[left] = np.minimum(now[left], np.where(linked, root[right][None, :], len(classes)).min(axis=1, initial=len(classes)))
            now[right] = np.minimum(now[right], np.where(linked, now[left][:, None], len(classes)).min(axis=0, initial=len(classes)))
            if (now == root).all():
                break
            root = now
        return pa.table({"class": classes, "links": links, "root": classes[root]})
    return run


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """doc_id, class_id, n_links for every row of `docs`.

    `n_links` counts the other rows whose n-gram sets have a Jaccard similarity
    of `threshold` or more; documents that links connect share `class_id`, the
    smallest doc_id among them.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "text")
    signed = written(texts.mapInArrow(_signatures(n), "id long, h1 long, h2 long, grams long, digits binary"), "signatures")
    classes = written(signed.filter("grams > 0").groupBy("h1", "h2").agg(
        F.min("id").alias("class"), F.count("*").alias("copies"), F.max("grams").alias("grams"), F.max("digits").alias("digits")), "classes")
    candidates = connected_components(_candidates(classes, threshold, recall))
    members = candidates.join(classes.select(F.col("class").alias("node"), "copies", "grams"), "node")
    blocks = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .join(texts.withColumnRenamed("id", "node"), "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                      F.col("node").alias("class"), "copies", "text"))
    compared = written(placed.groupBy("root", "i", "j").applyInArrow(_compared(n, threshold), "class long, links long, root long"), "compared")
    groups = connected_components(compared.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class")
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    answers = (classes.select("h1", "h2", "class", "copies").join(links, "class", "left").join(groups, "class", "left")
               .select("h1", "h2", F.coalesce("root", "class").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    alone = signed.filter("grams = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    found = signed.filter("grams > 0").select("id", "h1", "h2").join(answers, ["h1", "h2"]).select("id", "class_id", "n_links")
    return found.unionByName(alone).select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("class_id", F.lit(NO_ID)).alias("class_id"), "n_links")
