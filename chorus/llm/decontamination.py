"""Finds benchmark items in a corpus, reworded ones included.

Texts are cut into overlapping passages.  A passage is a TF-IDF vector over the
benchmark's own vocabulary, and is compared with the items in a latent space: a
truncated singular value decomposition of all passages and items, computed by
random projection in one distributed pass.  Long items are compared in cuts of
about a passage's length, and each `CUTS_PER_SPACE` cuts have a space of their own.
Texts are read once: later passes use their words' places in the benchmark's
vocabulary.  Items near a passage by cosine are candidates.  A candidate is a leak if enough of the item's words stand in the
item's order (longest common subsequence) in one stretch near the passage that is
little longer than the item; words scattered over a page are no leak.  The
answer, the last part of an item, settles less certain cases: a looser match
counts if the answer is there in full.  Items of less than `SHORT_ITEM` words, such as
everyday questions, have to stand there word for word, and those of less than
`LEAST_WORDS` have to be the whole text.

Words compare by their letters and digits, regardless of ASCII case.  The
benchmark is worked off in blocks of `ITEM_BLOCK` items, the bound of what is
broadcast.  Null and empty texts and items match nothing.  Rows that repeat a
doc_id are searched as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import written
from chorus.llm.words import buffer, mix, pieces, word_hashes

PASSAGE, STRIDE = 48, 24
FEATURES = 1 << 15
RANK = 256
# A latent space has at least as many dimensions as items, which could not be told apart otherwise.
CUTS_PER_SPACE = RANK
ITEM_BLOCK = 10_000
ROWS_AT_ONCE = 8_192
# Bytes of texts or packed words that a task spreads over passages at once.
TEXT_AT_ONCE = 1 << 20
SHORT_ITEM, LEAST_WORDS = 12, 5


@dataclass
class Benchmark:
    """The items' words as places in their vocabulary, each place's feature, and
    each feature's weight.

    Features weigh by how few items they are in.  Frequencies in the corpus
    would take the weight from an item that leaked into many texts.
    """
    ids: list
    hashes: list[np.ndarray]

    def __post_init__(self):
        self.vocabulary = np.unique(np.concatenate(self.hashes))
        self.words = [self.places(x) for x in self.hashes]
        self.features = np.append((mix(self.vocabulary) % np.uint64(FEATURES)).astype(np.int64), -1)
        texts = {x.tobytes(): np.unique(self.features[x]) for x in self.words}.values()
        frequency = np.bincount(np.concatenate(list(texts)), minlength=FEATURES)
        self.weights = np.log1p(len(texts) / np.maximum(frequency, 1))

    def places(self, words: np.ndarray) -> np.ndarray:
        """The words' places in the vocabulary; -1 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1).astype(np.int32)


def _entries(word_features: np.ndarray, rows: np.ndarray, words: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (passage, feature) pairs with their counts, and each passage's
    first word.  Passages start every `stride` words of a text."""
    counts = np.bincount(rows, minlength=1)
    starts = np.cumsum(counts) - counts
    # A text's last passage takes what is left after the one before it.
    per_text = np.where(counts > 0, np.maximum(1, -(-(counts - (PASSAGE - stride)) // stride)), 0)
    first_passage = np.cumsum(per_text) - per_text
    features = word_features[words]
    at = np.flatnonzero(features >= 0)
    position = at - starts[rows[at]]
    found = []
    for back in range(PASSAGE // stride):  # each word lies in as many passages
        number = position // stride - back
        inside = (number >= 0) & (number < per_text[rows[at]])
        found.append((first_passage[rows[at[inside]]] + number[inside]) * FEATURES + features[at[inside]])
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    begin = np.repeat(starts, per_text) + stride * (np.arange(per_text.sum()) - np.repeat(first_passage, per_text))
    return keys // FEATURES, keys % FEATURES, times, begin


def _known_words(benchmark: Benchmark):
    """Every document's words by their places in the vocabulary."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=TEXT_AT_ONCE):
            rows, hashes = word_hashes(piece.column("text"), lower=True, plain=True)
            words = benchmark.places(hashes)
            ends = np.cumsum(np.bincount(rows, minlength=piece.num_rows)) * words.itemsize
            packed = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(words)])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), packed], ["doc_id", "words"])
    return run


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, place in the vocabulary) of every word."""
    data, offsets = buffer(packed)
    words = data[offsets[0]:offsets[-1]].view(np.int32)
    return np.repeat(np.arange(len(packed)), np.diff(offsets) // words.itemsize), words


def _sums(group: np.ndarray, rows: np.ndarray, values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups, and for each the sum of `values` times `rows` of `table`.

    `group` is sorted.  All groups add their first row at once, then their
    second, and so on: the largest come first, so each step is one slice.
    """
    first = np.flatnonzero(np.diff(group, prepend=-1))
    if not len(first):
        return first, np.zeros((0, table.shape[1]), np.float32)
    sizes = np.diff(first, append=len(group))
    order = np.argsort(-sizes, kind="stable")
    begin, open_ = first[order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), side="right")
    total = table[rows[begin]] * values[begin, None]
    for i, n in enumerate(open_[1:], 1):
        at = begin[:n] + i
        total[:n] += table[rows[at]] * values[at, None]
    sums = np.empty_like(total)
    sums[order] = total
    return group[first], sums


def _lengths(passage: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each passage's length before projection.  What lies outside the latent
    space counts, or one shared term would make a passage look like an item."""
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    return np.sqrt(np.add.reduceat(values**2, first)) if len(first) else np.zeros(0)


def _blocks(passage: np.ndarray) -> Iterator[slice]:
    """Slices of about ROWS_AT_ONCE entries that keep passages whole."""
    at = 0
    while at < len(passage):
        stop = min(at + ROWS_AT_ONCE, len(passage))
        stop = int(np.searchsorted(passage, passage[stop - 1], side="right"))
        yield slice(at, stop)
        at = stop


def _covariance_sketch(passage, features, values, probe: np.ndarray, total: np.ndarray) -> None:
    """Add the passages' part of (X^T X) probe to `total`."""
    for part in _blocks(passage):
        p, f, v = passage[part], features[part], values[part]
        names, sums = _sums(p, f, v, probe)
        order = np.argsort(f, kind="stable")
        back, added = _sums(f[order], np.searchsorted(names, p[order]), v[order], sums)
        total[back] += added


def _sketched(word_features: np.ndarray, weights: np.ndarray, slots: np.ndarray, probe: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(probe)
        for piece in pieces(batches, "words", TEXT_AT_ONCE):
            passage, features, times, _ = _entries(word_features, *_unpacked(piece.column("words")), PASSAGE)
            _covariance_sketch(passage, slots[features], (times * weights[features]).astype(np.float32), probe, total)
        seen = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([total[i].tobytes() for i in seen], pa.binary())], ["slot", "part"])
    return run


def _added(table: pa.Table) -> pa.Table:
    parts = [np.frombuffer(x, np.float32).astype(np.float64) for x in table.column("part").to_pylist()]
    return pa.table({"slot": table.column("slot").slice(0, 1), "part": pa.array([np.sum(parts, axis=0).tolist()], pa.list_(pa.float64()))})


def word_places(item: np.ndarray) -> dict[int, int]:
    """Where each word stands in `item`, one bit for each place."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def share_in_order(places: dict[int, int], size: int, region: list[int]) -> float:
    """Longest common subsequence of `region` and an item of `size` words, as a share of the item."""
    full = (1 << size) - 1
    open_ = full
    for match in filter(None, map(places.get, region)):
        both = open_ & match
        open_ = ((open_ + both) | (open_ - both)) & full
    return (size - open_.bit_count()) / size


def closest_stretch(places: dict[int, int], size: int, region: list[int]) -> tuple[float, list[int]]:
    """The stretch of `region`, little longer than an item of `size` words, that holds
    the largest share of it in order, after that share.  A short item is there in full or not at all."""
    short = size < SHORT_ITEM
    width, step = (size, 1) if short else (size + size // 4, size // 8)
    stretches = [region[at:at + width] for at in range(0, max(len(region) - width, 0) + step, step)]
    share, at = max((share_in_order(places, size, stretch), -i) for i, stretch in enumerate(stretches))
    return (0.0 if short and share < 1 else share), stretches[-at]


def _stretches(found: list[tuple[int, float]], reach: int) -> Iterator[tuple[int, int, float, int]]:
    """(first start, last start, best cosine, its start) of passages (start, cosine)
    in order, joined while they lie within `reach` words."""
    at = 0
    while at < len(found):
        stop = at + 1
        while stop < len(found) and found[stop][0] - found[at][0] <= reach:
            stop += 1
        start, near = max(found[at:stop], key=lambda x: x[1])
        yield found[at][0], found[stop - 1][0], near, start
        at = stop


def _searched(benchmark: Benchmark, owners: np.ndarray, word_features: np.ndarray, slots: np.ndarray, likeness: np.ndarray,
              cosine: float, answer_share: float, least_overlap: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = cache(lambda item: word_places(benchmark.words[item]))
        for piece in pieces(batches, "words", TEXT_AT_ONCE):
            ids = piece.column("doc_id").to_pylist()
            rows, words = _unpacked(piece.column("words"))
            passage, features, times, begin = _entries(word_features, rows, words, STRIDE)
            slot, values = slots[features], (times * benchmark.weights[features]).astype(np.float32)
            found: dict[tuple[int, int], dict[int, float]] = {}
            for part in _blocks(passage):
                names, sums = _sums(passage[part], slot[part], values[part], likeness)
                near = sums / _lengths(passage[part], values[part])[:, None]
                at, cut = np.nonzero(near >= cosine)
                for start, item, c in zip(begin[names[at]].tolist(), owners[cut].tolist(), near[at, cut].tolist()):
                    starts = found.setdefault((int(rows[start]), item), {})
                    starts[start] = max(starts.get(start, c), c)
            best: dict[tuple[int, int], tuple] = {}
            for (row, item), starts in found.items():
                wanted = benchmark.words[item]
                a, b = np.searchsorted(rows, [row, row + 1])
                tail = wanted[-max(1, round(answer_share * len(wanted))):]
                # Passages close together for the item's length share one comparison.
                for first, last, near, start in _stretches(sorted(starts.items()), (len(wanted) - PASSAGE) // 2):
                    region = words[max(a, first - len(wanted)):min(b, last + PASSAGE + len(wanted))]
                    # The whole region bounds the share of any stretch in it.
                    if share_in_order(places(item), len(wanted), region := region.tolist()) < least_overlap:
                        continue
                    overlap, stretch = closest_stretch(places(item), len(wanted), region)
                    if overlap < least_overlap or len(wanted) < min(LEAST_WORDS, b - a):
                        continue
                    match = (overlap, share_in_order(word_places(tail), len(tail), stretch), near, start - int(a))
                    best[row, item] = max(best.get((row, item), match), match)
            if best:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[r] for r, _ in best], pa.int64()), pa.array([benchmark.ids[i] for _, i in best], pa.int64()),
                     *[pa.array([m[i] for m in best.values()], t) for i, t in enumerate((pa.float64(), pa.float64(), pa.float64(), pa.int64()))]],
                    ["doc_id", "item_id", "overlap", "answer_overlap", "cosine", "word"])
    return run


def _cuts(benchmark: Benchmark) -> list[tuple[int, np.ndarray]]:
    """(item, words) of the items in even cuts of about a passage's length, as a
    long item's whole vector is far from each passage of it."""
    return [(i, cut) for i, words in enumerate(benchmark.words) for cut in np.array_split(words, max(1, round(len(words) / PASSAGE)))]


def _leaks_of(texts: DataFrame, benchmark: Benchmark, cuts: list[tuple[int, np.ndarray]], cosine: float, answer_share: float,
              least_overlap: float) -> DataFrame:
    """Leaks of the items that `cuts` belong to, in a latent space of their features."""
    weights = benchmark.weights
    cut = np.repeat(np.arange(len(cuts)), [len(w) for _, w in cuts])
    keys, times = np.unique(cut * FEATURES + benchmark.features[np.concatenate([w for _, w in cuts])], return_counts=True)
    # Features in use have a row in the latent space.
    used = np.unique(keys % FEATURES)
    slots = np.full(FEATURES + 1, -1)
    slots[used] = np.arange(len(used))
    word_features = np.where(slots[benchmark.features] >= 0, benchmark.features, -1)
    cut, slot, values = keys // FEATURES, slots[keys % FEATURES], (times * weights[keys % FEATURES]).astype(np.float32)
    probe = np.random.Generator(np.random.PCG64(5)).standard_normal((len(used), min(RANK, len(used)))).astype(np.float32)
    sketch = np.zeros((len(used), probe.shape[1]))
    for r in (texts.select("words").mapInArrow(_sketched(word_features, weights, slots, probe), "slot long, part binary")
              .groupBy("slot").applyInArrow(_added, "slot long, part array<double>").collect()):
        sketch[r["slot"]] = r["part"]
    own = np.zeros_like(sketch)
    _covariance_sketch(cut, slot, values, probe, own)
    # Items weigh as much as all passages, so that even one that leaked once has its direction.
    sketch = sketch / max(np.linalg.norm(sketch), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    space = np.linalg.qr(sketch)[0].astype(np.float32)
    latent = _sums(cut, slot, values, space)[1] / _lengths(cut, values)[:, None]
    # What the space leaves out of an item is made up for: each item is as near to itself as without projection.
    likeness = space @ (latent / np.maximum(np.sum(latent**2, axis=1, keepdims=True), 1e-6)).T
    return texts.mapInArrow(_searched(benchmark, np.array([i for i, _ in cuts]), word_features, slots, likeness, cosine, answer_share, least_overlap),
                            "doc_id long, item_id long, overlap double, answer_overlap double, cosine double, word long")


def leaks(docs: DataFrame, items: DataFrame, min_overlap: float = 0.7, min_overlap_with_answer: float = 0.55,
          min_answer: float = 0.8, cosine: float = 0.4, answer_share: float = 0.25) -> DataFrame:
    """doc_id, item_id, overlap, answer_overlap, cosine, word for every item found in a document.

    `overlap` is the share of the item's words found in order near word `word`;
    `answer_overlap` is that of its last quarter.
    """
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        owner, words = word_hashes(pa.array([r["text"] for r in rows], pa.string()), lower=True, plain=True) if rows else (np.zeros(0), np.zeros(0))
        with_words = np.unique(owner).astype(int)
        if len(with_words):
            benchmark = Benchmark([rows[i]["item_id"] for i in with_words], [words[owner == i] for i in with_words])
            texts = written(docs.select("doc_id", "text").mapInArrow(_known_words(benchmark), "doc_id long, words binary"), "benchmark-words")
            cuts = _cuts(benchmark)
            for at in range(0, len(cuts), CUTS_PER_SPACE):
                found.append(written(_leaks_of(texts, benchmark, cuts[at:at + CUTS_PER_SPACE], cosine, answer_share,
                                               min(min_overlap, min_overlap_with_answer)), "leaks"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double, answer_overlap double, cosine double, word long")
    certain = F.col("overlap") >= min_overlap
    with_answer = (F.col("overlap") >= min_overlap_with_answer) & (F.col("answer_overlap") >= min_answer)
    best = F.max(F.struct("overlap", "answer_overlap", "cosine", "word")).alias("best")
    return reduce(DataFrame.unionByName, found).filter(certain | with_answer).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
