"""Removes passages that occurred earlier in the corpus, wherever they stand.

A window of `window` words always holds a whole block of half as many words
that starts at a multiple of the block's length.  So these fixed,
non-overlapping blocks are indexed with their places, and every rolling block of
every document probes them.  Only around blocks that are hit are full windows
compared, by 64-bit hash, which extends the hits to maximal exact repeats: a
window repeats if its words also start earlier, in a smaller doc_id or before it
in the same document.

Probes and windows travel packed: tasks first settle what repeats within their
own batch, so a passage that a third of all documents share sends one entry a
batch, and then send arrays of hashes by hash bucket instead of rows.  Answers
come back as arrays too, one for each bucket and batch.

Words are runs of characters other than ASCII blanks.  Null texts have none.
Rows that repeat an id, or have none, are documents of their own if their texts
differ, in an order that stays the same; copies of a row count as one.  A null id
comes first.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import in_order
from chorus.llm.words import dealt, pack, pieces, unpack, window_hashes, word_hashes, word_positions

BUCKET_TEXT_BYTES = 16 << 20

# Hashes sent to a bucket, or (without keys) places that a batch settled by itself.
ENTRIES = pa.schema([("bucket", pa.int32()), ("home", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()),
                     ("places", pa.binary()), ("probes", pa.binary())])
ENTRY_COLUMNS = "bucket int, home long, n int, keys binary, docs binary, places binary, probes binary"
# Places sent home to the batch whose texts they belong to.
ANSWERS = pa.schema([("home", pa.int64()), ("n", pa.int32()), ("docs", pa.binary()), ("places", pa.binary())])
ANSWER_COLUMNS = "home long, n int, docs binary, places binary"
MARKS = pa.schema([("doc_id", pa.int64()), ("marks", pa.list_(pa.int32()))])


def _marks(docs: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """The places by document: one id and one list each."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, np.int64)
    offsets = np.append(first, len(docs)).astype(np.int32)
    return [pa.array(docs[first], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(places.astype(np.int32)))]


def _packed(docs: np.ndarray, places: np.ndarray) -> tuple[int, bytes, bytes]:
    return len(docs), pack(docs), pack(places.astype(np.int32))


def _sent(buckets: int, home: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray, known_docs: np.ndarray, known: np.ndarray,
          probes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Keys with their places by bucket, probes without, and the places that this batch settles by itself."""
    bucket = lambda k: ((k >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    kind = np.uint64 if probes is None else np.uint32
    placed = {b: (len(k), k.tobytes(), *_packed(d, p)[1:]) for b, (k, d, p) in dealt(bucket(keys), keys.astype(kind), docs, places)}
    asked = {b: k.tobytes() for b, (k,) in dealt(bucket(probes), probes.astype(kind))} if probes is not None else {}
    rows = [(b, home, *placed.get(b, (0, b"", b"", b"")), asked.get(b, b"")) for b in sorted({*placed, *asked})]
    if len(known):
        order = np.lexsort((known, known_docs))
        n, *packed = _packed(known_docs[order], known[order])
        rows.append((home % buckets, home, n, None, *packed, None))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ENTRIES.types)], schema=ENTRIES)


def _received(table: pa.Table, key_type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, doc, place) of all entries, and the probes."""
    rows = table.filter(table.column("keys").is_valid()).to_pylist()
    joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return (joined([np.frombuffer(r["keys"], key_type) for r in rows], key_type), *_places([r for r in rows if r["n"]]),
            joined([np.frombuffer(r["probes"], key_type) for r in rows], key_type))


def _places(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.zeros(0, kind), *[unpack(r[name], kind, r["n"]) for r in rows]]) for name, kind in (("docs", np.int64), ("places", np.int32)))


def _answered(table: pa.Table, docs: np.ndarray, places: np.ndarray, marked: np.ndarray) -> pa.Table:
    """The marked entries by the batch they came from, and what batches settled by themselves."""
    settled = table.filter(table.column("keys").is_null()).select(ANSWERS.names).cast(ANSWERS)
    asked = table.filter(table.column("keys").is_valid())
    ends = np.cumsum([0, *asked.column("n").to_pylist()])
    rows = []
    for home, a, b in zip(asked.column("home").to_pylist(), ends, ends[1:]):
        chosen = a + np.flatnonzero(marked[a:b])
        if len(chosen):
            rows.append((home, *_packed(docs[chosen], places[chosen])))
    columns = zip(*rows) if rows else [[]] * len(ANSWERS)
    return pa.concat_tables([settled, pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, ANSWERS.types)], schema=ANSWERS)])


def _at_home(table: pa.Table) -> pa.Table:
    """The marks of one batch's documents from all buckets."""
    return pa.Table.from_arrays(_marks(*_places(table.to_pylist())), schema=MARKS)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys starts, and its length."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def _probe(block: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The blocks at multiples of `block` as the index, and every other rolling block as a probe."""
    def run(batches):
        for piece in pieces(batches):
            ids = piece.column("id").to_numpy()
            rows, words = word_hashes(piece.column("text"))
            position, _ = word_positions(rows, len(ids))
            first, keys = window_hashes(rows, words, block)
            order = np.argsort(keys)
            first, keys = first[order], keys[order]
            starts, sizes = _runs(keys)
            indexed = position[first] % block == 0
            alone = np.repeat(sizes == 1, sizes)
            # In text order, neighbours are close and pack well.
            asks = np.flatnonzero(indexed & alone)
            asks = asks[np.argsort(first[asks])]
            place = lambda at: (ids[rows[first[at]]], position[first[at]])
            yield from _sent(buckets, int(ids[0]), keys[asks], *place(asks), *place(np.flatnonzero(indexed & ~alone)), probes=keys[starts[~(indexed & alone)[starts]]])
    return run


def _hits(table: pa.Table) -> pa.Table:
    """The indexed blocks whose words also stand at another place."""
    keys, docs, places, probes = _received(table, np.uint32)
    everything = np.sort(np.concatenate([keys, probes]))
    starts, sizes = _runs(everything)
    return _answered(table, docs, places, np.isin(keys, everything[starts[sizes > 1]]))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all values of a list column."""
    column = column.cast(pa.large_list(pa.int32()))
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), column.flatten().to_numpy()


def _extend(window: int, block: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window that holds a hit; of equal ones in a batch, the earliest asks for all."""
    def run(batches):
        for piece in pieces(batches):
            ids = piece.column("id").to_numpy()
            rows, words = word_hashes(piece.column("text"))
            position, counts = word_positions(rows, len(ids))
            hit_rows, hits = _lists(piece.column("marks"))
            at = (np.cumsum(counts) - counts)[hit_rows] + hits
            near = np.zeros(len(words) + 1, np.int32)
            np.add.at(near, np.maximum(at - (window - block), 0), 1)
            np.add.at(near, at + 1, -1)
            first, keys = window_hashes(rows, words, window)
            keep = np.cumsum(near)[first] > 0
            first, keys = first[keep], keys[keep]
            docs, places = ids[rows[first]], position[first].astype(np.int32)
            order = np.lexsort((places, docs, keys))
            docs, places, keys, first = docs[order], places[order], keys[order], first[order]
            starts, sizes = _runs(keys)
            if not len(starts):
                continue
            # A repeated row of the same document is the same place, not a later one.
            later = (docs != np.repeat(docs[starts], sizes)) | (places != np.repeat(places[starts], sizes))
            starts = starts[np.argsort(first[starts])]
            yield from _sent(buckets, int(ids[0]), keys[starts], docs[starts], places[starts], docs[later], places[later])
    return run


def _repeats(table: pa.Table) -> pa.Table:
    """All but the earliest place of each window."""
    keys, docs, places, _ = _received(table, np.uint64)
    order = np.lexsort((places, docs, keys))
    starts, sizes = _runs(keys[order])
    first = np.repeat(order[starts], sizes)
    later = np.zeros(len(keys), bool)
    later[order] = (docs[order] != docs[first]) | (places[order] != places[first])
    return _answered(table, docs, places, later)


def _remove(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for piece in pieces(batches):
            texts = piece.column("text").cast(pa.large_binary()).to_pylist()
            split = [(t or b"").split() for t in texts]
            counts = np.array([len(w) for w in split])
            starts = np.cumsum(counts) - counts
            rows, marks = _lists(piece.column("marks"))
            change = np.zeros(counts.sum() + 1, np.int32)
            np.add.at(change, starts[rows] + marks, 1)
            np.add.at(change, starts[rows] + marks + window, -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.add.reduceat(np.append(kept, False), starts) * (counts > 0) if len(kept) else counts * 0
            texts = [b" ".join(w if n == len(w) else compress(w, kept[a:a + len(w)].tolist())) for w, n, a in zip(split, left, starts)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(counts - left, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
    return run


def _numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text, and an `id` that orders the documents and that no two different ones share."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = texts.select("doc_id", F.xxhash64("text").alias("text_hash")).distinct()
    n_known, n_ids, n_with_id = known.agg(F.count("*"), F.countDistinct("doc_id"), F.count("doc_id")).first()
    if n_known == n_ids == n_with_id:
        # No id is null here.  Saying so leaves both joins the same texts to read.
        return texts.withColumn("id", F.coalesce("doc_id", F.lit(0)))
    numbers = in_order(known, "doc_id", "text_hash").select(F.col("doc_id").alias("_id"), "text_hash", F.col("number").alias("id"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return texts.join(numbers, same).select("doc_id", "text", "id")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, text, n_words, n_removed: every document without its repeated
    passages of `window` words or more; kept words are joined by one space."""
    block = (window + 1) // 2
    # Both joins below read the same columns, so Spark shuffles the texts once.
    texts = _numbered(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_TEXT_BYTES

    def by_document(answers):
        marks = answers.groupBy("home").applyInArrow(_at_home, "doc_id long, marks array<int>")
        return marks.groupBy(F.col("doc_id").alias("id")).agg(F.flatten(F.collect_list("marks")).alias("marks"))

    hits = texts.mapInArrow(_probe(block, buckets), ENTRY_COLUMNS).groupBy("bucket").applyInArrow(_hits, ANSWER_COLUMNS)
    near = texts.join(by_document(hits), "id").select("doc_id", "id", "text", "marks")
    repeats = near.mapInArrow(_extend(window, block, buckets), ENTRY_COLUMNS).groupBy("bucket").applyInArrow(_repeats, ANSWER_COLUMNS)
    return (texts.join(by_document(repeats), "id", "left")
            .mapInArrow(_remove(window), "doc_id long, text string, n_words long, n_removed long"))
