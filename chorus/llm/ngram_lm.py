"""Scores texts with a trigram language model held in Elias-Fano tries.

The model is a trie of three levels: a token, a neighbour of it, and the other
neighbour.  It is cut by token into buckets that fit a task, and each bucket is
one file in the shared checkpoint folder.  A level is a monotone sequence in
Elias-Fano code with quantised smoothed log-probabilities beside it.  Tasks map
the files into memory and read them in place; a lookup narrows to the successors
of one node and searches the next level only there.  A fitted `Model` scores any
later texts from the same files.

Probability of a token c after the tokens a b, with a Dirichlet prior at each level:

    p(c | a b) = (count(a b c) + trigram_prior * p(c | b)) / (count(a b) + trigram_prior)
    p(c | b) = (count(b c) + pair_prior * p(c)) / (count(b) + pair_prior)
    p(c) = (count(c) + 1) / (tokens + types + 1)

The logarithm is a sum of one part for a b c and one for a b, and the second is
known where the preceding token is scored, so each token of a text visits one
bucket only, and the visit both trains and asks.  The counts behind p(c) are in
every task for the `SHARES` most frequent tokens.  Each bucket gets those of all
other tokens that follow its own from the vocabulary, before the visit.

The few most frequent tokens are in every text.  A trigram goes by its middle
token, or by its last or first one where that is frequent; those of three
frequent tokens are counted beforehand and scored where the text is.  So no
bucket grows hot.

Tokens are words with A-Z lower-cased, then one end of text.  A null text is
empty.  Rows that repeat a doc_id add up to one text.  A null doc_id is an id of
its own.  With nothing to learn from, every token is as likely as any other.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import written
from chorus.llm.words import dealt, mix, pack, pieces, unpack, word_hashes
from chorus.session import run_folder

BUCKET_TEXT_BYTES = 12 << 20
# Text whose tokens are counted together: the more, the fewer counts are sent.
COUNTED_BYTES = 16 << 20
# So many tokens have their trigrams counted apart; so many have their share p(c) known in every task.
FREQUENT, SHARES = 64, 65_000
NO_ID = -(1 << 63)
START, END = mix(np.array([0x5354415254, 0x454E44], np.uint64))
# Quantised log10 values: 16 bits for -16 to 16.
LOG_LIMIT, LOG_STEPS = 16.0, (1 << 16) - 1
# Bits that tell tokens of a bucket, their neighbours, and the neighbours of those apart.
TOKEN_BITS, NEXT_BITS, LAST_BITS = 40, 32, 24
# A neighbour above this bit is a token's hash; below it, a place among the frequent tokens.
HASHED = np.uint64(1 << 31)
# A token's key in its bucket; the bits above choose the bucket.
KEY = np.uint64((1 << TOKEN_BITS) - 1)
# A bucket's number fits beside a key.
BUCKET_BITS = np.uint64(64 - TOKEN_BITS)
BUCKET = (np.uint64(1) << BUCKET_BITS) - np.uint64(1)

# Tokens with their counts, packed by bucket; the whole vocabulary also has its number of tokens.
COUNTED = "bucket int, n int, tokens binary, counts binary"
VOCABULARY = f"{COUNTED}, total long"


class EliasFano:
    """A sorted sequence of integers in about 2 + log2(universe / n) bits each."""

    def __init__(self, n: int, universe: int, high: np.ndarray, low: np.ndarray):
        self.n, self.universe, self.high, self.low = n, universe, high, low
        self.low_bits = max(0, int(universe // max(n, 1)).bit_length() - 1)
        self.buckets = int(universe >> self.low_bits) + 1

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        code = cls(n := len(values), universe, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = code.low_bits
        bits = np.zeros(n + code.buckets, np.uint8)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        code.high = np.packbits(bits, bitorder="little")
        # The low bits stand side by side; eight values fill whole bytes.
        parts = [np.packbits(((values[i:i + (1 << 16), None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8), bitorder="little")
                 for i in range(0, n if low_bits else 0, 1 << 16)]
        code.low = np.concatenate([*parts, np.zeros(8, np.uint8)])
        return code

    def successor_ranges(self) -> np.ndarray:
        """Where the values of each high part start: the zeros of the high bits."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.n + self.buckets, bitorder="little") == 0)
        return np.concatenate([[0], zeros - np.arange(self.buckets)])

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        view = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))
        return (view[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each wanted value's place in the sequence, or -1."""
        ranges = self.successor_ranges()
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        at, stop = ranges[high], ranges[high + 1]
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        end = stop.copy()
        open_ = np.flatnonzero(at < stop)
        while len(open_):  # halve the successor ranges of all open searches
            middle = (at[open_] + stop[open_]) >> 1
            below = self._low(middle) < low[open_]
            at[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
            open_ = open_[at[open_] < stop[open_]]
        found = np.full(len(wanted), -1)
        inside = np.flatnonzero(at < end)
        hit = inside[self._low(at[inside]) == low[inside]]
        found[hit] = at[hit]
        return found


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.round((np.clip(logs, -LOG_LIMIT, LOG_LIMIT) + LOG_LIMIT) / (2 * LOG_LIMIT) * LOG_STEPS).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return codes / LOG_STEPS * (2 * LOG_LIMIT) - LOG_LIMIT


def _place(frequent: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's place among the sorted frequent ones, or -1."""
    if not len(frequent):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return np.where(frequent[at] == tokens, at, -1)


def coded(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts as places in a book of at most 256 values: exact while that holds them all, else rounded by their logarithm."""
    book, places = np.unique(counts.astype(np.float64), return_inverse=True)
    step = 0.01
    while len(book) > 256:
        book, places = np.unique(10 ** (np.round(np.log10(counts) / step) * step), return_inverse=True)
        step *= 1.25
    return places.astype(np.uint8), book


@dataclass(frozen=True)
class Model:
    """What every task knows of a fitted model; the levels are files in `folder`, one a bucket."""

    folder: str
    buckets: int
    pair_prior: float
    trigram_prior: float
    n_tokens: int
    n_types: int
    n_texts: int
    frequent: np.ndarray  # sorted keys; start and end of text are among them
    counts: np.ndarray
    pairs: np.ndarray  # counts of two and of three frequent tokens in a row
    triples: np.ndarray
    ranked: np.ndarray  # keys of the tokens whose counts every task knows, most frequent first, and of the start
    ranked_counts: np.ndarray

    @property
    def size(self) -> float:
        return float(self.n_tokens + self.n_types + 1)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """p(c) of tokens with these counts."""
        return (counts + 1) / self.size

    def chance(self, counts: np.ndarray, nexts: np.ndarray, next_counts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """p(c | b) and count(b c) for bucket nodes: counts of tokens, and neighbours with their counts, seen `times` beside them."""
        size = len(self.frequent)
        hashed, small = nexts >= HASHED, np.where(nexts < HASHED, nexts, 0).astype(np.int64)
        both = ~hashed & (small >= size)  # the neighbour stands for two frequent tokens
        b, c = np.where(both, (small - size) // size, small), np.where(both, (small - size) % size, 0)
        times = np.where(both, self.pairs[b * size + c], times)
        before = np.where(hashed, counts, self.counts[b])
        share = self.share(np.where(hashed, next_counts, np.where(both, self.counts[c], counts)))
        return (times + self.pair_prior * share) / (before + self.pair_prior), times

    def ends(self, nexts: np.ndarray) -> np.ndarray:
        """Whether the last token of each trigram is the end of its text."""
        size, end = len(self.frequent), int(np.searchsorted(self.frequent, END & KEY))
        small = nexts.astype(np.int64) - size
        return np.where(nexts >= HASHED, nexts == (END | HASHED) & np.uint64((1 << NEXT_BITS) - 1), (small >= 0) & (small % size == end))


def _below(owners: np.ndarray, bits: int, keys: np.ndarray) -> np.ndarray:
    """Keys of the nodes below others: the owner's place, then the key among its successors."""
    return (owners.astype(np.uint64) << np.uint64(bits)) | keys


class Trie:
    """One bucket's tokens, under each its neighbours, under each of these the other neighbours."""

    LEVELS = ("tokens", "pairs", "triples")
    VALUES = {"times": np.uint8, "book": np.float64, "values": np.uint16}

    def __init__(self, parts: dict[str, EliasFano | np.ndarray]):
        self.parts = parts

    @classmethod
    def of(cls, model: Model, tokens: np.ndarray, nexts: np.ndarray, lasts: np.ndarray, next_counts: np.ndarray) -> Trie:
        names, owner = np.unique(tokens, return_inverse=True)
        counts = np.bincount(owner[nexts >= HASHED], minlength=len(names))
        pairs, pair, times = np.unique(_below(owner, NEXT_BITS, nexts), return_inverse=True, return_counts=True)
        triples, seen = np.unique(_below(pair, LAST_BITS, lasts), return_counts=True)
        owner = (pairs >> np.uint64(NEXT_BITS)).astype(np.int64)
        times, book = coded(times)
        pair_counts = np.zeros(len(pairs), np.int64)
        pair_counts[pair] = next_counts
        chance, _ = model.chance(counts[owner], pairs & np.uint64((1 << NEXT_BITS) - 1), pair_counts, book[times])
        above = chance[(triples >> np.uint64(LAST_BITS)).astype(np.int64)]
        return cls({"tokens": EliasFano.of(names, 1 << TOKEN_BITS), "counts": counts,
                    "pairs": EliasFano.of(pairs, len(names) << NEXT_BITS), "times": times, "book": book,
                    "triples": EliasFano.of(triples, len(pairs) << LAST_BITS), "values": quantised(np.log10(seen + model.trigram_prior * above))})

    def save(self, folder: str, bucket: int) -> None:
        """Write the bucket's file; a repeated task replaces it by an equal one."""
        counts = self.parts["counts"]
        columns = {"counts": pa.array([counts.astype(np.min_scalar_type(counts.max())).tobytes()], pa.large_binary())}  # in as few bytes as the largest needs
        columns |= {name: pa.array([self.parts[name].astype(kind).tobytes()], pa.large_binary()) for name, kind in self.VALUES.items()}
        for name in self.LEVELS:
            level = self.parts[name]
            columns |= {name: pa.array([[level.n, level.universe]]), f"{name}_high": pa.array([level.high.tobytes()], pa.large_binary()),
                        f"{name}_low": pa.array([level.low.tobytes()], pa.large_binary())}
        batch = pa.RecordBatch.from_pydict(columns)
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        unfinished = f"{path}/{uuid.uuid4().hex}.unfinished"
        with files.open_output_stream(unfinished) as out, pa.ipc.new_file(out, batch.schema) as file:
            file.write_batch(batch)
        files.move(unfinished, f"{path}/{bucket}.levels")

    @classmethod
    def open(cls, folder: str, bucket: int) -> Trie | None:
        """The bucket's levels, mapped into memory where the folder is mounted; None if it learned nothing."""
        files, path = fs.FileSystem.from_uri(folder)
        if isinstance(files, fs.LocalFileSystem):
            files = fs.LocalFileSystem(use_mmap=True)
        path = f"{path}/{bucket}.levels"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        batch = pa.ipc.open_file(files.open_input_file(path)).get_batch(0)
        read = lambda name, kind=np.uint8: np.frombuffer(batch.column(name)[0].as_buffer(), kind)
        levels = {name: EliasFano(*batch.column(name)[0].as_py(), read(f"{name}_high"), read(f"{name}_low")) for name in cls.LEVELS}
        counts = read("counts", f"u{len(read('counts')) // levels['tokens'].n}")
        return cls(levels | {"counts": counts} | {name: read(name, kind) for name, kind in cls.VALUES.items()})

    def find(self, tokens: np.ndarray, nexts: np.ndarray, lasts: np.ndarray) -> list[np.ndarray]:
        """Each trigram's place in the three levels, -1 from where it is unseen."""
        places = [self.parts["tokens"].find(tokens)]
        for level, bits, keys in (("pairs", NEXT_BITS, nexts), ("triples", LAST_BITS, lasts)):
            place, known = np.full(len(tokens), -1), places[-1] >= 0
            place[known] = self.parts[level].find(_below(places[-1][known], bits, keys[known]))
            places.append(place)
        return places


def _tokens(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, token, the token before, the one before that) of all tokens of a batch, ends included."""
    rows, words = word_hashes(piece.column("text"), lower=True)
    ends = np.cumsum(np.bincount(rows, minlength=piece.num_rows))
    all_rows = np.insert(rows, ends, np.arange(piece.num_rows, dtype=rows.dtype))
    tokens = np.insert(words, ends, END)
    firsts = np.concatenate([[0], (ends + np.arange(1, piece.num_rows + 1))[:-1]]).astype(np.int64)
    before = np.roll(tokens, 1)
    before[firsts] = START
    earlier = np.roll(before, 1)
    earlier[firsts] = START
    return all_rows, tokens, before, earlier


def _with_earlier(values: np.ndarray, before: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value of all tokens of a batch, of the tokens before them, and of the ones before those; `start` is that of the start mark."""
    firsts = np.flatnonzero(before == START)
    second = np.roll(values, 1)
    second[firsts] = start
    third = np.roll(second, 1)
    third[firsts] = start
    return values, second, third


def _bucket(tokens: np.ndarray, buckets: int) -> np.ndarray:
    return (tokens >> np.uint64(TOKEN_BITS)).astype(np.int64) % buckets


def _counted(buckets: int):
    """Distinct training tokens of each batch with their counts, by bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=COUNTED_BYTES):
            tokens = _tokens(piece)[1]
            names, counts = np.unique(tokens, return_counts=True)
            out = [(b, len(k), pack(k), pack(c)) for b, (k, c) in dealt(_bucket(names, buckets), names, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                                             ["bucket", "n", "tokens", "counts"])
    return run


def _vocabulary(table: pa.Table) -> pa.Table:
    """All tokens of a bucket as sorted keys, with their counts."""
    rows = table.to_pylist()
    names = np.concatenate([unpack(r["tokens"], np.uint64, r["n"]) for r in rows])
    counts = np.concatenate([unpack(r["counts"], np.int64, r["n"]) for r in rows])
    order = np.argsort(names, kind="stable")
    names, counts = names[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    keys, totals = names[first] & KEY, np.add.reduceat(counts, first)
    order = np.argsort(keys, kind="stable")
    return pa.table({"bucket": pa.array([rows[0]["bucket"]], pa.int32()), "n": pa.array([len(keys)], pa.int32()),
                     "tokens": [pack(keys[order])], "counts": [pack(totals[order])], "total": [totals.sum()]})


def _most_frequent(most: int):
    """The `most` frequent tokens of each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            counts = unpack(row["counts"], np.int64, row["n"])
            top = np.argsort(-counts, kind="stable")[:most]
            yield pa.RecordBatch.from_arrays([pa.array(unpack(row["tokens"], np.uint64, row["n"])[top].view(np.int64)), pa.array(counts[top])], ["token", "n"])
    return run


def _unranked(model: Model):
    """Tokens without a rank, by their bucket, with the buckets of the rare tokens that they follow."""
    in_order = np.sort(model.ranked)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=COUNTED_BYTES):
            _, tokens, before, _ = _tokens(piece)
            unranked = np.flatnonzero(_place(in_order, tokens & KEY) < 0)
            unranked = unranked[_place(model.frequent, before[unranked] & KEY) < 0]
            tokens, before = tokens[unranked], before[unranked]
            out = []
            for bucket, (asked,) in dealt(_bucket(tokens, model.buckets), (tokens << BUCKET_BITS) | _bucket(before, model.buckets).astype(np.uint64)):
                asked = np.unique(asked)
                out.append((bucket, len(asked), pack(asked >> BUCKET_BITS), pack((asked & BUCKET).astype(np.int32))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                                                 ["bucket", "n", "tokens", "followed"])
    return run


def _counts_for_others(asked: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """The counts of a bucket's tokens for each bucket that asked for them; those of unknown tokens are left out."""
    out = []
    if asked.num_rows and vocabulary.num_rows:
        rows, known = asked.to_pylist(), vocabulary.to_pylist()[0]
        names, counts = unpack(known["tokens"], np.uint64, known["n"]), unpack(known["counts"], np.int64, known["n"])
        followed = np.concatenate([unpack(r["followed"], np.int32, r["n"]) for r in rows]).astype(np.uint64)
        wanted = np.unique((np.concatenate([unpack(r["tokens"], np.uint64, r["n"]) for r in rows]) << BUCKET_BITS) | followed)
        at, followed = _place(names, wanted >> BUCKET_BITS), (wanted & BUCKET).astype(np.int64)
        found = at >= 0
        out = [(b, len(k), pack(k), pack(c)) for b, (k, c) in dealt(followed[found], names[at[found]], counts[at[found]])]
    columns = zip(*out) if out else [[]] * 4
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["bucket", "n", "tokens", "counts"])


def _frequent_runs(frequent: np.ndarray):
    """Counts of two and of three frequent tokens in a row; the runs of three are numbered first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, start = len(frequent), int(np.searchsorted(frequent, START & KEY))
        total = np.zeros(size ** 3 + size ** 2, np.int64)
        for piece in pieces(batches):
            _, tokens, before, _ = _tokens(piece)
            c, b, a = _with_earlier(_place(frequent, tokens & KEY), before, start)
            two = (b >= 0) & (c >= 0)
            three = two & (a >= 0)
            total += np.bincount(np.concatenate([((a * size + b) * size + c)[three], size ** 3 + (b * size + c)[two]]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])
    return run


# Trigrams sent to a bucket, and sums sent home to the batch whose texts they belong to.
SENT = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("ranks", pa.binary()), ("others", pa.binary()), ("docs", pa.binary()), ("learned", pa.binary()),
                  ("home", pa.int64()), ("sums", pa.binary())])
SENT_COLUMNS = "bucket int, n int, ranks binary, others binary, docs binary, learned binary, home long, sums binary"
SUMS = {"doc_id": np.int64, "n_tokens": np.int64, "n_known": np.int64, "base": np.float64, "model": np.float32}
SUM_COLUMNS = "doc_id long, n_tokens long, n_known long, base double, model double"
OTHER = (1 << 16) - 1


def _sent(ranks: np.ndarray, keys: np.ndarray) -> tuple[bytes, bytes]:
    """Tokens as two-byte ranks, upper bytes first, and the keys of those without a rank."""
    others = np.ascontiguousarray(keys[ranks == OTHER]).view(np.uint8).reshape(-1, 8)[:, :TOKEN_BITS // 8]
    return pa.compress(np.concatenate([ranks >> 8, ranks & 0xFF], axis=None).astype(np.uint8).tobytes(), codec="zstd", asbytes=True), others.tobytes()


def _received(ranked: np.ndarray, ranks: bytes, others: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and ranks of `n` tokens that `_sent` packed."""
    upper, lower = np.frombuffer(pa.decompress(ranks, 2 * n, codec="zstd", asbytes=True), np.uint8).reshape(2, n).astype(np.int64)
    places = (upper << 8) | lower
    keys = np.zeros((n, 8), np.uint8)
    keys[places == OTHER, :TOKEN_BITS // 8] = np.frombuffer(others, np.uint8).reshape(-1, TOKEN_BITS // 8)
    return np.where(places == OTHER, keys.view(np.uint64)[:, 0], ranked[np.minimum(places, len(ranked) - 1)]), places.astype(np.uint16)


def _next_counts(model: Model, tokens: np.ndarray, ranks: np.ndarray, others: pa.Table) -> np.ndarray:
    """The tokens' counts: known by rank, or from the vocabulary's answers to this bucket."""
    counts = model.ranked_counts[np.minimum(ranks, len(model.ranked) - 1)]
    unranked, rows = np.flatnonzero(ranks == OTHER), others.to_pylist()
    counts[unranked] = 0
    if rows:
        names = np.concatenate([unpack(r["tokens"], np.uint64, r["n"]) for r in rows])
        order = np.argsort(names)
        at = _place(names[order], tokens[unranked])
        counts[unranked[at >= 0]] = np.concatenate([unpack(r["counts"], np.int64, r["n"]) for r in rows])[order][at[at >= 0]]
    return counts


def _sums(docs: np.ndarray, tokens: np.ndarray | int, known: np.ndarray, base: np.ndarray, model: np.ndarray) -> tuple[bytes, int]:
    """The values added up by document, packed column by column, and the number of documents."""
    ids, where = np.unique(docs, return_inverse=True)
    columns = [np.diff(ids, prepend=np.int64(0)), *(np.bincount(where, np.broadcast_to(x, len(docs)), len(ids)) for x in (tokens, known, base, model))]
    data = b"".join(x.astype(kind).tobytes() for x, kind in zip(columns, SUMS.values()))
    return pa.compress(data, codec="zstd", asbytes=True), len(ids)


def _at_home(table: pa.Table) -> pa.Table:
    """The sums of one batch's texts over all buckets."""
    parts = {name: [] for name in SUMS}
    for packed, n in zip(table.column("sums").to_pylist(), table.column("n").to_pylist()):
        data, at = pa.decompress(packed, n * sum(np.dtype(kind).itemsize for kind in SUMS.values()), codec="zstd", asbytes=True), 0
        for name, kind in SUMS.items():
            parts[name].append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
    ids, where = np.unique(np.concatenate([np.cumsum(x) for x in parts.pop("doc_id")]), return_inverse=True)
    total = lambda name: np.bincount(where, np.concatenate(parts[name]), len(ids))
    return pa.table({"doc_id": ids, **{name: total(name).astype(np.int64 if name.startswith("n_") else np.float64) for name in parts}})


def _asked(model: Model):
    """Scores runs of frequent tokens; sends other trigrams to the bucket of one of their rare tokens."""
    frequent, size = model.frequent, len(model.frequent)
    order = np.argsort(model.ranked)
    in_order, rank_of = model.ranked[order], np.append(order, OTHER).astype(np.uint16)
    start = int(np.searchsorted(frequent, START & KEY))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids, learn = piece.column("id").to_numpy(), piece.column("learn").to_numpy(zero_copy_only=False)
            rows, tokens, before, earlier = _tokens(piece)
            c, b, a = _with_earlier(_place(frequent, tokens & KEY), before, start)
            ranks = np.stack(_with_earlier(rank_of[_place(in_order, tokens & KEY)], before, len(order) - 1), axis=1)
            known, base, scores = np.zeros(len(tokens)), np.zeros(len(tokens)), np.zeros(len(tokens))
            common = c >= 0
            known[common], base[common] = model.counts[c[common]] > 0, np.log10(model.counts[c[common]] + 1)
            here = common & (b >= 0) & (a >= 0)
            at_b, at_c = b[here], c[here]
            two = model.pairs[at_b * size + at_c]
            chance = (two + model.pair_prior * model.share(model.counts[at_c])) / (model.counts[at_b] + model.pair_prior)
            scores[here] = (np.log10(model.triples[(a[here] * size + at_b) * size + at_c] + model.trigram_prior * chance)
                            - np.where(tokens[here] == END, 0, np.log10(two + model.trigram_prior)))
            home = int(ids[0])
            sums, n = _sums(ids[rows], 1, known, base, scores)
            yield pa.RecordBatch.from_arrays([pa.array([home % model.buckets], pa.int32()), pa.array([n], pa.int32()), *[pa.nulls(1, t) for t in SENT.types[2:6]],
                                              pa.array([home]), pa.array([sums])], schema=SENT)
            away = ~here
            rows, tokens, before, earlier, a, b, c = (x[away] for x in (rows, tokens, before, earlier, a, b, c))
            route = np.where(b < 0, before, np.where(c < 0, tokens, earlier))
            keys = np.stack([tokens, before, earlier], axis=1) & KEY
            out = [(bucket, len(k), *_sent(r, k), pack(d), pack(l)) for bucket, (r, k, d, l) in dealt(
                _bucket(route, model.buckets), ranks[away], keys, ids[rows], learn[rows].astype(np.int8))]
            if out:
                yield pa.RecordBatch.from_arrays([*[pa.array(x, t) for x, t in zip(zip(*out), SENT.types)], pa.array([home] * len(out)), pa.nulls(len(out), pa.binary())], schema=SENT)
    return run


def _nodes(model: Model, tokens: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where trigrams stand in a trie: a rare token's key, its neighbour or neighbours, and what is left."""
    size = len(model.frequent)
    c, b = _place(model.frequent, tokens), _place(model.frequent, before)
    by_middle, by_last = b < 0, (b >= 0) & (c < 0)
    beside = np.where(by_last, b, size + b * size + c).astype(np.uint64)
    return (np.where(by_middle, before, np.where(by_last, tokens, earlier)),
            np.where(by_middle, (tokens | HASHED) & np.uint64((1 << NEXT_BITS) - 1), beside),
            np.where(by_middle | by_last, earlier & np.uint64((1 << LAST_BITS) - 1), 0))


def _answered(model: Model, learning: bool):
    """Looks all trigrams of a bucket up in its levels, which it first builds from the training texts when `learning`."""
    def run(table: pa.Table, others: pa.Table) -> pa.Table:
        settled = table.filter(table.column("sums").is_valid()).select(["home", "n", "sums"])
        rows = table.filter(table.column("sums").is_null()).select(SENT.names[:7]).to_pylist()
        if not rows:
            return settled
        asked, ranks = (np.concatenate(x).reshape(-1, 3) for x in zip(*(_received(model.ranked, r["ranks"], r["others"], 3 * r["n"]) for r in rows)))
        next_counts = _next_counts(model, asked[:, 0], ranks[:, 0], others)
        tokens, nexts, lasts = _nodes(model, *asked.T)
        if learning:
            learned = np.concatenate([unpack(r["learned"], np.int8, r["n"]) for r in rows]).astype(bool)
            if learned.any():
                Trie.of(model, tokens[learned], nexts[learned], lasts[learned], next_counts[learned]).save(model.folder, rows[0]["bucket"])
        trie = Trie.open(model.folder, rows[0]["bucket"])
        at, pair, triple = trie.find(tokens, nexts, lasts) if trie else np.full((3, len(tokens)), -1)
        counts, times = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        if trie:
            counts[at >= 0] = trie.parts["counts"][at[at >= 0]]
            times[pair >= 0] = trie.parts["book"][trie.parts["times"][pair[pair >= 0]]]
        chance, times = model.chance(counts, nexts, next_counts, times)
        value, weight = np.log10(model.trigram_prior * chance), np.log10(times + model.trigram_prior)
        if trie:
            value[triple >= 0] = restored(trie.parts["values"][triple[triple >= 0]])
        scores = value - np.where(model.ends(nexts), 0, weight)
        middle = nexts >= HASHED  # every rare token is the middle one exactly once
        known, base = middle & (counts > 0), np.where(middle, np.log10(counts + 1), 0)
        docs = np.concatenate([unpack(r["docs"], np.int64, r["n"]) for r in rows])
        ends = np.cumsum([r["n"] for r in rows])
        sums = [_sums(docs[a:b], 0, known[a:b], base[a:b], scores[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
        answers = pa.table([pa.array([r["home"] for r in rows]), pa.array([n for _, n in sums], pa.int32()), pa.array([x for x, _ in sums])], schema=settled.schema)
        return pa.concat_tables([settled, answers])
    return run


def _texts(docs: DataFrame, learn: Column) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))


def _scores(texts: DataFrame, model: Model, learning: bool) -> DataFrame:
    vocabulary = texts.sparkSession.read.schema(VOCABULARY).parquet(f"{model.folder}/vocabulary")
    others = (texts.mapInArrow(_unranked(model), "bucket int, n int, tokens binary, followed binary")
              .groupBy("bucket").cogroup(vocabulary.drop("total").groupBy("bucket")).applyInArrow(_counts_for_others, COUNTED))
    sums = (texts.mapInArrow(_asked(model), SENT_COLUMNS)
            .groupBy("bucket").cogroup(others.groupBy("bucket")).applyInArrow(_answered(model, learning), "home long, n int, sums binary")
            .groupBy("home").applyInArrow(_at_home, SUM_COLUMNS)
            .groupBy("doc_id").agg(*[F.sum(n).alias(n) for n in list(SUMS)[1:]]))
    return sums.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(model.size)).alias("base_score"),
        # Every text starts once after the start mark.
        (F.col("model") - math.log10(model.n_texts + model.trigram_prior)).alias("score"))


def _prepared(texts: DataFrame, pair_prior: float, trigram_prior: float) -> Model:
    """A model with its totals and frequent tokens, whose levels are still to be written."""
    text_bytes, n_texts = texts.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    buckets = 1 + (text_bytes or 0) // BUCKET_TEXT_BYTES
    training = texts.filter("learn")
    folder = run_folder(texts.sparkSession, "lm-levels")
    (training.mapInArrow(_counted(buckets), COUNTED).groupBy("bucket").applyInArrow(_vocabulary, VOCABULARY)
     .write.parquet(f"{folder}/vocabulary"))
    vocabulary = texts.sparkSession.read.schema(VOCABULARY).parquet(f"{folder}/vocabulary")
    n_tokens, n_types = vocabulary.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # A bucket holds about its part of the most frequent tokens.  A token that gets no rank is sent in more bytes and scored alike.
    most = FREQUENT + 2 * -(-SHARES // buckets)
    top = vocabulary.mapInArrow(_most_frequent(most), "token long, n long").orderBy(F.desc("n"), "token").limit(SHARES).toArrow()
    tokens, times = top.column("token").to_numpy().view(np.uint64), top.column("n").to_numpy()
    frequent, first = np.unique(np.concatenate([[START, END], tokens[:FREQUENT]]) & KEY, return_index=True)
    counts = np.concatenate([[n_texts, n_texts], times[:FREQUENT]])[first]
    size = len(frequent)
    runs = training.mapInArrow(_frequent_runs(frequent), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size ** 3 + size ** 2, np.int64)
    totals[runs.column("run").to_numpy()] = runs.column("n").to_numpy()
    return Model(folder, buckets, pair_prior, trigram_prior, n_tokens, n_types, n_texts, frequent, counts, totals[size ** 3:], totals[:size ** 3],
                 np.append(tokens, START) & KEY, np.append(times, n_texts))


def fit_and_score(docs: DataFrame, learn: Column, pair_prior: float = 200.0, trigram_prior: float = 2.0) -> tuple[DataFrame, Model]:
    """Learns from the rows where `learn` is true and scores all rows in the same pass; the model can score later texts.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score (log10) of
    every text.  `base_score` is the unigram score; `n_known` counts tokens that
    occur in the training texts.
    """
    texts = _texts(docs, learn)
    model = _prepared(texts, pair_prior, trigram_prior)
    return written(_scores(texts, model, learning=True), "lm-scores"), model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of `fit_and_score` for any texts, from the files of a fitted model."""
    return _scores(_texts(docs, F.lit(False)), model, learning=False)
