"""Word hashes of whole Arrow batches, and packed exchanges of them.

A text's words are its runs of characters other than the six ASCII blanks.
All words of a batch are hashed at once from the Arrow string buffer, which
costs a few array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer text is taken whole.
PIECE_BYTES = 6 << 20
SCAN_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATED = _BLANK.copy()
_PUNCTUATED[np.frombuffer(b".,;:!?\"'()[]{}|*#$%&", np.uint8)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_sizes(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries, and n + 1 offsets into them; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def text_sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(buffer(texts)[1])


def word_hashes(texts: pa.Array, lower: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of `texts` in order; `plain` words end at ASCII punctuation too."""
    data, offsets = buffer(texts)
    blank = _PUNCTUATED if plain else _BLANK
    rows, hashes = [], []
    up, down = _powers(_BASE, SCAN_BYTES), _powers(pow(_BASE, -1, 1 << 64), SCAN_BYTES)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(end, at + SCAN_BYTES)
        if stop < end:  # cut at a blank or between texts, never inside a word
            blanks = np.flatnonzero(blank[data[at:stop]])
            between = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
            cut = max(at + int(blanks[-1]) + 1 if len(blanks) else at, between)
            if cut == at:  # one word longer than a scan
                later = np.flatnonzero(blank[data[stop:end]])
                cut = min(stop + int(later[0]) if len(later) else end, int(offsets[np.searchsorted(offsets, stop)]))
            stop = cut
        chunk = data[at:stop]
        inside = ~blank[chunk]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        starts[firsts] = inside[firsts]
        begin = np.flatnonzero(starts)
        if len(begin):
            ends = inside.copy()
            ends[:-1] &= ~inside[1:] | starts[1:]
            last = np.flatnonzero(ends)
            if len(chunk) > len(up):
                up, down = _powers(_BASE, len(chunk)), _powers(pow(_BASE, -1, 1 << 64), len(chunk))
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[_LOWER[chunk] if lower else chunk] * up[:len(chunk)], out=sums[1:])
            hashes.append(mix((sums[last + 1] - sums[begin]) * down[begin]))
            rows.append((np.searchsorted(offsets, begin + at, side="right") - 1).astype(np.int32))
        at = stop
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def window_hashes(rows: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every `width` consecutive words of one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total *= _STEP
        total += words[i:i + n]
    first = np.flatnonzero(rows[:n] == rows[width - 1:])
    return first, mix(total[first])


def word_positions(rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's position in its text, and the number of words of each text."""
    counts = np.bincount(rows, minlength=n_rows)
    return np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences: small where neighbours are close."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(steps.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype, n: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=n * np.dtype(dtype).itemsize, codec="zstd", asbytes=True)
    return np.cumsum(np.frombuffer(raw, dtype), dtype=dtype)


def dealt(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' values by bucket, each bucket's in the order given."""
    if len(bucket):
        order = np.argsort(bucket.astype(np.uint16) if bucket.max() < 1 << 16 else bucket, kind="stable")
        sorted_bucket = bucket[order]
        edges = np.flatnonzero(np.diff(sorted_bucket, prepend=-1))
        columns = [c[order] for c in columns]
        for a, b in zip(edges, [*edges[1:], len(order)]):
            yield int(sorted_bucket[a]), [c[a:b] for c in columns]
