"""Whitens vectors: centred, rotated to their principal components, and scaled to unit variance.

The components come from a shifted Cholesky QR of the centred rows, not from
their covariance, whose condition number is squared.  Each pass over the rows sums the
Gram matrix of the rows solved against the triangular factor found so far; its
Cholesky factor corrects the rows further, until they are orthonormal.  The first
passes add a small shift, so that a nearly dependent dimension can't break them.
The product of all factors is the R of the rows' QR, and its singular value
decomposition gives the components.  Only matrices of dimension by dimension
leave the executors, summed in Spark.

Vectors are fixed-point numbers (array<long>), so sums and centring are exact
however far from zero the vectors lie.  Vectors that are null, empty, hold a null or
differ in length from most take no part.  Ids may be null or repeat; every
row counts.  Dimensions that depend on others add no component, so constant or
repeated vectors have fewer components than dimensions, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.tables import written

EPSILON = np.finfo(float).eps
# Rows count as orthonormal when no entry of their Gram matrix is further off.
ORTHONORMAL = 1e-13
MAX_PASSES = 12
BATCH_VALUES = 1 << 20


@dataclass
class Whitening:
    """n vectors with per-dimension sums; `components` (columns) by falling `variances`; `trace` of the covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (id, vector) that can take part."""
    whole = vectors.select("id", "vector").filter(F.expr("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)"))
    length = whole.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    return whole.filter(F.size("vector") == length)


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            width = len(batch.column("vector")[0])
            step = max(1, BATCH_VALUES // width)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield part, part.column("vector").flatten().to_numpy().reshape(-1, width)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `partial` (a small matrix) over all batches: once a task, then row by row of the matrix in Spark."""
    def in_task(batches):
        total = None
        for _, values in _matrices(batches):
            total = partial(values) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["line", "entries"])

    def of_line(table: pa.Table) -> pa.Table:
        entries = np.array(table.column("entries").to_pylist()).sum(axis=0)
        return pa.table({"line": table.column("line")[:1], "entries": pa.array([entries.tolist()], table.schema.field("entries").type)})

    schema = f"line long, entries array<{kind}>"
    lines = rows.select("vector").mapInArrow(in_task, schema).groupBy("line").applyInArrow(of_line, schema)
    return np.array([r["entries"] for r in sorted(lines.collect(), key=lambda r: r["line"])])


def _centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows without their mean, rounded once."""
    return (n * values - sums) / n


def _independent(gram: np.ndarray) -> np.ndarray:
    """The dimensions that a pivoted Cholesky factorisation finds independent, in their order."""
    left, chosen = gram.copy(), []
    scale = np.diag(gram).copy()
    floor = len(gram) ** 2 * EPSILON
    for _ in range(len(gram)):
        share = np.where(scale > 0, np.diag(left) / np.where(scale > 0, scale, 1), 0)
        share[chosen] = 0
        pivot = int(np.argmax(share))
        if share[pivot] <= floor:
            break
        chosen.append(pivot)
        left = left - np.outer(left[:, pivot], left[pivot]) / left[pivot, pivot]
    return np.array(sorted(chosen), int)


def fit(rows: DataFrame) -> Whitening | None:
    """The whitening of `rows` (see `usable`), or None without rows."""
    n = rows.count()
    if not n:
        return None
    sums = _summed(rows, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    def gram_of(solved: np.ndarray, kept: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Gram matrix of the kept dimensions solved against a triangular factor, beside the others as they are."""
        def partial(values: np.ndarray) -> np.ndarray:
            rows = _centred(values, n, sums)
            both = np.hstack([np.linalg.solve(solved.T, rows[:, kept].T).T, rows[:, rest]])
            return both.T @ both
        return _summed_rows(partial)

    _summed_rows = lambda partial: _summed(rows, partial, "double")
    width = len(sums)
    gram = gram_of(np.eye(width), np.arange(width), np.arange(0))
    trace = float(np.trace(gram)) / n
    kept = _independent(gram)
    rest = np.setdiff1d(np.arange(width), kept)
    gram, factor = gram[np.ix_(kept, kept)], np.eye(len(kept))
    shift = 11 * (n * len(kept) + len(kept) * (len(kept) + 1)) * EPSILON / 2 * np.trace(gram)
    across = np.zeros((len(kept), len(rest)))
    for _ in range(MAX_PASSES if len(kept) else 0):
        off = np.abs(gram - np.eye(len(kept))).max()
        if off <= ORTHONORMAL * max(1, len(kept) ** 0.5):
            break
        # Rows that are close to orthonormal need no shift any more.
        factor = np.linalg.cholesky(gram + (shift if off > 0.5 else 0) * np.eye(len(kept))).T @ factor
        both = gram_of(factor, kept, rest)
        gram, across, shift = both[:len(kept), :len(kept)], both[:len(kept), len(kept):], 11 * (n + len(kept)) * len(kept) * EPSILON / 2
    triangle = np.zeros((len(kept), width))
    triangle[:, kept], triangle[:, rest] = factor, across
    _, spread, components = np.linalg.svd(triangle, full_matrices=False)
    return Whitening(n, sums, components.T, spread ** 2 / n, trace)


def _whitened(values: np.ndarray, model: Whitening, k: int) -> np.ndarray:
    return _centred(values, model.n, model.sums) @ (model.components[:, :k] / np.sqrt(model.variances[:k]))


def identity_error(rows: DataFrame, model: Whitening, k: int) -> float:
    """The largest distance of an entry of the whitened rows' covariance from the identity."""
    k = min(k, len(model.variances))

    def partial(values: np.ndarray) -> np.ndarray:
        white = np.hstack([_whitened(values, model, k), np.ones((len(values), 1))])
        return white.T @ white

    moments = _summed(rows, partial, "double") / model.n
    mean = moments[:k, k]
    return float(np.abs(moments[:k, :k] - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def _deviation(values: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of (n * x - S)^2; null where one does not fit a long."""
    away = model.n * values - model.sums
    fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
    return [int(d) if ok else None for d, ok in zip((away * away).sum(axis=1), fits)]


WHITE = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, k: int = 32) -> DataFrame:
    """One row for each usable vector (id long, vector array<long>) and component up to `k`.

    `whitened` is the vector's coordinate on the component, in standard deviations;
    `explained` is the component's share of all variance; `deviation` is the squared
    length of n times the vector minus all vectors' sum, null beyond a long.
    """
    rows = written(usable(vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>"))), "vectors")
    model = fit(rows)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], WHITE)
    k = min(k, len(model.variances))
    error = identity_error(rows, model, k)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _matrices(batches):
            m = len(values)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, model.n)),
                pa.array(_deviation(values, model), pa.int64()).take(pa.array(each)), pa.array(_whitened(values, model, k).ravel()),
                pa.array(np.tile(model.variances[:k] / model.trace, m)), pa.array(np.full(m * k, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, WHITE)
