"""Exact nearest vectors by inner product, with a vector-approximation file.

The file holds each vector as one byte per dimension: the cell of the dimension
it lies in.  A query first scans the cells, which bound each inner product from
both sides, and then reads exact vectors, the most promising bounds first: the
best k tell a score that the k-th result reaches at least, and only vectors
whose bound reaches it are read after them.  The answer is exact.

Queries are taken in blocks of `QUERY_BLOCK`, the bound of what is broadcast.
Of equal vectors only the k + 1 smallest ids can be in a result, so the others
are left out of the file, and a vector with very many copies costs no more.

Vectors that have no id, are null, hold a null or non-finite component, or differ in length
from most others take no part.  Ties go to the smaller id.  A repeated query id
is asked once; repeated rows of a candidate count as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.tables import written

CELLS = 256
QUERY_BLOCK = 4_096
BOUNDS_AT_ONCE = 1 << 21
# The cells' edges are quantiles of about so many vectors; every vector is in the file.
EDGE_SAMPLE = 10_000


def usable(vectors: DataFrame) -> DataFrame:
    """id, vector (array<double>) of the rows that can take part."""
    valid = vectors.filter(F.expr("id is not null and vector is not null and size(vector) > 0 and forall(vector, "
                                  "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    length = valid.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    return valid.filter(F.size("vector") == length).groupBy("id").agg(F.max("vector").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _extent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = _matrix(batch.column("vector"))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(values.shape[1])), pa.array(values.min(axis=0)), pa.array(values.max(axis=0))],
                                             ["dimension", "low", "high"])


def cell_edges(vectors: DataFrame, n_vectors: int) -> np.ndarray:
    """CELLS + 1 edges for each dimension, from the true minimum to the true maximum."""
    ends = (vectors.select("vector").mapInArrow(_extent, "dimension long, low double, high double")
            .groupBy("dimension").agg(F.min("low"), F.max("high")).orderBy("dimension").collect())
    part = max(1, n_vectors // EDGE_SAMPLE)
    sample = np.array([r[0] for r in vectors.filter(F.pmod(F.xxhash64("id"), F.lit(part)) == 0).select("vector").limit(2 * EDGE_SAMPLE).collect()])
    inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0) if len(sample) else np.tile([r[1] for r in ends], (CELLS - 1, 1))
    return np.vstack([[r[1] for r in ends], inner, [r[2] for r in ends]])


def _encode(edges: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("vector"))
                cells = np.stack([np.searchsorted(edges[1:-1, d], values[:, d], side="right") for d in range(values.shape[1])], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes() for c in cells.astype(np.uint8)], pa.binary()), batch.column("vector")],
                                                 ["id", "cells", "vector"])
    return run


def _bounded(edges: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Vectors whose upper bound reaches the k-th best lower bound of the task."""
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    dims = np.arange(edges.shape[1])
    by_id = np.argsort(query_ids)
    # All vectors score 0 with a query of zeros: only the smallest ids can be in its result.
    zero = ~queries.any(axis=1)
    # Room for rounding, so that a bound never cuts off a true result.
    slack = 1e-12 * (np.abs(edges).max(axis=0) * np.abs(queries)).sum(axis=1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((k, len(query_ids)), -np.inf)
        found = []
        step = max(1, BOUNDS_AT_ONCE // len(query_ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part.column("id").to_numpy()
                cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(len(ids), -1).astype(np.int64)
                low, high = edges[cells, dims], edges[cells + 1, dims]
                least, most = low @ up + high @ down - slack, high @ up + low @ down + slack
                own = np.minimum(np.searchsorted(query_ids[by_id], ids), len(by_id) - 1)
                same = np.flatnonzero(query_ids[by_id][own] == ids)
                least[same, by_id[own[same]]] = most[same, by_id[own[same]]] = -np.inf
                together = np.concatenate([best, least])
                best = np.partition(together, len(together) - k, axis=0)[-k:]
                reaches = (most >= best.min(axis=0)) & (most > -np.inf)
                reaches[np.ix_(np.argsort(ids)[k + 1:], zero)] = False
                row, query = np.nonzero(reaches)
                found.append((query, ids[row], least[row, query], most[row, query]))
        if found:
            query, ids, least, most = (np.concatenate(x) for x in zip(*found))
            keep = most >= best.min(axis=0)[query]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[query][keep]), pa.array(ids[keep]), pa.array(least[keep]), pa.array(most[keep])],
                                             ["query_id", "id", "least", "most"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, id, score: the k vectors with the greatest inner product
    with each query, other than the vector with the query's own id.

    Both tables have the columns id (long) and vector (array<double>).
    """
    spark = vectors.sparkSession
    exact = written(usable(vectors), "vectors")
    asked = written(usable(queries), "queries")
    n_vectors, n_queries = exact.count(), asked.count()
    answer = "query_id long, rank int, id long, score double"
    if not n_vectors or not n_queries or len(exact.first()["vector"]) != len(asked.first()["vector"]):
        return spark.createDataFrame([], answer)
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    edges = cell_edges(exact, n_vectors)
    file = written(exact.withColumn("copy", copies).filter(F.col("copy") <= k + 1).select("id", "vector")
                   .mapInArrow(_encode(edges), "id long, cells binary, vector array<double>"), "approximations")
    blocks = -(-n_queries // QUERY_BLOCK)
    numbered = written(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(2 * blocks if blocks > 1 else 1))), "query-blocks")
    found = []
    for block in range(2 * blocks if blocks > 1 else 1):
        rows = numbered.filter(F.col("block") == block).select("id", "vector").collect()
        if rows:
            ids, values = np.array([r["id"] for r in rows]), np.array([r["vector"] for r in rows])
            found.append(written(file.select("id", "cells").mapInArrow(_bounded(edges, ids, values, k), "query_id long, id long, least double, most double"), "bounds"))
    bounds = reduce(DataFrame.unionByName, found)
    by_query = Window.partitionBy("query_id")
    kth = lambda column: F.min(F.when(F.col("_place") <= k, F.col(column))).over(by_query)
    ranked = bounds.withColumn("_place", F.row_number().over(by_query.orderBy(F.desc("least"), "id"))).withColumn("_sure", kth("least"))
    ranked = written(ranked.filter("most >= _sure").withColumn("place", F.row_number().over(by_query.orderBy(F.desc("most"), "id")))
                     .select("query_id", "id", "most", "place"), "candidates")

    def read(candidates: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return (candidates.join(file.select("id", "vector"), "id").join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
                .select("query_id", "id", product.alias("score")))

    first = written(read(ranked.filter(F.col("place") <= k)), "first-read")
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    rest = read(ranked.filter(F.col("place") > k).join(reached, "query_id").filter("most >= reached").select("query_id", "id"))
    rank = F.row_number().over(by_query.orderBy(F.desc("score"), "id"))
    return first.unionByName(rest).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
