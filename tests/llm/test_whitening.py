"""Whitened vectors against NumPy's eigenvectors of the exact covariance.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from chorus.llm import whitening

COLUMNS = "id long, vector array<long>, component string, entries int"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], "x", 1) for i, v in zip(ids, vectors)], COLUMNS).repartition(3)


def covariance(values):
    centred = (len(values) * values - values.sum(axis=0)) / len(values)
    return centred, centred.T @ centred / len(values)


def matrix(frame, n):
    rows = frame.collect()
    out = np.full((n, max(r["component"] for r in rows)), np.nan)
    for r in rows:
        out[r["id"], r["component"] - 1] = r["whitened"]
    return out, rows


def mixed(n, spreads, seed=3):
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(len(spreads), len(spreads))))[0]
    return np.floor(rng.normal(size=(n, len(spreads))) * spreads @ turn).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("spreads", [np.linspace(50, 90, 12), np.geomspace(2, 3e6, 12)], ids=["even", "ill-conditioned"])
def test_components_are_the_eigenvectors(spark, spreads):
    values = mixed(400, spreads)
    white, rows = matrix(whitening.whiten(table(spark, values), k=8), len(values))
    centred, v = covariance(values)
    variance, vectors = np.linalg.eigh(v)
    variance, vectors = variance[::-1][:8], vectors[:, ::-1][:, :8]
    plain = centred @ vectors / np.sqrt(variance)
    sign = np.sign((white * plain).sum(axis=0))
    assert np.allclose(white, plain * sign, atol=1e-7)
    assert np.allclose(white.T @ white / len(values), np.eye(8), atol=1e-10)
    explained = {r["component"]: r["explained"] for r in rows}
    assert np.allclose([explained[i + 1] for i in range(8)], variance / np.trace(v), rtol=1e-9)
    deviation = {r["id"]: r["deviation"] for r in rows}
    sums = [int(x) for x in values.sum(axis=0)]
    exact = [sum((len(values) * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in values]
    assert [deviation[i] for i in range(len(values))] == [d if d < 2 ** 63 else None for d in exact]
    assert all(r["n"] == len(values) and r["identity_error"] < 1e-9 for r in rows)


def test_dependent_dimensions_add_no_component(spark):
    base = mixed(200, np.linspace(20, 40, 4))
    values = np.hstack([base, base[:, :1], np.full((200, 1), 7), base[:, 1:2] + base[:, 2:3]])
    white, rows = matrix(whitening.whiten(table(spark, values)), 200)
    assert white.shape == (200, 4) and max(r["identity_error"] for r in rows) < 1e-9
    assert abs(sum({r["component"]: r["explained"] for r in rows}.values()) - 1) < 1e-9


def test_odd_rows(spark):
    values = list(mixed(50, np.linspace(20, 40, 4)))
    odd = [None, [], [1, None, 2, 3], [1, 2, 3]]
    ids = [None, 0, 0, *range(3, 50), 60, 61, 62, 63]
    got = whitening.whiten(table(spark, [*values, *odd], ids), k=2).collect()
    assert len(got) == 100 and {r["n"] for r in got} == {50}
    assert sum(r["id"] is None for r in got) == 2 and sum(r["id"] == 0 for r in got) == 4


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 20], ids=["none", "null", "one", "copies"])
def test_vectors_that_do_not_differ_have_no_components(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0
