"""Whitening against numpy's eigenvectors; the singular value solver on hard matrices; odd rows."""

import numpy as np
import pytest

from eventide.llm import whitening as wh
from eventide.llm.bidiagonal import bidiagonalise, principal_directions, squared_singular_values
from eventide.llm.queries import read_corpus, whitened_embeddings


def turned(values):
    """A triangle with these singular values."""
    draws = np.random.default_rng(len(values))
    turn = lambda: np.linalg.qr(draws.standard_normal((len(values),) * 2))[0]
    return np.linalg.qr(turn() @ np.diag(values) @ turn(), mode="r")


@pytest.mark.parametrize("r", [
    turned(np.arange(40) + 1.0), turned([5, 5, 5, 5 * (1 + 1e-13), 1, 1, 0.1]), turned(np.ones(9)), turned(10.0 ** -np.arange(12)),
    turned([3.0, 2.0] + [0.0] * 10), np.diag([0, 1.0, 0, 2, 0]), np.zeros((4, 4)), np.array([[7.0]]),
], ids=["spread", "close", "equal", "graded", "two", "diagonal", "zero", "single"])
def test_singular_values_and_vectors(r):
    expected = np.linalg.svd(r, compute_uv=False)
    found = squared_singular_values(*bidiagonalise(r)[:2])
    assert np.allclose(np.sqrt(np.maximum(found, 0)), expected, rtol=0, atol=1e-13 * max(expected[0], 1))
    squares, right = principal_directions(r, len(r))
    assert len(squares) == (expected > 1e-12 * max(expected[0], 1e-300)).sum()
    assert np.allclose(r.T @ r @ right, right * squares, rtol=0, atol=1e-13 * max(expected[0] ** 2, 1))
    assert np.allclose(right.T @ right, np.eye(len(squares)), rtol=0, atol=1e-13)


def test_landed_vectors(spark, odd):
    got = whitened_embeddings(spark, odd)
    assert got.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                          ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in read_corpus(spark, odd, "embeddings").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    fit = np.unique(np.stack(list(rows.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {(r.vec_id, r.component): r for r in got.collect()}
    assert set(found) == {(i, c) for i in rows for c in (1, 2, 3, 4)}
    sums = fit.sum(axis=0).astype(int)
    for c in (1, 2, 3, 4):
        expected = {i: (x - fit.mean(axis=0)) @ vectors[:, -c] / np.sqrt(values[-c]) for i, x in rows.items()}
        same = np.sign(expected[1] * found[1, c].whitened)
        for i, x in rows.items():
            r = found[i, c]
            assert r.whitened == pytest.approx(same * expected[i], abs=1e-9)
            assert r.explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
            assert (r.n, r.deviation) == (len(fit), int(((len(fit) * x.astype(int) - sums) ** 2).sum()))
            assert r.identity_error < 1e-9


def test_large_deviations_are_exact():
    assert wh.deviations(np.array([[2.0 ** 40, 0.0], [3.0, 1.0]]), 3, [9, 4]) == [None, 1]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [("g", None), ("h", []), ("i", [nan, 1.0]), ("j", [inf, 1.0]), ("k", [None, 1.0]), ("l", [1.0, 2.0, 3.0])]
    table = lambda rows: spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id string, vector array<double>, n int")
    line = wh.whiten(table([("a", [1.0, 2.0]), ("b", [3.0, 6.0]), ("b", [3.0, 6.0]), (None, [1.0, 2.0])])).collect()
    assert sorted((str(r.vec_id), r.component, abs(round(r.whitened, 9)), r.n) for r in line) == [
        ("None", 1, 1.0, 2), ("a", 1, 1.0, 2), ("b", 1, 1.0, 2), ("b", 1, 1.0, 2)]
    assert wh.whiten(table([("a", [1.0, 2.0]), ("b", [1.0, 2.0])])).collect() == []
    assert wh.whiten(table([]).limit(0)).collect() == []
