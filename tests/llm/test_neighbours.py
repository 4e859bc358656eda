"""Nearest vectors: recall against brute force, ties, and odd rows."""

import numpy as np

from eventide.llm import neighbours as nb
from eventide.llm.queries import read_corpus


def brute_force(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit @ unit[ids == query][0]
    score[ids == query] = -2
    return np.sort(score)[::-1][:k]


def test_recall_on_landed_vectors(spark, sf001, monkeypatch):
    monkeypatch.setattr(nb, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(nb, "BLOCK_QUERIES", 20)
    table = read_corpus(spark, sf001, "embeddings")
    rows = [r for r in table.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got, hits, asked = {}, 0, ids[ids % 10 == 0]
    for r in nb.nearest_vectors(table, table.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score))
    for query in asked:
        best = brute_force(ids, vectors, query, 5)
        assert [rank for rank, _ in sorted(got[query])] == [1, 2, 3, 4, 5]
        hits += sum(score >= best[-1] - 1e-9 for _, score in got[query])
    assert hits >= 0.9 * 5 * len(asked)


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 0.5], 1) for i in range(300, 0, -1)] + [(i, [2.0, -1.0, 0.1 * i], 1) for i in range(400, 440)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0, 0.0, 0.0], 1), (903, [nan, 1.0, 1.0], 1), (904, [inf, 1.0, 1.0], 1),
           (905, [None, 1.0, 1.0], 1), (None, [1.0, 2.0, 0.5], 1), (906, [1.0, 2.0], 1), (7, [1.0, 2.0, 0.5], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got = nb.nearest_vectors(table, table.where("vec_id in (3, 900, 902, 903, 906)")).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(3, 1, 1), (3, 2, 2), (3, 3, 4), (3, 4, 5), (3, 5, 6)]
    assert all(abs(r.score - 1) < 1e-12 for r in got)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nb.nearest_vectors(table, table.where("vec_id = 1")).orderBy("rank").collect()] == [3, 2]
    assert nb.nearest_vectors(table.limit(0), table.limit(0)).collect() == []
