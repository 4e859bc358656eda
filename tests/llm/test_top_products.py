"""Largest inner products against all products, in one tile and in many; odd rows."""

import numpy as np
import pytest

from eventide.llm import top_products as tp
from eventide.llm.queries import largest_products, read_corpus


def all_products(rows, asked, k):
    """Python's own whole numbers have no limit, so these products are exact."""
    return {(q, rank + 1): (i, -lost) for q in asked for rank, (lost, i) in enumerate(sorted(
        (-sum(int(a) * int(b) for a, b in zip(rows[q], v, strict=True)), i)
        for i, v in rows.items() if i != q and len(v) == len(rows[q]))[:k])}


def found(df):
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in df.collect()}


def test_landed_vectors(spark, odd):
    got = largest_products(spark, odd)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    rows = {r.vec_id: np.floor(64 * np.array(r.embedding, float)) for r in read_corpus(spark, odd, "embeddings").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    assert found(got) == all_products(rows, [i for i in rows if i % 20 == 0], 20)


@pytest.mark.parametrize("size", [3, 5000, 1 << 25, 1 << 29])
def test_any_size_of_number_and_tile(spark, monkeypatch, size):
    for name, value in {"SHARD_NUMBERS": 40, "GROUP_NUMBERS": 24, "FAN_IN": 2}.items():
        monkeypatch.setattr(tp, name, value)
    rng = np.random.default_rng(size)
    rows = {i: rng.integers(-size, size, 4).tolist() for i in range(90)}
    table = spark.createDataFrame([(i, v) for i, v in rows.items()], "vec_id long, vector array<long>")
    assert found(tp.top_products(table, table.where("vec_id % 7 = 0"), k=6)) == all_products(rows, range(0, 90, 7), 6)


def test_tiles_keep_ties_by_id(monkeypatch):
    ids, vectors = np.arange(50), np.ones((50, 2))
    best = list(tp.search_tile(np.array([0, 99]), np.ones((2, 2)), ids, vectors, 3))
    assert [sorted(top)[:3] for top in best] == [[(-2, 1), (-2, 2), (-2, 3)], [(-2, 0), (-2, 1), (-2, 2)]]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [5.0, 5.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (None, [9.0, 9.0]), (9, [1e30, 1.0]), (10, [7.0]), (11, [3.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<double>, score string")
    got = found(tp.top_products(table, table))
    assert {q for q, _ in got} == {1, 2, 3, 11}
    assert [got[1, rank] for rank in (1, 2, 3)] == [(2, 3), (11, 3), (3, 0)]
    assert found(tp.top_products(table, table.limit(0))) == {} == found(tp.top_products(table.limit(0), table))
