"""Nearest vectors by cosine, found by counting collisions on single projections.

Unit vectors are projected on random lines, each giving one sorted array. A
query opens a window around its own place on every line and widens all windows
step by step (virtual rehashing). A vector that lies in enough of the windows
has few chances to be far away; such vectors are verified with exact cosines,
and the query stops once enough of them were seen.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.session import materialize, prepare

#: Vectors and queries that one task searches together.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 14, 1 << 12
LINES = 40
#: Share of the lines on which a vector must collide to be verified.
COLLISIONS = 0.9
#: A query's windows widen until this share of a block was verified.
VERIFIED = 0.2
_FIRST_WIDTH, _WIDEN = 0.5, 1.25


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values."""
    products = (vectors * query).sum(axis=1)
    return products / (np.sqrt((query * query).sum()) * np.sqrt((vectors * vectors).sum(axis=1)))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, cosine) of the ``k`` nearest vectors found for each query."""
    unit = lambda x: x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    lines = np.random.default_rng(11).standard_normal((LINES, vectors.shape[1]))
    places, own = lines @ unit(vectors).T, lines @ unit(queries).T
    order = np.argsort(places, axis=1, kind="stable")
    arrays = np.take_along_axis(places, order, axis=1)
    enough = min(len(ids), k + 1 + math.ceil(VERIFIED * len(ids)))
    found = []
    left = right = np.stack([np.searchsorted(a, o) for a, o in zip(arrays, own, strict=True)])
    counts = np.zeros((len(queries), len(ids)), np.uint8)
    open_, width = np.arange(len(queries)), _FIRST_WIDTH
    while len(open_):
        new_left = np.stack([np.searchsorted(a, o - width) for a, o in zip(arrays, own[:, open_], strict=True)])
        new_right = np.stack([np.searchsorted(a, o + width, "right") for a, o in zip(arrays, own[:, open_], strict=True)])
        done = np.zeros(len(open_), bool)
        for at, q in enumerate(open_):
            rings = [order[i, a:b] for i in range(LINES) for a, b in (
                (new_left[i, at], left[i, at]), (right[i, at], new_right[i, at])) if a < b]
            if rings:
                counts[q] += np.bincount(np.concatenate(rings), minlength=len(ids)).astype(np.uint8)
            near = np.flatnonzero(counts[q] >= COLLISIONS * LINES)
            if len(near) >= enough or width > 2 * np.abs(arrays).max():
                done[at] = True
                near = near[ids[near] != query_ids[q]]
                score = cosines(queries[q], vectors[near])
                best = np.lexsort((ids[near], -score))[:k]
                found += [(query_ids[q], ids[near[b]], score[b]) for b in best]
        open_, left, right = open_[~done], new_left[:, ~done], new_right[:, ~done]
        width *= _WIDEN
    return found


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        found = search_block(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    Both tables have an id and an array of numbers. Returns query_id, rank
    (from 1), vec_id and score (cosine in double precision), ties by smaller
    id; fewer than ``k`` rows if there are fewer candidates. A query never
    finds its own id. Rows with a null id, and vectors that are null, empty,
    zero or hold null or non-finite numbers, take no part; vectors of another
    length than the query are no candidates. Repeated ids count once.
    """
    prepare(vectors.sparkSession)
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                    "and exists(vector, x -> x != 0)")
    clean = lambda df: materialize(df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                                   .where(F.col("id").isNotNull() & usable).dropDuplicates(["id"]))
    rows, asked = clean(vectors), clean(queries)
    blocks = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    groups = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    # Every block of vectors meets every group of queries once.
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    met = (rows.select("id", "vector", F.lit(False).alias("asks"), place(blocks).alias("block"), each(groups).alias("group"))
           .unionByName(asked.select("id", "vector", F.lit(True).alias("asks"), each(blocks).alias("block"), place(groups).alias("group"))))
    found = met.groupBy(F.size("vector").alias("length"), "block", "group").applyInPandas(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
