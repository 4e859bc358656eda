"""Exact search for the largest inner products of whole-number vectors.

Vectors are packed into shards and queries into groups. Every group visits
every shard, where a matrix product scores one tile of pairs after another and
a partial selection keeps each query's best. The lists of all shards are then
merged as a tree, a few lists at a time, so no task ever holds more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import prepare

#: Numbers in one shard of vectors and in one group of queries, at most.
SHARD_NUMBERS, GROUP_NUMBERS = 1 << 21, 1 << 18
#: Queries and vectors of one tile.
TILE_QUERIES, TILE_VECTORS = 1 << 9, 1 << 13
#: Lists that one merge takes in.
FAN_IN = 16

_TOP = "query_id long, shard int, top array<struct<lost: long, vec_id: long>>"


def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one pack, sorted by id; of equal ids the first counts."""
    ids = rows.values.field("id").to_numpy()
    vectors = rows.values.field("vector").flatten().to_numpy().reshape(len(ids), -1)
    ids, first = np.unique(ids, return_index=True)
    return ids, vectors[first]


def multiply(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, in the fastest type that holds every partial sum."""
    norm = lambda x: np.sqrt((x * x).sum(axis=1).max())
    most = norm(queries) * norm(vectors) * 1.001
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[list[tuple]]:
    """Each query's best (lost, id) of one tile; lost is the negated product, so lists sort upwards."""
    lost = -multiply(queries, vectors)
    k = min(k + 1, len(ids))  # one more, as a query may find itself
    kth = np.partition(lost, k - 1, axis=1)[:, k - 1:k]
    for query, row, last in zip(query_ids, lost, kth, strict=True):
        better, tied = np.flatnonzero(row < last), np.flatnonzero(row == last)
        near = np.concatenate([better, tied[:k - len(better)]])
        yield [(row[at], ids[at]) for at in near if ids[at] != query]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed, asked in zip(*(batch.column(c) for c in ("shard", "vectors", "queries")), strict=True):
                (ids, vectors), (query_ids, queries) = unpack(packed), unpack(asked)
                for q in range(0, len(query_ids), TILE_QUERIES):
                    some = slice(q, q + TILE_QUERIES)
                    best: list[list[tuple]] = [[] for _ in query_ids[some]]
                    for v in range(0, len(ids), TILE_VECTORS):
                        tile = slice(v, v + TILE_VECTORS)
                        found = search_tile(query_ids[some], queries[some], ids[tile], vectors[tile], k)
                        best = [sorted(old + new)[:k] for old, new in zip(best, found, strict=True)]
                    flat = np.array([pair for top in best for pair in top], np.int64).reshape(-1, 2)
                    ends = np.cumsum([0] + [len(top) for top in best]).astype(np.int32)
                    pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["lost", "vec_id"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[some]), pa.array(np.full(len(best), shard.as_py(), np.int32)),
                         pa.ListArray.from_arrays(pa.array(ends), pairs)], ["query_id", "shard", "top"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20,
                 id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have an id and an array of whole numbers. Returns query_id,
    rank (from 1), vec_id and score (long), ties by smaller id; fewer than
    ``k`` rows if there are fewer candidates. A query never finds its own id.
    Rows with a null id and vectors that are null, empty or hold null or
    non-finite numbers take no part, nor do vectors with a length of 2^31 or
    more, whose products may not fit a long. Only vectors with as many numbers
    as the query are candidates. Of rows that share an id, the one with the
    smallest vector counts. Other columns are ignored.
    """
    spark = prepare(vectors.sparkSession)
    finite = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    clean = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                        .where(F.col("id").isNotNull() & finite).where(squares < 2.0 ** 62))

    def pack(df: DataFrame, name: str, numbers: int, least: int) -> tuple[DataFrame, int]:
        size = df.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("length")).first()
        parts = max(least, math.ceil(size.rows * (size.length or 0) / numbers))
        place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        rows = F.sort_array(F.collect_list(F.struct("id", "vector")))
        return df.groupBy(F.size("vector").alias("length"), place).agg(rows.alias(name)), parts

    shards, count = pack(clean(vectors), "vectors", SHARD_NUMBERS, spark.sparkContext.defaultParallelism)
    groups, _ = pack(clean(queries), "queries", GROUP_NUMBERS, 1)
    visits = groups.select("length", "queries", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("shard"))
    met = visits.join(shards.withColumnRenamed("part", "shard"), ["length", "shard"])
    found = met.select("shard", "vectors", "queries").mapInArrow(_search(k), _TOP)
    while True:
        count = math.ceil(count / FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        found = found.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(merged.alias("top"))
        if count == 1:
            break
    return found.select("query_id", F.posexplode("top").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.lost")).alias("score"))
