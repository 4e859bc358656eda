"""Whitening of embeddings: uncorrelated components of equal spread.

The directions come from the centred vectors themselves, not from their
covariance, which would square rounding errors. Every task reduces its rows to
a small triangle by QR, triangles are merged a few at a time, and the singular
vectors of the last one are the directions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bidiagonal import principal_directions
from eventide.llm.session import materialize, prepare

#: Triangles that one merge takes in.
FAN_IN = 8

_RESULT = ("id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("vector").flatten().to_numpy().reshape(-1, length)


def _reduced(rows: DataFrame, length: int, start: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row per task: its number and what ``add`` makes of all its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start
        for matrix in _matrices(batches, length):
            total = add(total, matrix)
        yield pa.RecordBatch.from_pylist([{"numbers": total.ravel().tolist()}], pa.schema([("numbers", pa.list_(pa.float64()))]))
    return rows.select("vector").mapInArrow(run, "numbers array<double>").withColumn("task", F.spark_partition_id())


def triangle(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor R of all rows less ``mean``."""
    length = len(mean)
    reduce_ = lambda r, x: np.linalg.qr(np.vstack([r, x]), mode="r")
    parts = rows.rdd.getNumPartitions()
    found = _reduced(rows, length, np.zeros((length, length)), lambda r, x: reduce_(r, x - mean))

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        stacked = np.concatenate(some["numbers"].to_numpy()).reshape(-1, length)
        return pd.DataFrame({"numbers": [reduce_(np.zeros((length, length)), stacked).ravel()], "task": some["task"].iloc[:1] // FAN_IN})
    while parts > 1:
        parts = math.ceil(parts / FAN_IN)
        found = found.groupBy(F.floor(F.col("task") / FAN_IN)).applyInPandas(merge, "numbers array<double>, task int")
    return np.array(found.first().numbers).reshape(length, length)


def identity_error(rows: DataFrame, mean: np.ndarray, scaled: np.ndarray, n: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""
    k = scaled.shape[1]

    def products(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), (x - mean) @ scaled])
        return total + white.T @ white
    sums = (_reduced(rows, len(mean), np.zeros((k + 1, k + 1)), products)
            .select(F.posexplode("numbers")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect())
    total = np.array([r["sum"] for r in sums]).reshape(k + 1, k + 1) / n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def deviations(matrix: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (n x - S)^2; None beyond a long."""
    largest = n * int(np.abs(matrix).max()) + max(map(abs, sums))
    kind = np.int64 if len(sums) * largest ** 2 < 1 << 63 else object  # Python's numbers have no limit
    whole = matrix.astype(np.int64).astype(kind)
    found = ((n * whole - np.array(sums, kind)) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in found.tolist()]


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The first whitened components of every vector of whole numbers.

    Mean and directions are fitted on the distinct vectors, so copies carry no
    weight of their own. Returns one row per vector and component: the id,
    component (from 1, by falling variance), n (distinct vectors), deviation
    (n^2 times the squared distance from the mean, exact; null beyond a long),
    whitened, explained (the component's share of all variance) and
    identity_error (largest error of the whitened covariance).

    There are fewer components if the vectors span fewer, and none if all are
    equal. Null and empty vectors, vectors that hold null or non-finite numbers
    or numbers of 2^53 or more, and vectors of another length than most (of
    equally common ones, the shorter) take no part. Repeated ids give repeated
    rows; other columns are ignored.
    """
    spark = prepare(vectors.sparkSession)
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('9007199254740992'))")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    none = spark.createDataFrame([], _RESULT).withColumnRenamed("id", id_col)
    if common is None:
        return none
    length = common.length
    rows = rows.where(F.size("vector") == length)
    fitted = materialize(rows.select("vector").distinct())
    totals = (fitted.select(F.posexplode("vector")).groupBy("pos")
              .agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(16,0)")).alias("sum")).orderBy("pos").collect())
    n, sums = totals[0].n, [int(t["sum"]) for t in totals]
    mean = np.array([s / n for s in sums])
    r = triangle(fitted, mean)
    squares, directions = principal_directions(r, components)
    k = len(squares)
    if not k:
        return none
    scaled = directions * np.sqrt(n / squares)
    explained, error = squares / (r * r).sum(), identity_error(fitted, mean, scaled, n)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in _matrices(iter([batch]), length):
                m = len(matrix)
                every = np.repeat(np.arange(m), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)), pa.array(deviations(matrix, n, sums), pa.int64()).take(pa.array(every)),
                    pa.array(((matrix - mean) @ scaled).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
                ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(apply, _RESULT.replace("id long", f"id {kind}", 1)).withColumnRenamed("id", id_col)
