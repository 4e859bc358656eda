"""Batch outputs and state versions: a retry supersedes, nothing is deleted."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from eventide.streaming.state import VersionedTable, read_output, write_batch


def test_retried_batch_is_read_once(spark, scratch):
    out = f"{scratch}/out"
    write_batch(spark.createDataFrame([(1,), (2,)], "x int"), out, 0)
    write_batch(spark.createDataFrame([(9,)], "x int"), out, 1)
    write_batch(spark.createDataFrame([(3,)], "x int"), out, 1)  # a retry of batch 1
    assert sorted(r["x"] for r in read_output(spark, out).collect()) == [1, 2, 3]
    # Both attempts of batch 1 are still on disk.
    assert len([d for d in os.listdir(f"{out}/batch=1") if d.startswith("attempt=")]) == 2


def test_versions_read_the_newest_committed_attempt(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = VersionedTable(spark, f"{scratch}/state", schema, keep=2)
    table.save(spark.createDataFrame([("a", 1)], schema), 0)
    table.save(spark.createDataFrame([("a", 2)], schema), 1)
    table.save(spark.createDataFrame([("a", 5)], schema), 1)  # a retry of batch 1
    assert [tuple(r) for r in table.latest_before(1).collect()] == [("a", 1)]
    assert [tuple(r) for r in table.latest().collect()] == [("a", 5)]
    table.save(spark.createDataFrame([("a", 7)], schema), 2)
    # Versions written by this run beyond the newest two are dropped.
    assert sorted(os.listdir(f"{scratch}/state")) == ["v=1", "v=2"]
