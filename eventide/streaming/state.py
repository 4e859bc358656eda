"""Batch-versioned tables for ``foreachBatch`` jobs.

Structured Streaming replays a micro-batch with the same id and the same
input after a failure or restart. A job that keeps its own state (running
totals, open windows, dedup keys) therefore writes

* its output for batch ``n`` under ``<output>/batch=<n>``, and
* its state after batch ``n`` as version ``n``; batch ``n`` reads the latest
  committed version below ``n``, so a replay starts from the same state.

Every write goes to a fresh attempt folder (``attempt=<time>-<id>``) and
counts once the writer's ``_SUCCESS`` marker exists; readers take the newest
committed attempt of each batch or version. A replay therefore replaces its
own rows for readers without deleting anything an earlier run wrote. Paths
go through the Hadoop FileSystem API, so any shared store works. A table
deletes the versions it wrote itself earlier in the same run, keeping the two
newest, so state does not pile up in a long-running stream.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_PARTITION = "batch"
END_PARTITION = "end"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _attempt_name() -> str:
    return f"attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest attempt under ``folder`` whose write completed."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("attempt=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(name)
    return f"{folder.rstrip('/')}/{max(done)}" if done else None


def new_attempt(folder: str) -> str:
    """Path of a new attempt folder under ``folder``."""
    return f"{folder.rstrip('/')}/{_attempt_name()}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that the caller wrote itself to ``target``, which must not exist."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs(spark, source)[1], p):
        raise OSError(f"cannot move {source} to {target}")


def write_attempt(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new attempt folder under ``folder``; nothing is overwritten."""
    path = new_attempt(folder)
    df.write.format(fmt).save(path)
    return path


class VersionedTable:
    """One logical table whose content is saved once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def _versions(self) -> list[tuple[int, str]]:
        """Committed versions, oldest first, with the path of their newest attempt."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                attempt = committed_attempt(self.spark, f"{self.root}/{name}")
                if attempt is not None:
                    found.append((int(name[2:]), attempt))
        return sorted(found)

    def _read(self, versions: list[tuple[int, str]]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1][1])

    def latest_before(self, batch_id: int) -> DataFrame:
        """Content after the last committed batch before ``batch_id`` (empty if none)."""
        return self._read([v for v in self._versions() if v[0] < batch_id])

    def latest(self) -> DataFrame:
        return self._read(self._versions())

    def newest(self) -> int:
        """Number of the last committed version, -1 if there is none."""
        return max((number for number, _ in self._versions()), default=-1)

    def save(self, df: DataFrame, batch_id: int) -> None:
        write_attempt(df.select(*[f.name for f in self.schema.fields]), f"{self.root}/v={batch_id}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            delete_folder(self.spark, f"{self.root}/v={old}")


def write_batch(df: DataFrame, output: str, batch_id: int | str, fmt: str = "parquet") -> str:
    """Write one micro-batch's rows and return where; a later try of the same batch supersedes this one."""
    return write_attempt(df, f"{output.rstrip('/')}/{BATCH_PARTITION}={batch_id}", fmt)


def committed_batches(spark: SparkSession, output: str) -> list[str]:
    """Paths of the newest committed attempt of every batch written to ``output``."""
    fs, p = _fs(spark, output)
    if not fs.exists(p):
        return []
    paths = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH_PARTITION}="):
            attempt = committed_attempt(spark, f"{output.rstrip('/')}/{name}")
            if attempt is not None:
                paths.append(attempt)
    return sorted(paths)


def read_output(spark: SparkSession, output: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by the batches of a job, one committed attempt per batch."""
    paths = committed_batches(spark, output)
    if not paths:
        if schema is None:
            raise FileNotFoundError(output)
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)
