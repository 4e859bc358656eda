"""Session settings and shared-folder checkpoints for corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.session import checkpoint_root, configure_session, scratch_root

#: Rows and bytes read, or sent to Python, at once. Whole texts can be long, so
#: the defaults of 4,096 and 10,000 rows would take much memory.
_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings plus bounded batches."""
    configure_session(spark)
    for key, value in _BATCHES.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of DataFrames made and run in here are removed as soon as they are used."""
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        spark.conf.set(cleanup, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps reread the files, so losing an executor repeats nothing that
    came before. Shuffle files that only led up to them are removed at once.
    """
    if not checkpoint_root(df.sparkSession):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    with _shuffle_files_removed(df.sparkSession):
        # Spark reads the setting when a DataFrame is made, so this takes a new one.
        return df.select("*").checkpoint(eager=True)


def store_by(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Like ``materialize``, but in ``parts`` buckets of ``column``.

    Grouping the result by ``column`` reads each bucket where it lies. Rows that
    were shuffled again would take their size on disk once more.
    """
    spark, name = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    with _shuffle_files_removed(spark):
        (df.repartition(parts, column).write.bucketBy(parts, column).option("compression", "none")
         .option("path", f"{scratch_root(spark)}/{name}").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # this takes only the name: files at a path of their own stay
    return stored


def release_memory() -> None:
    """Give this Python worker's freed memory back to the system: it stays idle beside later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
