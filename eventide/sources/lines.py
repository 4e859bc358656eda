"""Newline-delimited text landed as files, read as a stream or a table.

Each line becomes a row with ``value``; its arrival time is the landing time
of the file that carried it (the file's modification time), recorded by the
store, so replaying the same files gives the same processing-time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure_session


def _with_arrival(df: DataFrame) -> DataFrame:
    return df.select("value", F.col("_metadata.file_modification_time").alias("ingest_ts"))


def line_stream(spark: SparkSession, path: str, line_sep: str = "\n", files_per_batch: int | None = None) -> DataFrame:
    configure_session(spark)
    reader = spark.readStream.option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_arrival(reader.text(path))


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    configure_session(spark)
    return _with_arrival(spark.read.option("lineSep", line_sep).text(path))
