"""Edit volume per user and top editors as streams: 60-second windows of arrival
time, each finished window's rows appended to the output once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.windows import ms_to_ts
from eventide.plans.edits import EDIT_WINDOW_MS, rank_editors
from eventide.schemas import PAGE_EDITS
from eventide.streaming.windows import TumblingWindowStream, run_window_stream

OUTPUT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("user", T.StringType()), T.StructField("byte_sum", T.LongType()),
    T.StructField("edits", T.LongType())])

TOP_SCHEMA = T.StructType([*OUTPUT_SCHEMA[:2], T.StructField("rank", T.IntegerType()), *OUTPUT_SCHEMA[2:]])


def _finish(finished: DataFrame, batch_id) -> DataFrame:
    return finished.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                           ms_to_ts(F.col("start_ms") + F.lit(EDIT_WINDOW_MS)).alias("window_end"),
                           "user", F.coalesce(F.col("byte_sum"), F.lit(0)).cast("long").alias("byte_sum"),
                           F.col("edits").cast("long"))


def _finish_top(finished: DataFrame, batch_id) -> DataFrame:
    return rank_editors(_finish(finished, batch_id))


def run_edit_volume_stream(spark: SparkSession, source: str, output: str, checkpoint: str, state_dir: str,
                           *, files_per_batch: int | None = None, end_of_input: bool = True,
                           time_col: str = "ingest_ts", fmt: str = "parquet", top: bool = False) -> DataFrame:
    """Net bytes and edits per user and window over landed edit files.

    ``fmt`` is the landed format (``parquet`` or ``json`` lines), read with
    the edit feed's fixed schema either way. With ``top`` only the three
    named users with the most bytes of each window are written, ranked.
    """
    job = TumblingWindowStream(spark, time_col, EDIT_WINDOW_MS, ["user"],
                               {"byte_sum": ("sum", "byte_diff"), "edits": ("count", None)},
                               [T.StructField("user", T.StringType())], output, state_dir, _finish_top if top else _finish)
    run_window_stream(spark, job, source, PAGE_EDITS, checkpoint,
                      files_per_batch=files_per_batch, end_of_input=end_of_input, fmt=fmt)
    return job.result(TOP_SCHEMA if top else OUTPUT_SCHEMA)
