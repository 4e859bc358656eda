"""Restartable window counts over the counter feed.

Rows per key in 2-second processing-time windows, each finished window
emitted once with the key's count over all windows so far and the count of
all keys so far. Both running totals are versioned state, so stopping after
any batch and resuming from the checkpoint neither loses nor recounts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordering import running_aggregates
from eventide.operators.windows import ms_to_ts
from eventide.plans.counters import COUNT_WINDOW_MS
from eventide.schemas import COUNTER_TICKS
from eventide.streaming.state import VersionedTable
from eventide.streaming.windows import TumblingWindowStream, run_window_stream

KEY_TOTALS = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("total", T.LongType())])
ALL_TOTAL = T.StructType([T.StructField("total", T.LongType())])
OUTPUT_SCHEMA = T.StructType([
    T.StructField("key", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("window_count", T.LongType()),
    T.StructField("cumulative_count", T.LongType()), T.StructField("running_total", T.LongType())])


class WindowCountTotals:
    """Finishing step that adds per-key and all-key running totals."""

    def __init__(self, spark: SparkSession, state_dir: str, size_ms: int = COUNT_WINDOW_MS):
        self.spark = spark
        self.size_ms = size_ms
        self.written: DataFrame | None = None
        self.per_key = VersionedTable(spark, f"{state_dir}/key_totals", KEY_TOTALS)
        self.overall = VersionedTable(spark, f"{state_dir}/all_total", ALL_TOTAL)

    def _before(self, table: VersionedTable, batch_id) -> DataFrame:
        return table.latest() if batch_id == "end" else table.latest_before(batch_id)

    def __call__(self, finished: DataFrame, batch_id) -> DataFrame:
        finished = finished.persist()
        key_prior = self._before(self.per_key, batch_id)
        row = self._before(self.overall, batch_id).first()
        all_prior = 0 if row is None else row["total"]

        per_key = running_aggregates(finished, ["key"], ["start_ms"], {"run": ("sum", "window_count")})
        per_key = (per_key.join(key_prior.withColumnRenamed("key", "p_key"),
                                F.col("key") == F.col("p_key"), "left")
                   .withColumn("cumulative_count",
                               (F.col("run") + F.coalesce(F.col("total"), F.lit(0))).cast("long"))
                   .drop("p_key", "total", "run"))
        per_window = finished.groupBy("start_ms").agg(F.sum("window_count").alias("rows"))
        overall = running_aggregates(per_window, [], ["start_ms"], {"run": ("sum", "rows")})
        overall = overall.select(F.col("start_ms").alias("o_start"),
                                 (F.col("run") + F.lit(all_prior)).cast("long").alias("running_total"))
        out = (per_key.join(overall, F.col("start_ms") == F.col("o_start"))
               .select("key", ms_to_ts(F.col("start_ms")).alias("window_start"),
                       ms_to_ts(F.col("start_ms") + F.lit(self.size_ms)).alias("window_end"),
                       F.col("window_count").cast("long"), "cumulative_count", "running_total"))

        suffix = batch_id if batch_id != "end" else None
        added = finished.groupBy("key").agg(F.sum("window_count").alias("add"))
        new_keys = (key_prior.unionByName(added.withColumnRenamed("add", "total"))
                    .groupBy("key").agg(F.sum("total").cast("long").alias("total")))
        added_all = finished.agg(F.sum("window_count").alias("s")).first()["s"] or 0
        if suffix is not None:
            # Totals are saved with the batch; the end-of-input step only emits.
            self.per_key.save(new_keys, suffix)
            self.overall.save(self.spark.createDataFrame([(all_prior + added_all,)], ALL_TOTAL), suffix)
        if self.written is not None:
            self.written.unpersist()
        self.written = out.persist()  # until the next batch, when it has been written
        self.written.count()
        finished.unpersist()
        return self.written


def run_counter_windows_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                               state_dir: str, *, files_per_batch: int | None = None,
                               end_of_input: bool = True) -> DataFrame:
    totals = WindowCountTotals(spark, state_dir)
    job = TumblingWindowStream(spark, "ingest_ts", COUNT_WINDOW_MS, ["key"],
                               {"window_count": ("count", None)},
                               [T.StructField("key", T.IntegerType())], output, state_dir, totals)
    run_window_stream(spark, job, source, COUNTER_TICKS, checkpoint,
                      files_per_batch=files_per_batch, end_of_input=end_of_input)
    return job.result(OUTPUT_SCHEMA)
