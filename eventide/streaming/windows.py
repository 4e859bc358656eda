"""Processing-time tumbling windows as a restartable stream.

Rows carry their arrival time (recorded when they landed), so a replay gives
the same windows. Each micro-batch adds its rows to the partial aggregates of
open windows (versioned state), and a window is finished once a row with an
arrival time at or after its end has been seen; finished windows are passed
to a finishing step and appended to the output under the batch id. At the end
of input every open window is finished.

Arrival times are assumed to grow with arrival order, as a clock stamped at
landing does; the state then holds only windows newer than the latest row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.windows import floor_div, ts_to_ms
from eventide.session import configure_session
from eventide.streaming.state import END_PARTITION, VersionedTable, read_output, write_batch

CLOCK_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])


class TumblingWindowStream:
    """Open-window state and finishing for per-key tumbling-window aggregates.

    ``aggs`` maps an output column to ``("sum" | "count", input column or
    None)``. ``finish(finished, batch_id)`` turns the finished windows
    ``(*keys, start_ms, *aggs)`` into output rows; it may keep state of its own.
    """

    def __init__(self, spark: SparkSession, time_col: str, size_ms: int, keys: Sequence[str],
                 aggs: Mapping[str, tuple[str, str | None]], key_schema: Sequence[T.StructField],
                 output: str, state_dir: str, finish: Callable[[DataFrame, int | str], DataFrame]):
        self.spark = configure_session(spark)
        self.time_col, self.size_ms, self.keys, self.aggs = time_col, size_ms, list(keys), dict(aggs)
        self.output, self.finish = output, finish
        fields = list(key_schema) + [T.StructField("start_ms", T.LongType())] + [
            T.StructField(a, T.LongType()) for a in self.aggs]
        self.open = VersionedTable(spark, f"{state_dir}/open", T.StructType(fields))
        self.clock = VersionedTable(spark, f"{state_dir}/clock", CLOCK_SCHEMA)

    def _partials(self, rows: DataFrame) -> DataFrame:
        start = floor_div(ts_to_ms(F.col(self.time_col)), self.size_ms) * F.lit(self.size_ms)
        exprs = []
        for out, (op, col) in self.aggs.items():
            if op == "count":
                exprs.append(F.count(F.lit(1) if col is None else F.col(col)).cast("long").alias(out))
            else:
                exprs.append(F.sum(F.col(col).cast("long")).alias(out))
        return rows.groupBy(*self.keys, start.alias("start_ms")).agg(*exprs)

    def _merge(self, a: DataFrame, b: DataFrame) -> DataFrame:
        # Sums of partials; a key column may be null, and groupBy keeps nulls as one key.
        both = a.unionByName(b)
        return both.groupBy(*self.keys, "start_ms").agg(
            *[F.sum(out).cast("long").alias(out) for out in self.aggs])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            row = self.clock.latest_before(batch_id).first()
            carried = None if row is None else row["max_ms"]
            top = batch.agg(F.max(ts_to_ms(F.col(self.time_col))).alias("m")).first()["m"]
            now = top if carried is None else (carried if top is None else max(carried, top))
            merged = self._merge(self.open.latest_before(batch_id), self._partials(batch)).persist()
            if now is None:
                finished = merged.limit(0)
            else:
                finished = merged.filter(F.col("start_ms") + F.lit(self.size_ms) <= F.lit(now))
            write_batch(self.finish(finished, batch_id), self.output, batch_id)
            remaining = merged if now is None else merged.filter(
                F.col("start_ms") + F.lit(self.size_ms) > F.lit(now))
            self.open.save(remaining, batch_id)
            self.clock.save(self.spark.createDataFrame([(now,)], CLOCK_SCHEMA), batch_id)
            merged.unpersist()
        finally:
            batch.unpersist()

    def close_all(self) -> None:
        write_batch(self.finish(self.open.latest(), END_PARTITION), self.output, END_PARTITION)

    def result(self, schema: T.StructType) -> DataFrame:
        return read_output(self.spark, self.output, schema)


def run_window_stream(spark: SparkSession, job: TumblingWindowStream, source: str, schema: T.StructType,
                      checkpoint: str, *, files_per_batch: int | None = None, end_of_input: bool = True,
                      fmt: str = "parquet") -> None:
    """Feed landed files (oldest first) through ``job``; finish all windows at the end."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.format(fmt).load(source)
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(job.process)
     .trigger(availableNow=True).start().awaitTermination())
    if end_of_input:
        job.close_all()
