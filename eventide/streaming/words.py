"""Sliding-window word counts as a restartable stream.

Tokens are counted per word and per slide-sized slot of arrival time; those
slot counts are the state. A window ``[s, s + size)`` is finished once a line
arriving at or after its end has been seen, and is then emitted once, as the
sum of its slots. A slot is dropped from the state when the last window that
uses it has finished, so the state spans one window length of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.tokens import ASCII_WHITESPACE, java_split
from eventide.operators.windows import floor_div, ms_to_ts, ts_to_ms
from eventide.plans.text import WORD_SLIDE_MS, WORD_WINDOW_MS
from eventide.schemas import TEXT_LINES
from eventide.session import configure_session
from eventide.streaming.state import END_PARTITION, VersionedTable, read_output, write_batch

SLOTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("slot_ms", T.LongType()),
                      T.StructField("cnt", T.LongType())])
CLOCK = T.StructType([T.StructField("now_ms", T.LongType())])
OUTPUT = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("window_end", T.TimestampType()),
                       T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


class SlidingWordCountStream:
    def __init__(self, spark: SparkSession, output: str, state_dir: str,
                 size_ms: int = WORD_WINDOW_MS, slide_ms: int = WORD_SLIDE_MS):
        self.spark = configure_session(spark)
        self.output, self.size, self.slide = output, size_ms, slide_ms
        self.slots = VersionedTable(spark, f"{state_dir}/slots", SLOTS)
        self.clock = VersionedTable(spark, f"{state_dir}/clock", CLOCK)

    def _windows(self, slots: DataFrame, after_ms, upto_ms) -> DataFrame:
        """Windows with start in (after_ms, upto_ms] (open bounds when None), summed from slots."""
        k = self.size // self.slide
        starts = slots.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))) \
            .withColumn("start_ms", F.col("slot_ms") - F.col("back") * F.lit(self.slide))
        if after_ms is not None:
            starts = starts.filter(F.col("start_ms") > F.lit(after_ms))
        if upto_ms is not None:
            starts = starts.filter(F.col("start_ms") <= F.lit(upto_ms))
        sums = starts.groupBy("start_ms", "word").agg(F.sum("cnt").cast("long").alias("count"))
        return sums.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                           ms_to_ts(F.col("start_ms") + F.lit(self.size)).alias("window_end"), "word", "count")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            row = self.clock.latest_before(batch_id).first()
            before = None if row is None else row["now_ms"]
            top = batch.agg(F.max(ts_to_ms(F.col("ingest_ts"))).alias("m")).first()["m"]
            now = top if before is None else (before if top is None else max(before, top))
            words = batch.select(ts_to_ms(F.col("ingest_ts")).alias("ms"),
                                 F.explode(java_split(F.col("value"), ASCII_WHITESPACE)).alias("word"))
            fresh = words.groupBy("word", (floor_div(F.col("ms"), self.slide) * F.lit(self.slide)).alias("slot_ms")) \
                .agg(F.count(F.lit(1)).alias("cnt"))
            merged = (self.slots.latest_before(batch_id).unionByName(fresh)
                      .groupBy("word", "slot_ms").agg(F.sum("cnt").cast("long").alias("cnt"))).persist()
            done_before = None if before is None else before - self.size
            done_now = None if now is None else now - self.size
            if done_now is not None:
                write_batch(self._windows(merged, done_before, done_now), self.output, batch_id)
                keep = merged.filter(F.col("slot_ms") + F.lit(self.size) > F.lit(now))
            else:
                keep = merged
            self.slots.save(keep, batch_id)
            self.clock.save(self.spark.createDataFrame([(now,)], CLOCK), batch_id)
            merged.unpersist()
        finally:
            batch.unpersist()

    def close_all(self) -> None:
        """End of input: emit every window not emitted yet."""
        row = self.clock.latest().first()
        now = None if row is None else row["now_ms"]
        after = None if now is None else now - self.size
        write_batch(self._windows(self.slots.latest(), after, None), self.output, END_PARTITION)

    def result(self) -> DataFrame:
        return read_output(self.spark, self.output, OUTPUT)


def run_sliding_word_count_stream(spark: SparkSession, source: DataFrame | str, output: str, checkpoint: str,
                                  state_dir: str, *, files_per_batch: int | None = None,
                                  end_of_input: bool = True) -> DataFrame:
    """Sliding word counts over a stream of (value, ingest_ts) lines.

    ``source`` is a streaming DataFrame (for example `sources.lines.line_stream`)
    or a folder of landed line tables with the text-line schema.
    """
    job = SlidingWordCountStream(spark, output, state_dir)
    if isinstance(source, str):
        reader = spark.readStream.schema(TEXT_LINES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        source = reader.parquet(source)
    (source.select("value", "ingest_ts").writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(job.process).trigger(availableNow=True).start().awaitTermination())
    if end_of_input:
        job.close_all()
    return job.result()
