"""Live leaderboard: the clickstream read as a stream, each window's top items
emitted once when the window closes, restartable from a checkpoint.

Spark's own watermark drops late rows by the previous micro-batch's
watermark, which depends on batch sizes. The leaderboard's rule is per line:
a view is dropped from a window once an earlier line has an event time at or
after the window's end. So each micro-batch applies the batch operators with
the largest event time seen so far carried in, keeps the view counts of open
windows as versioned state, and appends the windows that closed.

The state holds one row per open (window, item) pair; windows close as soon
as event time passes their end, so it stays proportional to the catalogue
seen in the last hour, not to the history of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordering import ARRIVAL_BUCKET, running_aggregates
from eventide.operators.windows import count_slots, expand_windows, floor_div, merge_slots, top_n_per_window
from eventide.plans.behavior import SLIDE_MS, TOP_N, WINDOW_MS
from eventide.schemas import USER_BEHAVIOR
from eventide.session import configure_session
from eventide.streaming.state import END_PARTITION, VersionedTable, read_output, write_batch

# What the leaderboard reads of each line.
LINE_COLUMNS = ["seq", "ts_sec", "item_id", "behavior"]
OPEN_SCHEMA = T.StructType([
    T.StructField("window_start_ms", T.LongType()), T.StructField("window_end_ms", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("view_count", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("max_event_ms", T.LongType())])
OUTPUT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()), T.StructField("item_id", T.LongType()),
    T.StructField("view_count", T.LongType())])


class HotItemsStream:
    """State, output and batch logic of the live leaderboard."""

    def __init__(self, spark: SparkSession, output: str, state_dir: str, n: int = TOP_N,
                 size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS):
        self.spark = configure_session(spark)
        self.output = output
        self.open = VersionedTable(spark, f"{state_dir}/open", OPEN_SCHEMA)
        self.clock = VersionedTable(spark, f"{state_dir}/clock", CLOCK_SCHEMA)
        self.n, self.size_ms, self.slide_ms = n, size_ms, slide_ms

    def _rank(self, spans: DataFrame) -> DataFrame:
        ranked = top_n_per_window(spans, [], [F.col("view_count").desc(), F.col("item_id").asc()], self.n,
                                  self.size_ms, self.slide_ms)
        return ranked.select("window_start", "window_end", "rank", "item_id", "view_count")

    def _as_slots(self, counts: DataFrame) -> DataFrame:
        number = floor_div(F.col("window_start_ms"), self.slide_ms)
        return counts.select(number.alias("first_window"), number.alias("last_window"), "item_id", "view_count")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        row = self.clock.latest_before(batch_id).first()
        carried = None if row is None else row["max_event_ms"]
        lines = batch.select(LINE_COLUMNS).withColumn("event_ms", F.col("ts_sec") * F.lit(1000))
        stats = lines.agg(F.max("event_ms").alias("m"), F.count(F.lit(1)).alias("n")).first()
        if not stats["n"]:
            return
        initial = None if carried is None else {"prev_max_ms": carried}
        arrivals = running_aggregates(lines, [], ["seq"], {"prev_max_ms": ("max", "event_ms")},
                                      inclusive=False, initial=initial, keep_bucket=True)
        fresh = count_slots(arrivals.filter(F.col("behavior") == "pv"), ["item_id"], {"view_count": F.count("*")},
                            "event_ms", self.size_ms, self.slide_ms, "prev_max_ms", within=ARRIVAL_BUCKET)
        held = self._as_slots(self.open.latest_before(batch_id))
        # Merging makes two rows of each slot and needs those of an item together, so slots are brought together first.
        slots = held.unionByName(fresh.drop(ARRIVAL_BUCKET)).repartition("item_id")
        merged = merge_slots(slots, ["item_id"], ["view_count"]).persist()
        now = stats["m"] if carried is None else max(carried, stats["m"])
        # A window closes once the largest event time reaches its end.
        last_closed = (now - self.size_ms) // self.slide_ms
        closed = merged.filter(F.col("first_window") <= last_closed).withColumn(
            "last_window", F.least("last_window", F.lit(last_closed)))
        write_batch(self._rank(closed), self.output, batch_id)
        still_open = merged.filter(F.col("last_window") > last_closed).withColumn(
            "first_window", F.greatest("first_window", F.lit(last_closed + 1)))
        self.open.save(expand_windows(still_open, self.size_ms, self.slide_ms), batch_id)
        self.clock.save(self.spark.createDataFrame([(now,)], CLOCK_SCHEMA), batch_id)
        merged.unpersist()

    def close_all(self) -> None:
        """End of input: every open window counts as closed and is emitted."""
        write_batch(self._rank(self._as_slots(self.open.latest())), self.output, END_PARTITION)

    def result(self) -> DataFrame:
        return read_output(self.spark, self.output, OUTPUT_SCHEMA)


def run_hot_items_stream(spark: SparkSession, source: str, output: str, checkpoint: str, state_dir: str,
                         *, files_per_batch: int | None = None, end_of_input: bool = True,
                         live_every: str | None = None):
    """Run the live leaderboard over landed parquet files of the clickstream.

    Files are read oldest first and must hold lines in arrival order. With
    ``end_of_input`` every window still open after the available input is
    emitted; without it the open windows stay in the state, and a later call
    with the same checkpoint resumes with the files added since. With
    ``live_every`` (for example ``"1 second"``) the query keeps running with
    that trigger and the running query is returned.
    """
    job = HotItemsStream(spark, output, state_dir)
    reader = spark.readStream.schema(USER_BEHAVIOR)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.select(LINE_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(job.process)
    if live_every:
        return writer.trigger(processingTime=live_every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if end_of_input:
        job.close_all()
    return job.result()
