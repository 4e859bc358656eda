"""Lateness router as a stream: timed topic messages classified per record
against a bounded watermark, with accepted rows and the late side output
written by the same micro-batch.

Carried from batch to batch (as versioned state): the largest event time
seen, and the accepted-value sums of windows that can still take records.
A window is dropped from the state once the watermark has passed its end by
the allowed lateness, because every later record for it is too late.
Batches must arrive in topic arrival order; then the union of the outputs
equals the batch router for any batch sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import lateness as L
from eventide.operators.ordering import ARRIVAL_BUCKET, running_aggregates
from eventide.operators.windows import floor_div, ms_to_ts
from eventide.plans.entities import (ARRIVAL, LATE_DELAY_MS, LATE_WINDOW_MS, LATENESS_MS, PANE_THRESHOLD,
                                     ROUTER_COLUMNS, SIDE_COLUMNS, timed_records)
from eventide.schemas import TOPIC_MESSAGES
from eventide.session import configure_session
from eventide.streaming.state import VersionedTable, read_output, write_batch

SUMS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("carried_sum", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("max_event_ms", T.LongType())])
ROUTED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("event_ms", T.LongType()),
    T.StructField("value", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("trigger_sum", T.LongType()), T.StructField("label", T.StringType())])
PENDING_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("pane_rows", T.LongType()),
    T.StructField("pane_sum", T.LongType())])
PANES_SCHEMA = T.StructType([
    *PENDING_SCHEMA.fields[:3], T.StructField("fire_partition", T.IntegerType()), T.StructField("fire_offset", T.LongType()),
    *PENDING_SCHEMA.fields[3:], T.StructField("trigger_sum", T.LongType())])
SIDE_SCHEMA = T.StructType([f for f in ROUTED_SCHEMA.fields if f.name in SIDE_COLUMNS])


def still_open(window_start_ms: Column, now: int | None) -> Column:
    """Whether a window can take more records: the watermark is not yet past its last instant plus the lateness."""
    if now is None:
        return F.lit(True)
    return window_start_ms + F.lit(LATE_WINDOW_MS - 1 + LATENESS_MS) > F.lit(now - LATE_DELAY_MS)


class LateEventRouterStream:
    def __init__(self, spark: SparkSession, accepted_out: str, late_out: str, state_dir: str):
        self.spark = configure_session(spark)
        self.accepted_out, self.late_out = accepted_out, late_out
        self.sums = VersionedTable(spark, f"{state_dir}/sums", SUMS_SCHEMA)
        self.clock = VersionedTable(spark, f"{state_dir}/clock", CLOCK_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        row = self.clock.latest_before(batch_id).first()
        carried = None if row is None else row["max_event_ms"]
        records = timed_records(batch).persist()
        top = records.agg(F.max("event_ms").alias("m")).first()["m"]
        cls = L.classify(records, "event_ms", ARRIVAL, LATE_WINDOW_MS, LATE_DELAY_MS, LATENESS_MS,
                         carried).persist()
        accepted = cls.filter(F.col("status") != L.TOO_LATE)
        late = cls.filter(F.col("status") == L.TOO_LATE)
        inner = running_aggregates(accepted, ["key", "window_start_ms"], ARRIVAL,
                                   {"batch_sum": ("sum", "value")}, bucket_col=ARRIVAL_BUCKET, keep_bucket=True)
        prior = self.sums.latest_before(batch_id).withColumnRenamed("key", "c_key") \
            .withColumnRenamed("window_start_ms", "c_start")
        joined = inner.join(prior, F.col("key").eqNullSafe(F.col("c_key"))
                            & (F.col("window_start_ms") == F.col("c_start")), "left")
        carried_sum = F.col("carried_sum")
        batch_sum = F.col("batch_sum").cast("long")
        trigger = F.when(carried_sum.isNull(), batch_sum).when(batch_sum.isNull(), carried_sum) \
            .otherwise(carried_sum + batch_sum)
        now = top if carried is None else (carried if top is None else max(carried, top))
        # Each record stands in one output: the main one, or unchanged in the side output.
        self.write_accepted(joined.drop("c_key", "c_start").withColumn("trigger_sum", trigger), batch_id, now)
        write_batch(late.select(*SIDE_COLUMNS), self.late_out, batch_id)

        totals = (accepted.groupBy("key", "window_start_ms")
                  .agg(F.sum(F.col("value").cast("long")).alias("add")))
        merged = (self.sums.latest_before(batch_id).join(
            totals.withColumnRenamed("key", "t_key").withColumnRenamed("window_start_ms", "t_start"),
            F.col("key").eqNullSafe(F.col("t_key")) & (F.col("window_start_ms") == F.col("t_start")), "full")
            .select(F.coalesce(F.col("key"), F.col("t_key")).alias("key"),
                    F.coalesce(F.col("window_start_ms"), F.col("t_start")).alias("window_start_ms"),
                    F.when(F.col("carried_sum").isNull(), F.col("add"))
                    .when(F.col("add").isNull(), F.col("carried_sum"))
                    .otherwise(F.col("carried_sum") + F.col("add")).alias("carried_sum")))
        self.sums.save(merged.filter(still_open(F.col("window_start_ms"), now)), batch_id)
        self.clock.save(self.spark.createDataFrame([(now,)], CLOCK_SCHEMA), batch_id)
        cls.unpersist()
        records.unpersist()

    def write_accepted(self, rows: DataFrame, batch_id: int, now: int | None) -> None:
        """Write a batch's accepted rows; ``now`` is the largest event time so far."""
        write_batch(rows.withColumn("label", L.window_label()).select(*ROUTER_COLUMNS), self.accepted_out, batch_id)

    def accepted(self) -> DataFrame:
        return read_output(self.spark, self.accepted_out, ROUTED_SCHEMA)

    def routed(self) -> DataFrame:
        """Rows of both outputs; those of the side output have no sum or label."""
        start = floor_div(F.col("event_ms"), LATE_WINDOW_MS) * F.lit(LATE_WINDOW_MS)
        late = (self.side_output().withColumn("window_start", ms_to_ts(start))
                .withColumn("window_end", ms_to_ts(start + F.lit(LATE_WINDOW_MS)))
                .withColumn("status", F.lit(L.TOO_LATE)))
        return self.accepted().unionByName(late, allowMissingColumns=True)

    def side_output(self) -> DataFrame:
        return read_output(self.spark, self.late_out, SIDE_SCHEMA)


class ThresholdPanesStream(LateEventRouterStream):
    """The router with a threshold trigger: ``accepted_out`` gets panes instead of records.

    A pane may begin in one batch and fire in a later one. Until then only its
    number of rows and its sum are carried, and they go with their window.
    """

    def __init__(self, spark: SparkSession, panes_out: str, late_out: str, state_dir: str,
                 threshold: int = PANE_THRESHOLD):
        super().__init__(spark, panes_out, late_out, state_dir)
        self.threshold = threshold
        self.pending = VersionedTable(spark, f"{state_dir}/pending", PENDING_SCHEMA)

    def write_accepted(self, rows: DataFrame, batch_id: int, now: int | None) -> None:
        begun = self.pending.latest_before(batch_id).withColumn("pane", F.lit(0).cast("long"))
        panes = L.gather_panes(rows, "key", "value", ARRIVAL, ["partition", "offset"], self.threshold)
        # What an earlier batch left over is the start of this batch's first pane.
        panes = (panes.unionByName(begun, allowMissingColumns=True).groupBy("key", "window_start", "window_end", "pane")
                 .agg(F.sum("pane_rows").alias("pane_rows"), F.sum("pane_sum").alias("pane_sum"), F.max("fire").alias("fire"))
                 .persist())
        write_batch(L.fired(panes, "key", ["partition", "offset"]), self.accepted_out, batch_id)
        self.pending.save(panes.filter(F.col("fire").isNull() & still_open(F.unix_millis("window_start"), now)), batch_id)
        panes.unpersist()

    def panes(self) -> DataFrame:
        return read_output(self.spark, self.accepted_out, PANES_SCHEMA)


def run_threshold_panes_stream(spark: SparkSession, source: str, panes_out: str, late_out: str, checkpoint: str,
                               state_dir: str, **options) -> ThresholdPanesStream:
    """Fire panes over landed topic files; ``options`` are those of `run_late_event_router_stream`."""
    return _run(ThresholdPanesStream(spark, panes_out, late_out, state_dir), source, checkpoint, **options)


def run_late_event_router_stream(spark: SparkSession, source: str, accepted_out: str, late_out: str,
                                 checkpoint: str, state_dir: str, *, files_per_batch: int | None = None,
                                 topic: str = "entity-timed", live_every: str | None = None):
    """Run the router over landed topic files (oldest first) of ``topic``.

    With ``live_every`` the query keeps running with that trigger and the
    running query is returned; otherwise the available input is processed.
    """
    job = LateEventRouterStream(spark, accepted_out, late_out, state_dir)
    return _run(job, source, checkpoint, files_per_batch=files_per_batch, topic=topic, live_every=live_every)


def _run(job: LateEventRouterStream, source: str, checkpoint: str, *, files_per_batch: int | None = None,
         topic: str = "entity-timed", live_every: str | None = None):
    reader = job.spark.readStream.schema(TOPIC_MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).filter(F.col("topic") == topic)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(job.process)
    if live_every:
        return writer.trigger(processingTime=live_every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return job
