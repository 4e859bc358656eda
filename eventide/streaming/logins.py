"""Login alerts as a stream over landed queue messages.

Each micro-batch drops redeliveries (also of messages first delivered in an
earlier batch, through a versioned table of recently seen correlation ids),
decodes the bodies, quarantines the ones that do not decode, re-reads the
login history as it is at that moment, and writes the batch's alerts to the
outbox under the batch id, so a retried batch replaces its own alerts and
each delivery appears at most once.

The dedup table keeps, per correlation id, the latest delivery time; ids not
seen within the redelivery horizon of the newest delivery are dropped from it,
which keeps it bounded by the message rate times the horizon (delivery times
are assumed to grow with the delivery order).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordering import running_aggregates
from eventide.plans.logins import REDELIVERY_HORIZON_MS, decoded_logins, new_location_alerts
from eventide.schemas import LOGIN_MESSAGES
from eventide.session import configure_session
from eventide.streaming.state import VersionedTable, read_output, write_batch

SEEN_SCHEMA = T.StructType([T.StructField("correlation_id", T.StringType()),
                            T.StructField("last_us", T.LongType())])
OUTBOX_SCHEMA = T.StructType([
    T.StructField("delivery_seq", T.LongType()), T.StructField("login_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("login_time", T.TimestampType()), T.StructField("recipient", T.StringType()),
    T.StructField("recipient_valid", T.BooleanType()), T.StructField("message", T.StringType())])


class RedeliveryFilter:
    """Drops redeliveries across micro-batches with a versioned table of seen ids."""

    def __init__(self, spark: SparkSession, state_dir: str, horizon_ms: int = REDELIVERY_HORIZON_MS):
        self.spark = spark
        self.seen = VersionedTable(spark, f"{state_dir}/seen", SEEN_SCHEMA)
        self.horizon_us = horizon_ms * 1000

    def kept(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return self._drop_redeliveries(batch, self.seen.latest_before(batch_id))

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Save the seen ids after ``batch``, forgetting ids older than the horizon."""
        seen = self.seen.latest_before(batch_id)
        newest = batch.agg(F.max(F.unix_micros("delivered_at")).alias("m")).first()["m"]
        fresh = (batch.filter(F.col("correlation_id").isNotNull())
                 .groupBy("correlation_id").agg(F.max(F.unix_micros("delivered_at")).alias("last_us")))
        merged = seen.unionByName(fresh).groupBy("correlation_id").agg(F.max("last_us").alias("last_us"))
        if newest is not None:
            merged = merged.filter(F.col("last_us") >= F.lit(newest - self.horizon_us))
        self.seen.save(merged, batch_id)

    def _drop_redeliveries(self, batch: DataFrame, seen: DataFrame) -> DataFrame:
        with_id = batch.filter(F.col("correlation_id").isNotNull()).withColumn(
            "__us", F.unix_micros("delivered_at"))
        within = running_aggregates(with_id, ["correlation_id"], ["delivery_seq"],
                                    {"__prev": ("max", "__us")}, inclusive=False)
        prior = within.join(seen.withColumnRenamed("correlation_id", "__cid"),
                            F.col("correlation_id") == F.col("__cid"), "left")
        prev = F.greatest(F.col("__prev"), F.col("last_us"))
        kept = prior.filter(prev.isNull() | (F.col("__us") - prev > F.lit(self.horizon_us)))
        cols = batch.columns
        return kept.select(*cols).unionByName(batch.filter(F.col("correlation_id").isNull()).select(*cols))



class LoginMonitorStream:
    def __init__(self, spark: SparkSession, read_history: Callable[[], DataFrame], outbox: str,
                 quarantine: str, state_dir: str, horizon_ms: int = REDELIVERY_HORIZON_MS):
        self.spark = configure_session(spark)
        self.read_history = read_history
        self.outbox, self.quarantine = outbox, quarantine
        self.redeliveries = RedeliveryFilter(spark, state_dir, horizon_ms)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        kept = self.redeliveries.kept(batch, batch_id)
        decoded = decoded_logins(kept).persist()
        write_batch(decoded.filter(~F.col("is_valid")).select("delivery_seq", "correlation_id",
                                                               "delivered_at", "body"),
                    self.quarantine, batch_id)
        alerts = new_location_alerts(decoded.filter(F.col("is_valid")), self.read_history())
        write_batch(alerts, self.outbox, batch_id)
        decoded.unpersist()
        self.redeliveries.commit(batch, batch_id)

    def alerts(self) -> DataFrame:
        return read_output(self.spark, self.outbox, OUTBOX_SCHEMA)


def run_login_monitor_stream(spark: SparkSession, source: str, read_history: Callable[[], DataFrame],
                             outbox: str, quarantine: str, checkpoint: str, state_dir: str, *,
                             files_per_batch: int | None = None, live: bool = False):
    """Run the alert job over landed queue messages (files oldest first).

    ``read_history`` is called once per micro-batch to read the history table
    as it is then. ``live`` keeps the query running with a batch every 3
    seconds and returns the running query; otherwise the available input is
    processed and the job is returned.
    """
    job = LoginMonitorStream(spark, read_history, outbox, quarantine, state_dir)
    reader = spark.readStream.schema(LOGIN_MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(job.process))
    if live:
        return writer.trigger(processingTime="3 seconds").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return job
