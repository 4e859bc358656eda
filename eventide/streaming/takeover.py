"""Alerts, as messages arrive, for accounts whose successive logins come from two places within an hour.

The last login of every user is kept in a keyed table, of which a micro-batch
reads and rewrites only the buckets of the users it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.logins import decoded_logins, place_changes, placed_logins
from eventide.schemas import LOGIN_MESSAGES
from eventide.session import configure_session
from eventide.streaming.keyed import KeyedTable
from eventide.streaming.logins import RedeliveryFilter
from eventide.streaming.state import read_output, write_batch

LOGIN_SCHEMA = T.StructType([
    T.StructField("delivery_seq", T.LongType()), T.StructField("login_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("login_time", T.TimestampType())])
ALERT_SCHEMA = T.StructType([*LOGIN_SCHEMA, T.StructField("previous_seq", T.LongType()),
                             T.StructField("previous_address", T.StringType()), T.StructField("previous_time", T.TimestampType())])


def last_logins(logins: DataFrame) -> DataFrame:
    """Each user's login with the largest delivery_seq."""
    rest = [name for name in LOGIN_SCHEMA.names if name != "user_id"]
    return logins.groupBy("user_id").agg(F.max(F.struct(*rest)).alias("last")).select("user_id", "last.*")


class AccountTakeoverStream:
    """Compares each login with the same user's previous one, in this batch or an earlier one."""

    def __init__(self, spark: SparkSession, alerts: str, state_dir: str, buckets: int = 256):
        self.spark, self.output = configure_session(spark), alerts
        self.redeliveries = RedeliveryFilter(spark, state_dir)
        self.last = KeyedTable(spark, f"{state_dir}/last", LOGIN_SCHEMA, ["user_id"], buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = self.redeliveries.kept(batch, batch_id)
        # Stored before any condition on its fields, so that each body is decoded once.
        decoded = decoded_logins(kept).select("delivery_seq", "is_valid", "id", "user_id", "address", "login_time").persist()
        logins = placed_logins(kept, decoded)
        # A user's stored login comes before all new ones, so it is compared with the first of them and never alerts itself.
        stored = self.last.stored(logins, batch_id).join(logins.select("user_id").distinct(), "user_id", "left_semi")
        known = stored.select(LOGIN_SCHEMA.names).unionByName(logins).persist()
        try:
            write_batch(place_changes(known), self.output, batch_id)
            self.last.merge(last_logins(logins), batch_id, last_logins)
            self.redeliveries.commit(batch, batch_id)
        finally:
            for frame in (known, decoded, batch):
                frame.unpersist()

    def alerts(self) -> DataFrame:
        return read_output(self.spark, self.output, ALERT_SCHEMA)


def run_account_takeover_stream(spark: SparkSession, source: str, alerts: str, checkpoint: str, state_dir: str) -> DataFrame:
    """Take in all landed queue messages (files oldest first) and return the alerts so far."""
    job = AccountTakeoverStream(spark, alerts, state_dir)
    (spark.readStream.schema(LOGIN_MESSAGES).parquet(source).writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(job.process).trigger(availableNow=True).start().awaitTermination())
    return job.alerts()
