"""The current version of every entity, kept up to date from the sync topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.entities import ENTITY_FIELDS, SYNC_TOPIC, decoded, quarantined
from eventide.session import configure_session
from eventide.streaming.keyed import KeyedTable
from eventide.streaming.state import write_batch

VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("message", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("create_time", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def current_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the version with the largest create_time, the first to arrive among equals.

    A null create_time is older than any other.
    """
    earlier = [(-F.unix_micros("timestamp")).alias("t"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o")]
    rest = [c for c in VERSION_SCHEMA.names if c not in ("id", "create_time")]
    newest = F.max(F.struct("create_time", *earlier, *rest)).alias("newest")
    return versions.groupBy("id").agg(newest).select("id", *[F.col(f"newest.{c}") for c in VERSION_SCHEMA.names[1:]])


class CurrentEntities:
    """Merges each micro-batch of topic messages into a table with one row per entity.

    Any cut into batches ends with the same table, and a message that arrives
    again changes nothing. Undecodable messages go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, table: str, quarantine: str, topic: str = SYNC_TOPIC, buckets: int = 256):
        self.spark, self.quarantine, self.topic = configure_session(spark), quarantine, topic
        self.table = KeyedTable(spark, table, VERSION_SCHEMA, ["id"], buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter(F.col("topic") == self.topic).persist()
        try:
            # Of a batch's versions only the newest can count.
            newest = current_versions(decoded(messages).filter("is_valid")).persist()
            self.table.merge(newest, batch_id, current_versions)
            write_batch(quarantined(messages), self.quarantine, batch_id)
            newest.unpersist()
        finally:
            messages.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Take in all available messages and return the table."""
        (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
         .trigger(availableNow=True).start().awaitTermination())
        return self.current()

    def current(self) -> DataFrame:
        return self.table.read().select(*ENTITY_FIELDS)
