"""Relay decoded entities to an outgoing topic that is kept as files.

The outgoing topic has a broker's columns, so `topics.topic_stream` reads it
from any position, just as it reads the source topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codec import utf8
from eventide.operators.ordering import running_aggregates
from eventide.plans.entities import publishable
from eventide.session import configure_session
from eventide.streaming.state import VersionedTable, folder_exists, move_folder, write_attempt

POSITION_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])
LOG_APPEND_TIME = 1
SOURCE_HEADERS = {"src_partition": "int", "src_offset": "long"}


class TopicFiles:
    """A topic of numbered messages, appended one micro-batch at a time.

    Offsets of a partition are 0, 1, 2 and so on. Messages with equal keys (null
    is one key) share a partition and keep their order. A partition is
    numbered by counting, in pieces, so no task holds all of it.

    A batch is written aside and then moved into the topic as one folder, so
    readers see all of it or nothing; a batch that is there already is not
    published again. This needs a file system that renames folders at once.
    """

    def __init__(self, spark: SparkSession, path: str, state_dir: str, partitions: int = 16):
        self.spark, self.path, self.partitions = configure_session(spark), path.rstrip("/"), partitions
        self.staging = f"{state_dir}/staging"
        self.positions = VersionedTable(spark, f"{state_dir}/positions", POSITION_SCHEMA)

    def append(self, messages: DataFrame, order: Sequence[str], batch_id: int) -> bool:
        """Publish ``messages`` (topic, key, value, headers) in ``order``; false if the batch was published before."""
        folder = f"{self.path}/batch={batch_id}"
        if folder_exists(self.spark, folder):
            return False
        placed = messages.withColumn("to_partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int")).persist()
        try:
            start = self.positions.latest_before(batch_id)
            counts = placed.groupBy(F.col("to_partition").alias("partition")).agg(F.count(F.lit(1)).alias("next_offset"))
            after = start.unionByName(counts).groupBy("partition").agg(F.sum("next_offset").alias("next_offset"))
            numbered = running_aggregates(placed, ["to_partition"], order, {"place": ("count", None)})
            # One row per partition, whose number is fixed.
            first = F.broadcast(start.withColumnRenamed("partition", "to_partition"))
            rows = numbered.join(first, "to_partition", "left").select(
                "key", "value", "topic", F.col("to_partition").alias("partition"),
                (F.coalesce("next_offset", F.lit(0)) + F.col("place") - 1).alias("offset"),
                F.current_timestamp().alias("timestamp"), F.lit(LOG_APPEND_TIME).alias("timestamp_type"), "headers")
            written = write_attempt(rows, self.staging)
            # Positions first: once the folder is in place, a retry has nothing left to do.
            self.positions.save(after, batch_id)
            move_folder(self.spark, written, folder)
            return True
        finally:
            placed.unpersist()


def run_entity_relay(spark: SparkSession, stream: DataFrame, topic: str, checkpoint: str, state_dir: str,
                     partitions: int = 16) -> None:
    """Publish every decodable sync-topic entity of ``stream`` once, with its source position as headers."""
    files = TopicFiles(spark, topic, state_dir, partitions)

    def relay(batch: DataFrame, batch_id: int) -> None:
        headers = F.array(*[F.struct(F.lit(name).alias("key"), utf8(F.col(name).cast("string")).alias("value")) for name in SOURCE_HEADERS])
        files.append(publishable(batch, extra=["timestamp"]).withColumn("headers", headers),
                     ["timestamp", "src_partition", "src_offset"], batch_id)

    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(relay)
     .trigger(availableNow=True).start().awaitTermination())


def with_source_position(messages: DataFrame) -> DataFrame:
    """Relayed messages with ``src_partition`` and ``src_offset`` taken from their headers."""
    header = lambda name: F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")
    return messages.select(*[header(name).cast(kind).alias(name) for name, kind in SOURCE_HEADERS.items()],
                           "topic", "partition", "offset", "timestamp", "key", "value")
