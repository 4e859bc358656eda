"""Entity-topic jobs: decoding, encoding and publishing, parity filters and
sums, topic positions, timestamp assignment, window summaries, and the
lateness router with its side output, traces and panes.

The topic is read as a table with a topic reader's columns (key, value,
topic, partition, offset, timestamp). Arrival order on a topic is
``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import decode_entities, encode_json, utf8
from eventide.operators import lateness as L
from eventide.operators.windows import floor_div, ms_to_ts, ts_to_ms
from eventide.sources.tables import read_table

SYNC_TOPIC = "entity-sync"
TIMED_TOPIC = "entity-timed"
OUT_TOPIC = "entity-out"
ARRIVAL = ["timestamp", "partition", "offset"]
ENTITY_FIELDS = ["id", "message", "name", "create_time"]

# Lateness job defaults: 3-second windows, 2-second disorder bound,
# 3 seconds of allowed lateness; panes fire at a running sum of 2.
LATE_WINDOW_MS = 3000
LATE_DELAY_MS = 2000
LATENESS_MS = 3000
PANE_THRESHOLD = 2


def decoded(messages: DataFrame) -> DataFrame:
    """Topic position, ``is_valid`` and entity fields of every message."""
    return decode_entities(messages).select(
        "topic", "partition", "offset", "timestamp", "value", "is_valid", *ENTITY_FIELDS)


def valid_entities(messages: DataFrame, topic: str | None = None) -> DataFrame:
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    return decoded(messages).filter(F.col("is_valid"))


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode, with their raw bytes."""
    return decoded(messages).filter(~F.col("is_valid")).select("topic", "partition", "offset", "timestamp", "value")


def timed_records(messages: DataFrame) -> DataFrame:
    """Decoded timed-topic records with an event time: key, event_ms, value."""
    ents = valid_entities(messages, TIMED_TOPIC).filter(F.col("create_time").isNotNull())
    return ents.select("timestamp", "partition", "offset", F.col("name").alias("key"),
                       F.col("create_time").alias("event_ms"), F.col("id").alias("value"))


def route_lateness(records: DataFrame, carried_max_ms: int | None = None,
                   messages: DataFrame | None = None) -> DataFrame:
    """Classify, sum and label timed records (all columns of the router).

    ``messages``, the raw topic the records came from, sizes arrival buckets.
    """
    sized = None if messages is None else messages.select("timestamp")
    cls = L.classify(records, "event_ms", ARRIVAL, LATE_WINDOW_MS, LATE_DELAY_MS, LATENESS_MS, carried_max_ms,
                     stats_from=sized)
    summed = L.with_trigger_sums(cls, "key", "value", ARRIVAL)
    return summed.withColumn("label", F.when(F.col("status") != L.TOO_LATE, L.window_label()))


ROUTER_COLUMNS = ["partition", "offset", "key", "event_ms", "value", "window_start", "window_end",
                  "status", "trigger_sum", "label"]
SIDE_COLUMNS = ["partition", "offset", "key", "event_ms", "value"]


def entity_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    return decoded(msgs).select("topic", "partition", "offset", "is_valid", *ENTITY_FIELDS)


def entity_json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    ents = valid_entities(read_table(spark, base_dir, "entity_messages"))
    json = encode_json(*ENTITY_FIELDS)
    return ents.select("topic", "partition", "offset", json.alias("json"), utf8(json).alias("json_bytes"))


def publishable(messages: DataFrame, out_topic: str = OUT_TOPIC, extra: Sequence[str] = ()) -> DataFrame:
    """Keyed JSON messages for each decoded sync entity, ready for a topic writer.

    ``extra`` names further columns of the source message to keep.
    """
    ents = valid_entities(messages, SYNC_TOPIC)
    return ents.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                       F.lit(out_topic).alias("topic"),
                       utf8(F.col("id").cast("string")).alias("key"),
                       utf8(encode_json("create_time", "id", "message", "name")).alias("value"), *extra)


def entity_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    return publishable(read_table(spark, base_dir, "entity_messages"))


def sync_rows(messages: DataFrame) -> DataFrame:
    return valid_entities(messages, SYNC_TOPIC).select("partition", "offset", *ENTITY_FIELDS)


def entity_id_parity_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = sync_rows(read_table(spark, base_dir, "entity_messages"))
    return rows.filter(F.col("id") % 2 == 0)


def odd_sums(rows: DataFrame, extra_keys=()) -> DataFrame:
    odd = rows.filter(F.col("id") % 2 != 0)
    return odd.groupBy(*extra_keys, "id").agg(F.sum(F.col("id").cast("long")).alias("id_sum"),
                                             F.count(F.lit(1)).alias("rows"))


def odd_id_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of ids per odd id over decoded sync-topic entities."""
    return odd_sums(sync_rows(read_table(spark, base_dir, "entity_messages"))).select("id", "id_sum", "rows")


def odd_id_sums_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    rows = valid_entities(msgs, SYNC_TOPIC).withColumn(
        "start_ms", floor_div(ts_to_ms(F.col("timestamp")), 1000) * F.lit(1000))
    sums = odd_sums(rows, ["start_ms"])
    return sums.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                       ms_to_ts(F.col("start_ms") + F.lit(1000)).alias("window_end"), "id", "id_sum", "rows")


def stream_to_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the topic-to-database job inserts: one per decodable sync message."""
    return sync_rows(read_table(spark, base_dir, "entity_messages"))


def topic_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    return msgs.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value_text"))


def topic_partition_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"), F.max("timestamp").alias("last_timestamp"))


def assign_timestamps(messages: DataFrame, lag_ms: int = 1) -> DataFrame:
    """Mark records at or behind a watermark trailing arrival time by ``lag_ms``."""
    ents = valid_entities(messages)
    wm = ts_to_ms(F.col("timestamp")) - F.lit(lag_ms)
    return ents.select("topic", "partition", "offset", "name", F.col("create_time").alias("event_ms"),
                       wm.alias("watermark_ms"), (F.col("create_time") <= wm).alias("is_late"))


def timestamp_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_timestamps(read_table(spark, base_dir, "entity_messages"))


def entity_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = timed_records(read_table(spark, base_dir, "entity_messages"))
    start = floor_div(F.col("event_ms"), 1000) * F.lit(1000)
    agg = recs.groupBy(F.col("key").alias("name"), start.alias("start_ms")).agg(
        F.count(F.lit(1)).alias("count"), F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"))
    return agg.select("name", ms_to_ts(F.col("start_ms")).alias("window_start"),
                      ms_to_ts(F.col("start_ms") + F.lit(1000)).alias("window_end"),
                      "count", "first_ms", "last_ms", (F.col("start_ms") + F.lit(999)).alias("window_last_ms"))


def routed(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    return route_lateness(timed_records(msgs), messages=msgs)


def late_event_router(spark: SparkSession, base_dir: str) -> DataFrame:
    return routed(spark, base_dir).select(*ROUTER_COLUMNS)


def late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    return routed(spark, base_dir).filter(F.col("status") == L.TOO_LATE).select(*SIDE_COLUMNS)


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "entity_messages")
    traced = L.with_watermark_before(timed_records(msgs), "event_ms", ARRIVAL, LATE_DELAY_MS,
                                     stats_from=msgs.select("timestamp"))
    return traced.select("partition", "offset", "key", "event_ms", "max_ms", "watermark_before")


def summarise_lateness(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "window_start", "window_end").agg(
        F.count_if(F.col("status") == L.ON_TIME).alias("on_time"),
        F.count_if(F.col("status") == L.LATE_ACCEPTED).alias("late_accepted"),
        F.count_if(F.col("status") == L.TOO_LATE).alias("too_late"),
        F.coalesce(F.sum(F.when(F.col("status") != L.TOO_LATE, F.col("value").cast("long"))), F.lit(0))
        .alias("accepted_sum"))


def lateness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarise_lateness(routed(spark, base_dir))


def threshold_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.fire_panes(routed(spark, base_dir), "key", "value", ARRIVAL, ["partition", "offset"], PANE_THRESHOLD)


def run_entity_decode_job(spark: SparkSession, base_dir: str, output: str, quarantine: str) -> None:
    """Write decoded entities to ``output`` and undecodable messages, raw bytes kept, to ``quarantine``."""
    msgs = read_table(spark, base_dir, "entity_messages")
    decoded(msgs).filter(F.col("is_valid")).select("topic", "partition", "offset", *ENTITY_FIELDS) \
        .write.parquet(output)
    quarantined(msgs).write.parquet(quarantine)


def run_late_event_router_job(spark: SparkSession, base_dir: str, main_output: str, side_output: str) -> None:
    """Write accepted records with their labels, and apart from them the late side output."""
    rows = routed(spark, base_dir).select(*ROUTER_COLUMNS).persist()
    rows.filter(F.col("status") != L.TOO_LATE).write.parquet(main_output)
    rows.filter(F.col("status") == L.TOO_LATE).select(*SIDE_COLUMNS).write.parquet(side_output)
    rows.unpersist()
