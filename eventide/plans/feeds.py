"""How late the messages of each feed arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import running_aggregates
from eventide.operators.windows import ts_to_ms
from eventide.plans.entities import decoded
from eventide.plans.logins import decoded_logins
from eventide.sources.tables import read_table

PERCENTILES = (50, 95, 99)


def summarize_delays(arrivals: DataFrame) -> DataFrame:
    """Exact delay percentiles per feed and UTC day of arrival.

    ``arrivals`` holds ``feed``, ``arrived`` and ``event_ms`` (null where a
    message has no event time). The p-th percentile is the smallest delay that
    at least p percent of the timed messages don't exceed. Messages are first
    counted per delay, and the counts added up in pieces, so no task holds a
    feed's whole day.
    """
    delay = (ts_to_ms(F.col("arrived")) - F.col("event_ms")).alias("delay")
    counts = arrivals.groupBy("feed", F.to_date("arrived").alias("day"), delay).agg(F.count("*").alias("n"))
    days = counts.groupBy("feed", "day").agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("untimed"))
    timed = running_aggregates(counts.where("delay IS NOT NULL"), ["feed", "day"], ["delay"], {"up_to": ("sum", "n")})
    reached = lambda p: F.min(F.when(F.col("up_to") * 100 >= (F.col("messages") - F.col("untimed")) * p, F.col("delay")))
    # Days without timed messages keep their row.
    return days.join(timed.select("feed", "day", "delay", "up_to"), ["feed", "day"], "left").groupBy("feed", "day", "messages", "untimed").agg(
        *[reached(p).alias(f"p{p}_ms") for p in PERCENTILES], F.max("delay").alias("max_ms"))


def feed_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delays of the login queue, each entity topic and the edit feed, redeliveries included."""
    logins, entities, edits = (read_table(spark, base_dir, name) for name in ("login_messages", "entity_messages", "page_edits"))
    feeds = [
        decoded_logins(logins).select(F.lit("logins").alias("feed"), F.col("delivered_at").alias("arrived"), ts_to_ms(F.col("login_time")).alias("event_ms")),
        decoded(entities).select(F.col("topic").alias("feed"), F.col("timestamp").alias("arrived"),
                                 F.when(F.col("is_valid"), F.col("create_time")).alias("event_ms")),
        edits.select(F.lit("edits").alias("feed"), F.col("ingest_ts").alias("arrived"), ts_to_ms(F.col("event_ts")).alias("event_ms"))]
    return summarize_delays(reduce(DataFrame.unionByName, feeds))
