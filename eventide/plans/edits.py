"""Edit-feed jobs: net bytes changed per editor in tumbling processing-time
windows, and the top editors of each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import running_aggregates
from eventide.operators.ranking import top_n
from eventide.operators.windows import floor_div, ms_to_ts, ts_to_ms
from eventide.sources.tables import read_table

# Edit-volume window: 60 seconds, tumbling.
EDIT_WINDOW_MS = 60_000


def edit_volume(edits: DataFrame, time_col: str = "ingest_ts", size_ms: int = EDIT_WINDOW_MS) -> DataFrame:
    """Per window and user (null is one user): byte_sum folded from 0 and edit count."""
    start_ms = floor_div(ts_to_ms(F.col(time_col)), size_ms) * F.lit(size_ms)
    agg = edits.groupBy(start_ms.alias("start_ms"), "user").agg(
        F.coalesce(F.sum(F.col("byte_diff").cast("long")), F.lit(0)).alias("byte_sum"),
        F.count(F.lit(1)).alias("edits"))
    return agg.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                      ms_to_ts(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                      "user", F.col("byte_sum").cast("long"), "edits")


def rank_editors(volume: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(volume.filter(F.col("user").isNotNull()), ["window_start"],
                   [F.col("byte_sum").desc(), F.col("edits").desc(), F.col("user").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "user", "byte_sum", "edits")


def edit_volume_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return edit_volume(read_table(spark, base_dir, "page_edits"))


def top_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_editors(edit_volume_per_user(spark, base_dir))


def with_processing_clock(edits: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add ``processed_at``: what the clock showed as the job read each edit.

    A micro-batch reads the edits that arrived up to its ``read_until`` and
    that none before it read; the last one reads the rest. As the clock never
    goes back, an edit's clock is the smallest of all micro-batches that could
    have read it.
    """
    back = -F.unix_micros(F.col("ingest_ts"))
    feed = edits.select("user", "byte_diff", "edit_id", back.alias("back"), F.lit(None).cast("timestamp").alias("clock_ts"))
    clock = triggers.select((-F.unix_micros("read_until")).alias("back"), F.col("trigger_id").alias("edit_id"), "clock_ts")
    both = feed.withColumn("is_edit", F.lit(True)).unionByName(
        clock.withColumn("is_edit", F.lit(False)), allowMissingColumns=True)
    read = running_aggregates(both, [], ["back", "is_edit", "edit_id"], {"processed_at": ("min", "clock_ts")})
    last = triggers.agg(F.max("clock_ts")).first()[0]
    return read.where("is_edit").withColumn("processed_at", F.coalesce("processed_at", F.lit(last)))


def edit_volume_live_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edit volume in windows of the clock at processing, as recorded per micro-batch.

    After a standstill the backlog falls into the windows in which it was
    read. The form keyed on arrival time is `edit_volume_per_user`.
    """
    edits = with_processing_clock(read_table(spark, base_dir, "page_edits"), read_table(spark, base_dir, "edit_triggers"))
    return edit_volume(edits, time_col="processed_at")
