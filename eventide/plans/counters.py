"""Counter-feed jobs: running sums per key, count-and-flush, and window counts
that are cumulative per key or across keys.

Everything ordered by arrival goes through `running_aggregates`, so a key
holding most of the feed is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import running_aggregates
from eventide.operators.windows import floor_div, ms_to_ts, ts_to_ms
from eventide.sources.tables import read_table

# Counting windows of the checkpointed counter jobs: 2 seconds, tumbling.
COUNT_WINDOW_MS = 2000


def rolling_sums(ticks: DataFrame) -> DataFrame:
    """Running sum of ``n`` per key, and the label of the key's first row."""
    run = running_aggregates(ticks.select("seq", "key", "n"), ["key"], ["seq"],
                             {"running_sum": ("sum", "n")})
    first = ticks.groupBy("key").agg(F.min_by("label", "seq").alias("first_label"))
    return (run.join(first, "key")
            .select("seq", "key", "n", F.col("running_sum").cast("long"), "first_label"))


def flush_counts(ticks: DataFrame, threshold: int = 1) -> DataFrame:
    """Per key, emit (count, sum) each time ``threshold`` rows have accumulated.

    The key's rows in arrival order form runs of ``threshold``; each full run
    is one emission, stamped with the ``seq`` of its last row. An unfinished
    run at the end emits nothing.
    """
    if threshold == 1:
        return ticks.select("key", F.col("seq").alias("last_seq"), F.lit(1).cast("long").alias("count"),
                            F.col("n").cast("long").alias("sum"))
    numbered = running_aggregates(ticks.select("seq", "key", "n"), ["key"], ["seq"],
                                  {"rn": ("count", None)})
    runs = numbered.withColumn("run", ((F.col("rn") - 1) / F.lit(threshold)).cast("long"))
    per_run = runs.groupBy("key", "run").agg(
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("count"),
        F.sum(F.col("n").cast("long")).alias("sum"))
    return per_run.filter(F.col("count") == threshold).select("key", "last_seq", "count", "sum")


def window_counts(ticks: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    start_ms = floor_div(ts_to_ms(F.col("ingest_ts")), size_ms) * F.lit(size_ms)
    return ticks.groupBy("key", start_ms.alias("start_ms")).agg(F.count(F.lit(1)).alias("window_count"))


def cumulative_counts(ticks: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Per key and window: the window's rows and the key's rows in all windows so far."""
    per_window = window_counts(ticks, size_ms)
    cum = running_aggregates(per_window, ["key"], ["start_ms"], {"cumulative_count": ("sum", "window_count")})
    return cum.select("key", ms_to_ts(F.col("start_ms")).alias("window_start"),
                      ms_to_ts(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                      "window_count", F.col("cumulative_count").cast("long"))


def counts_with_total(ticks: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Per key and window: the window's rows and the rows of every key so far."""
    per_window = window_counts(ticks, size_ms)
    totals = per_window.groupBy("start_ms").agg(F.sum("window_count").alias("rows"))
    running = running_aggregates(totals, [], ["start_ms"], {"running_total": ("sum", "rows")})
    return (per_window.join(running.select("start_ms", "running_total"), "start_ms")
            .select("key", ms_to_ts(F.col("start_ms")).alias("window_start"),
                    ms_to_ts(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                    "window_count", F.col("running_total").cast("long")))


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_sums(read_table(spark, base_dir, "counter_ticks"))


def count_and_flush(spark: SparkSession, base_dir: str) -> DataFrame:
    return flush_counts(read_table(spark, base_dir, "counter_ticks"), threshold=1)


def count_and_flush_every_3(spark: SparkSession, base_dir: str) -> DataFrame:
    return flush_counts(read_table(spark, base_dir, "counter_ticks"), threshold=3)


def cumulative_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_counts(read_table(spark, base_dir, "counter_ticks"))


def resumable_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_with_total(read_table(spark, base_dir, "counter_ticks"))
