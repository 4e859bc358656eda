"""Clickstream jobs: sliding-window item counts, leaderboards and their kin.

The log arrives out of order. The leaderboard job stamps event time with an
*ascending* watermark (1 ms behind the largest event time seen over every
behaviour), so a record is dropped from any window that had already closed
when it arrived: a window closes once some earlier-arriving line has an event
time at or after its end. The leaderboards and window counts compare each
line's place in the log with the first arrivals per 5 minutes of event time,
so lines are neither moved nor sorted for it.

Plan shape for the leaderboard: scan -> first arrivals per slide (a small
broadcast) -> count per item and range of open windows, common items first
and the others only where they could still rank -> shuffle by item -> running
sums over the ranges' ends -> top-N per span of windows -> expand into windows
-> shuffle by window -> top-N.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import format_millis
from eventide.operators.ordering import running_aggregates
from eventide.operators.ranking import top_n
from eventide.operators.sketches import heavy_hitters
from eventide.operators.windows import (
    counted_windows, cut_spans, expand_windows, floor_div, merge_slots, ms_to_ts, top_n_of_frequent_first,
    top_n_per_window, with_open_range, with_window_bounds)
from eventide.sources.tables import read_table

# Leaderboard defaults: 60-minute windows sliding by 5 minutes, top 3.
WINDOW_MS = 60 * 60 * 1000
SLIDE_MS = 5 * 60 * 1000
TOP_N = 3
# The four well-formed behaviours: page view, add to cart, favourite, buy.
BEHAVIORS = ("pv", "cart", "fav", "buy")


def with_arrival_watermark(behavior: DataFrame, order=("seq",)) -> DataFrame:
    """Add ``event_ms`` and ``prev_max_ms``, the largest event time of earlier lines.

    Every line counts towards ``prev_max_ms`` whatever its behaviour, as the
    watermark in the source job advances on every record. ``order`` names
    the columns giving arrival order.
    """
    df = behavior.withColumn("event_ms", F.col("ts_sec") * F.lit(1000))
    return running_aggregates(df, [], list(order), {"prev_max_ms": ("max", "event_ms")}, inclusive=False)


def open_windows(arrivals: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Expand each line into the sliding windows that were still open when it arrived."""
    return counted_windows(arrivals, "event_ms", size_ms, slide_ms, closed_before_ms="prev_max_ms")


def counted_lines(behavior: DataFrame, behaviors, keys: list[str], size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  order=("seq",)) -> DataFrame:
    """Lines that count, with the range of windows still open when each one arrived.

    Lines whose behaviour is one of ``behaviors`` count; lines without a category do not if it is one of the keys.
    Every line closes windows whatever its behaviour.
    """
    arrivals = behavior.withColumn("event_ms", F.col("ts_sec") * F.lit(1000))
    lines = arrivals.filter(F.col("behavior").isin(list(behaviors)))
    if "category_id" in keys:
        lines = lines.filter(F.col("category_id").isNotNull())
    fields = dict.fromkeys([*order, "event_ms", "behavior", *keys])
    return with_open_range(lines.select(*fields), arrivals, order, "event_ms", size_ms, slide_ms)


def count_open_spans(behavior: DataFrame, behaviors, keys: list[str], counts: dict, size_ms: int = WINDOW_MS,
                     slide_ms: int = SLIDE_MS, order=("seq",)) -> DataFrame:
    """Counts per ``keys`` and span of windows that share them, each line in the windows still open when it arrived."""
    lines = counted_lines(behavior, behaviors, keys, size_ms, slide_ms, order)
    slots = lines.groupBy("first_window", "last_window", *keys).agg(*[c.alias(name) for name, c in counts.items()])
    return merge_slots(slots, keys, list(counts))


def count_item_windows(behavior: DataFrame, behaviors=("pv",), size_ms: int = WINDOW_MS,
                       slide_ms: int = SLIDE_MS, order=("seq",)) -> DataFrame:
    """Counted rows per (window, item) for lines whose behaviour is one of ``behaviors``."""
    spans = count_open_spans(behavior, behaviors, ["item_id"], {"view_count": F.count("*")}, size_ms, slide_ms, order)
    counts = with_window_bounds(expand_windows(spans, size_ms, slide_ms))
    return counts.select("window_start", "window_end", "item_id", "view_count")


def rank_hot_items(behavior: DataFrame, n: int = TOP_N, order=("seq",)) -> DataFrame:
    """Top ``n`` items by counted views per window, ties by item id."""
    views = counted_lines(behavior, ["pv"], ["item_id"], order=order)
    ranked = top_n_of_frequent_first(views, [], "item_id", "view_count", n, WINDOW_MS, SLIDE_MS)
    return ranked.select("window_start", "window_end", "rank", "item_id", "view_count")


def render_report(top: DataFrame) -> DataFrame:
    """One text block per window listing its ranked items, labelled from No0."""
    rule = "=" * 36
    line = F.concat(F.lit("No"), (F.col("rank") - 1).cast("string"), F.lit(":  商品ID="),
                    F.col("item_id").cast("string"), F.lit("  浏览量="),
                    F.col("view_count").cast("string"), F.lit("\n"))
    per_window = (top.groupBy("window_end")
                  .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("rows")))
    body = F.array_join(F.transform("rows", lambda r: r["line"]), "")
    stamp = format_millis(ms_to_ts(F.unix_millis("window_end") - 1))
    report = F.concat(F.lit(rule + "\n时间: "), stamp, F.lit("\n"), body, F.lit(rule + "\n\n"))
    return per_window.select("window_end", report.alias("report"))


def rank_categories(behavior: DataFrame, n: int = TOP_N) -> DataFrame:
    spans = count_open_spans(behavior, ["pv"], ["category_id"], {"view_count": F.count("*")})
    ranked = top_n_per_window(spans, [], [F.col("view_count").desc(), F.col("category_id").asc()], n,
                              WINDOW_MS, SLIDE_MS)
    return ranked.select("window_start", "window_end", "rank", "category_id", "view_count")


def rank_items_per_category(behavior: DataFrame, n: int = TOP_N) -> DataFrame:
    spans = count_open_spans(behavior, ["pv"], ["category_id", "item_id"], {"view_count": F.count("*")})
    # Few items of a category share a whole span; many share a piece of one.
    ranked = top_n_per_window(cut_spans(spans, 4), ["category_id"],
                              [F.col("view_count").desc(), F.col("item_id").asc()], n, WINDOW_MS, SLIDE_MS)
    return ranked.select("window_start", "window_end", "category_id", "rank", "item_id", "view_count")


def rank_items_by_behavior(behavior: DataFrame, n: int = TOP_N) -> DataFrame:
    lines = counted_lines(behavior, BEHAVIORS, ["behavior", "item_id"])
    ranked = top_n_of_frequent_first(lines, ["behavior"], "item_id", "event_count", n, WINDOW_MS, SLIDE_MS)
    return ranked.select("behavior", "window_start", "window_end", "rank", "item_id", "event_count")


def count_item_behaviors(behavior: DataFrame) -> DataFrame:
    spans = count_open_spans(behavior, BEHAVIORS, ["item_id"], {b: F.count_if(F.col("behavior") == b) for b in BEHAVIORS})
    return (with_window_bounds(expand_windows(spans, WINDOW_MS, SLIDE_MS))
            .select("window_start", "window_end", "item_id", *BEHAVIORS))


def find_order_violations(behavior: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Lines whose event time is behind the largest event time of earlier lines."""
    lines = with_arrival_watermark(behavior.select("seq", "ts_sec", "item_id", "behavior"))
    late = lines.filter(F.col("event_ms") < F.col("prev_max_ms"))
    first_idx = floor_div(F.col("event_ms") - F.lit(size_ms), slide_ms) + 1
    closed_idx = floor_div(F.col("prev_max_ms") - F.lit(size_ms), slide_ms)
    per_line = size_ms // slide_ms
    dropped = F.least(F.greatest(closed_idx - first_idx + 1, F.lit(0)), F.lit(per_line))
    return late.select(
        "seq", "item_id", "behavior", "event_ms", "prev_max_ms",
        (F.col("prev_max_ms") - F.col("event_ms")).alias("lag_ms"),
        dropped.cast("int").alias("windows_dropped"))


def event_time_columns(behavior: DataFrame) -> DataFrame:
    ms = F.col("ts_sec") * F.lit(1000)
    ts = ms_to_ts(ms)
    return behavior.select("seq", ms.alias("event_ms"), ts.alias("event_ts"),
                           format_millis(ts).alias("event_text"))


def running_user_activity(behavior: DataFrame) -> DataFrame:
    df = running_aggregates(behavior.select("seq", "user_id", "ts_sec"), ["user_id"], ["seq"],
                            {"running_count": ("count", None), "running_max_ts": ("max", "ts_sec")})
    return df.select("seq", "user_id", F.col("running_count").cast("long"),
                     F.col("running_max_ts").cast("long"))


def estimate_unique_visitors(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct viewers and items per event-time hour."""
    views = behavior.filter(F.col("behavior") == "pv").select("user_id", "item_id", "ts_sec")
    hour_ms = 3600 * 1000
    start_ms = floor_div(F.col("ts_sec") * F.lit(1000), hour_ms) * F.lit(hour_ms)
    per_hour = views.groupBy(start_ms.alias("start_ms")).agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors_est"),
        F.approx_count_distinct("item_id", rsd).alias("items_est"))
    return per_hour.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                           ms_to_ts(F.col("start_ms") + F.lit(hour_ms)).alias("window_end"),
                           F.col("visitors_est").cast("long"), F.col("items_est").cast("long"))


def estimate_hot_items(behavior: DataFrame, n: int = TOP_N, counters: int = 200) -> DataFrame:
    """Approximate top items per window from bounded per-window summaries.

    Each window keeps ``counters`` Misra-Gries counters per task, so memory
    and shuffle do not grow with the catalogue; estimates are within
    ``T / (counters + 1)`` of the exact counted views.
    """
    lines = with_arrival_watermark(behavior.select("seq", "ts_sec", "item_id", "behavior"))
    views = open_windows(lines.filter(F.col("behavior") == "pv"))
    est = heavy_hitters(views, ["window_start_ms", "window_end_ms"], "item_id", counters)
    ranked = top_n(with_window_bounds(est), ["window_end"],
                   [F.col("est_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "item_id",
                         F.col("est_count").cast("long"))


def run_hot_items_job(spark: SparkSession, csv_path: str, output: str, quarantine: str) -> DataFrame:
    """The leaderboard job over a headerless CSV log, as the source job runs it.

    Reads the log with the fixed field order, sets malformed lines aside in
    ``quarantine``, takes arrival order from the files' order and line
    positions, and writes the ranked rows to ``output`` (parquet).
    """
    from eventide.sources.csv import parse_behavior_csv, read_behavior_csv

    # The quarantine reads the lines once and ranking several times.
    lines = parse_behavior_csv(spark, csv_path, with_arrival=True).persist(StorageLevel.DISK_ONLY)
    rows, bad = read_behavior_csv(spark, csv_path, with_arrival=True, parsed=lines)
    bad.write.parquet(quarantine)
    top = rank_hot_items(rows, order=("arrival_byte", "arrival_row"))
    top.write.parquet(output)
    lines.unpersist()
    return spark.read.parquet(output)


# Query entry points: each reads the landed clickstream under ``base_dir``.

def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 viewed items per 60-minute window sliding by 5 minutes."""
    return rank_hot_items(read_table(spark, base_dir, "user_behavior"))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return render_report(hot_items(spark, base_dir))


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_item_windows(read_table(spark, base_dir, "user_behavior"))


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_categories(read_table(spark, base_dir, "user_behavior"))


def hot_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_items_per_category(read_table(spark, base_dir, "user_behavior"))


def hot_items_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_items_by_behavior(read_table(spark, base_dir, "user_behavior"))


def item_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_item_behaviors(read_table(spark, base_dir, "user_behavior"))


def behavior_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_order_violations(read_table(spark, base_dir, "user_behavior"))


def behavior_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_time_columns(read_table(spark, base_dir, "user_behavior"))


def user_running_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_user_activity(read_table(spark, base_dir, "user_behavior"))


def approx_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_unique_visitors(read_table(spark, base_dir, "user_behavior"))


def approx_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_hot_items(read_table(spark, base_dir, "user_behavior"))
