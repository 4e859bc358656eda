"""Word counts over landed text lines: batch, sliding processing-time windows,
per-window trending words and an approximate overall top list.

Token counts aggregate partially in every task before the shuffle, so a
word that makes up a large share of the text costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.tokens import ASCII_WHITESPACE, SPACE, java_split
from eventide.operators.ranking import top_n
from eventide.operators.sketches import heavy_hitters
from eventide.operators.windows import counted_windows, ts_to_ms, with_window_bounds
from eventide.sources.tables import read_table

# Sliding word-count defaults: 5-second windows sliding by 1 second.
WORD_WINDOW_MS = 5000
WORD_SLIDE_MS = 1000


def tokenize(lines: DataFrame, separator: str = SPACE) -> DataFrame:
    """One row per token: ``line_id``, ``pos`` (from 0) and ``token``."""
    return lines.select("line_id", F.posexplode(java_split(F.col("value"), separator)).alias("pos", "token")) \
        .select("line_id", F.col("pos").cast("int"), "token")


def count_words(lines: DataFrame, separator: str = SPACE) -> DataFrame:
    words = lines.select(F.explode(java_split(F.col("value"), separator)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_words_sliding(lines: DataFrame, size_ms: int = WORD_WINDOW_MS,
                        slide_ms: int = WORD_SLIDE_MS) -> DataFrame:
    """Word counts per sliding processing-time window on ``ingest_ts``."""
    words = lines.select(ts_to_ms(F.col("ingest_ts")).alias("ingest_ms"),
                         F.explode(java_split(F.col("value"), ASCII_WHITESPACE)).alias("word"))
    win = counted_windows(words, "ingest_ms", size_ms, slide_ms)
    counts = win.groupBy("window_start_ms", "window_end_ms", "word").agg(F.count(F.lit(1)).alias("count"))
    return with_window_bounds(counts).select("window_start", "window_end", "word", "count")


def rank_trending_words(counts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(counts.filter(F.col("word") != ""), ["window_start"],
                   [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "word", "count")


def estimate_top_words(lines: DataFrame, n: int = 100, counters: int = 2000) -> DataFrame:
    """Approximate ``n`` most frequent non-empty words with bounded memory.

    Estimates are within ``T / (counters + 1)`` of the exact count, ``T`` the
    number of non-empty tokens; the final cut is a top-``n`` report.
    """
    words = (lines.select(F.explode(java_split(F.col("value"), SPACE)).alias("word"))
             .filter(F.col("word") != ""))
    est = heavy_hitters(words, [], "word", counters)
    return (est.orderBy(F.col("est_count").desc(), F.col("word").asc()).limit(n)
            .select("word", F.col("est_count").cast("long")))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each text line split at single spaces, with positions."""
    return tokenize(read_table(spark, base_dir, "text_lines"))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_words(read_table(spark, base_dir, "text_lines"))


def sliding_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_words_sliding(read_table(spark, base_dir, "text_lines"))


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_trending_words(sliding_word_count(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_top_words(read_table(spark, base_dir, "text_lines"))
