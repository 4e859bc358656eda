"""Shopper jobs over the clickstream log: visits, abandoned carts, next items.

One shopper (a scraping bot, say) can hold a large part of the log. Each job
therefore first reduces a shopper's lines per slot of time; only the few
remaining rows of a shopper are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import floor_div
from eventide.sources.tables import read_table

SESSION_GAP_SEC = 30 * 60
CART_SEC = 24 * 60 * 60
STEP_SLOT_SEC = 60 * 60


def find_sessions(behavior: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Visits of each shopper: runs of lines at most ``gap_sec`` apart in event time.

    Lines in one aligned slot of ``gap_sec`` seconds always share a visit, so
    visits are chains of slots.
    """
    per_item = (behavior.groupBy("user_id", floor_div(F.col("ts_sec"), gap_sec).alias("slot"), "item_id")
                .agg(F.min("ts_sec").alias("first"), F.max("ts_sec").alias("last"), F.count("*").alias("events"),
                     F.count_if(F.col("behavior") == "pv").alias("views"),
                     F.count_if(F.col("behavior") == "buy").alias("buys")))
    slots = per_item.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(by_time)
    begins = slots.withColumn("begin", F.when(pause.isNull() | (pause > gap_sec), F.col("first")))
    visits = begins.select("user_id", "slot", F.last("begin", ignorenulls=True).over(by_time).alias("begin"))
    items = (per_item.join(visits, ["user_id", "slot"]).groupBy("user_id", "begin", "item_id")
             .agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("events", "views", "buys")]))
    sessions = items.groupBy("user_id", "begin").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.count("*").alias("items"),
        F.sum("views").alias("views"), F.sum("buys").alias("buys"))
    return sessions.select("user_id", F.timestamp_seconds("begin").alias("session_start"),
                           F.timestamp_seconds("last").alias("session_end"), "events", "items", "views", "buys")


def find_abandoned_carts(behavior: DataFrame, wait_sec: int = CART_SEC) -> DataFrame:
    """Items whose latest cart entry was not followed by a purchase within ``wait_sec``.

    Entries whose time isn't over by the log's largest event time are left out.
    """
    carts = behavior.where("behavior = 'cart'").groupBy("user_id", "item_id").agg(F.max("ts_sec").alias("carted"))
    log_end = behavior.agg(F.max("ts_sec")).first()[0]
    due = carts.where(F.col("carted") + wait_sec < F.lit(log_end))
    bought = (behavior.where("behavior = 'buy'")
              .select(F.col("user_id").alias("buyer"), F.col("item_id").alias("bought"), F.col("ts_sec").alias("at")).distinct())
    settled = ((F.col("user_id") == F.col("buyer")) & (F.col("item_id") == F.col("bought"))
               & F.col("at").between(F.col("carted"), F.col("carted") + wait_sec))
    return due.join(bought, settled, "left_anti").select(
        "user_id", "item_id", F.timestamp_seconds("carted").alias("carted_at"))


def suggest_next_items(behavior: DataFrame, n: int = 3) -> DataFrame:
    """For each item the ``n`` items most often viewed right after it by the same shopper."""
    views = behavior.where("behavior = 'pv'").select(
        "user_id", "item_id", F.struct("ts_sec", "seq").alias("at"), floor_div(F.col("ts_sec"), STEP_SLOT_SEC).alias("slot"))
    within = views.select("item_id", F.lead("item_id").over(
        Window.partitionBy("user_id", "slot").orderBy("at")).alias("next_item_id"))
    # The last view of a slot is followed by the first of the shopper's next slot.
    ends = views.groupBy("user_id", "slot").agg(
        F.min_by("item_id", "at").alias("first"), F.max_by("item_id", "at").alias("item_id"))
    across = ends.select("item_id", F.lead("first").over(
        Window.partitionBy("user_id").orderBy("slot")).alias("next_item_id"))
    steps = (within.unionByName(across).where("item_id != next_item_id")
             .groupBy("item_id", "next_item_id").agg(F.count("*").alias("steps")))
    ranked = top_n(steps, ["item_id"], [F.col("steps").desc(), F.col("next_item_id").asc()], n)
    return ranked.select("item_id", "rank", "next_item_id", "steps")


def shopping_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_sessions(read_table(spark, base_dir, "user_behavior"))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_abandoned_carts(read_table(spark, base_dir, "user_behavior"))


def next_item_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggest_next_items(read_table(spark, base_dir, "user_behavior"))


def count_funnel(behavior: DataFrame) -> DataFrame:
    """Per item: shoppers who viewed it, then put it in the cart, then bought it.

    A step counts from the earliest time at which the one before it was done;
    equal times count as after.
    """
    pair = ["user_id", "item_id"]
    reached = behavior.where("behavior = 'pv'").groupBy(*pair).agg(F.min("ts_sec").alias("since"))
    steps = [reached]
    for step in ("cart", "buy"):
        done = behavior.where(F.col("behavior") == step).select(*pair, "ts_sec").distinct()
        reached = done.join(reached, pair).where("ts_sec >= since").groupBy(*pair).agg(F.min("ts_sec").alias("since"))
        steps.append(reached)
    names = ["viewers", "carters", "buyers"]
    flags = [step.select("item_id", *[F.lit(int(name == own)).alias(name) for name in names]) for own, step in zip(names, steps, strict=True)]
    return flags[0].unionByName(flags[1]).unionByName(flags[2]).groupBy("item_id").agg(*[F.sum(name).alias(name) for name in names])


def count_returns(behavior: DataFrame) -> DataFrame:
    """Shoppers of each first day who were active again a number of days later."""
    day = F.date_from_unix_date(floor_div(F.col("ts_sec"), 86_400).cast("int"))
    active = behavior.select("user_id", day.alias("day")).distinct()
    # A shopper has one row per active day here, however many lines they left.
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("shoppers"))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_funnel(read_table(spark, base_dir, "user_behavior"))


def shopper_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_returns(read_table(spark, base_dir, "user_behavior"))
