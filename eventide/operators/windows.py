"""Event-time and processing-time windows as column arithmetic.

Windows are half-open ``[start, start + size)`` with starts aligned to the
epoch in steps of ``slide``, the same rule as Spark's ``window()``. Working in
epoch milliseconds keeps the late-drop tests exact and lets one operator
assign only the windows a record still counts in, instead of assigning all of
them and filtering afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.session import checkpoint_root


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division that is also right for negative numbers."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def with_window_range(df: DataFrame, event_ms: str, size_ms: int, slide_ms: int,
                      closed_before_ms: str | None = None) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the windows each record counts in.

    Windows are numbered by start over ``slide_ms``. A record at ``event_ms``
    lies in those that start in ``(event_ms - size_ms, event_ms]``. When
    ``closed_before_ms`` names a column, windows whose end is at or before
    its value are already closed for this record and are left out; a null
    value closes nothing. Records without any open window are dropped.
    """
    ms = F.col(event_ms)
    first = floor_div(ms - F.lit(size_ms), slide_ms) + 1
    if closed_before_ms is not None:
        # Window ends grow with the start, so the open windows are a suffix.
        # greatest() ignores a null.
        first = F.greatest(first, floor_div(F.col(closed_before_ms) - F.lit(size_ms), slide_ms) + 1)
    ranged = df.withColumn("first_window", first).withColumn("last_window", floor_div(ms, slide_ms))
    return ranged.where("first_window <= last_window")


def expand_windows(ranged: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per window of each row's range, with ``window_start_ms`` and ``window_end_ms``."""
    start = F.explode(F.sequence("first_window", "last_window"))
    return (ranged.withColumn("window_start_ms", start)
            .withColumn("window_start_ms", F.col("window_start_ms") * F.lit(slide_ms))
            .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
            .drop("first_window", "last_window"))


def counted_windows(df: DataFrame, event_ms: str, size_ms: int, slide_ms: int,
                    closed_before_ms: str | None = None) -> DataFrame:
    """One row per (record, window) for every window the record still counts in."""
    return expand_windows(with_window_range(df, event_ms, size_ms, slide_ms, closed_before_ms), size_ms, slide_ms)


def with_open_range(records: DataFrame, arrivals: DataFrame, order: Sequence[str], event_ms: str, size_ms: int,
                    slide_ms: int) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the windows still open for each record when it arrived.

    A window closes once a row of ``arrivals`` has an event time at or after
    its end; ``order`` names the columns that give the order of arrival.
    ``records`` are some of these rows. Only the first arrival in each
    ``slide_ms`` of event time is compared, so no record is moved or sorted.
    """
    closes = floor_div(F.col(event_ms) - F.lit(size_ms), slide_ms)
    arrived = F.struct(*order) if len(order) > 1 else F.col(order[0])
    *lead, last = order
    # The last column's minimum comes first: plain numbers are aggregated faster than structs.
    first_arrivals = (arrivals.groupBy(closes.alias("_closes"), *lead).agg(F.min(last).alias(last))
                      .groupBy("_closes").agg(F.min(arrived).alias("_at")).where("_closes IS NOT NULL"))
    latest_first = Window.orderBy(F.col("_closes").desc())
    closed_at = F.min("_at").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = F.struct(F.col("_closes").alias("closed"), F.col("_at").alias("after"), F.lag("_at").over(latest_first).alias("until"))
    # From one closing to the next, records of the same event time have the same open windows.
    spells = (first_arrivals.withColumn("_at", closed_at).withColumn("_closing", closing)
              .withColumn("_spell", F.collect_list("_closing").over(latest_first.rowsBetween(size_ms // -slide_ms, 0)))
              .withColumn("_spell", F.explode("_spell"))
              .select(F.col("_closes").alias("_slot"), F.col("_spell.closed").alias("_closed"), F.col("_spell.until").alias("_until"),
                      F.when(F.col("_spell.closed") > F.col("_closes"), F.col("_spell.after")).alias("_after"))
              .where("_after IS NULL OR _until IS NULL OR _after < _until"))
    within = ((F.col("_after").isNull() | (F.col("_after") < arrived)) & (F.col("_until").isNull() | (arrived <= F.col("_until"))))
    ranged = (records.join(F.broadcast(spells), (closes == F.col("_slot")) & within)
              .withColumn("first_window", F.col("_closed") + 1).withColumn("last_window", floor_div(F.col(event_ms), slide_ms)))
    return ranged.where("first_window <= last_window").drop(*spells.columns)


def count_slots(df: DataFrame, keys: list[str], counts: dict[str, Column], event_ms: str, size_ms: int, slide_ms: int,
                closed_before_ms: str | None = None, within: str | None = None) -> DataFrame:
    """Counts per ``keys`` of the records that count in the same windows, ``first_window`` to ``last_window``.

    ``within`` may name a column by which ``df`` is already partitioned:
    records are then counted there only, without moving them.
    """
    ranged = with_window_range(df, event_ms, size_ms, slide_ms, closed_before_ms)
    return (ranged.groupBy(*([within] if within else []), "first_window", "last_window", *keys)
            .agg(*[c.alias(name) for name, c in counts.items()]))


def merge_slots(slots: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Totals of overlapping slots: one row per ``keys`` and span of successive windows with the same counts.

    Counts change only where a slot begins or ends, so running sums over these
    changes give them without a row per slot and window. Windows where all
    counts are 0 have no row.
    """
    begins = F.col("_sign") == 1
    changes = slots.withColumn("_sign", F.explode(F.array(F.lit(1), F.lit(-1)))).select(
        *keys, F.when(begins, F.col("first_window")).otherwise(F.col("last_window") + 1).alias("first_window"),
        *[(F.col(name) * F.col("_sign")).alias(name) for name in counts])
    in_order = Window.partitionBy(*keys).orderBy("first_window")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(*keys, "first_window", (F.lead("first_window").over(in_order) - 1).alias("last_window"),
                           *[F.sum(name).over(so_far).alias(name) for name in counts])
    # Of several changes at one window only the last one leads on to a later window.
    return spans.where("first_window <= last_window").where(" OR ".join(f"{name} > 0" for name in counts))


def cut_spans(spans: DataFrame, windows: int) -> DataFrame:
    """Cut spans wherever a window's number is a multiple of ``windows``."""
    first, last, piece = F.col("first_window"), F.col("last_window"), F.col("_piece")
    pieces = spans.withColumn("_piece", F.explode(F.sequence(floor_div(first, windows), floor_div(last, windows))))
    return (pieces.withColumn("first_window", F.greatest(first, piece * windows))
            .withColumn("last_window", F.least(last, piece * windows + (windows - 1))).drop("_piece"))


def top_n_per_window(spans: DataFrame, group: list[str], order: list[Column], n: int, size_ms: int,
                     slide_ms: int) -> DataFrame:
    """The first ``n`` rows by ``order`` of each ``group`` in every window, numbered in ``rank``.

    Rows with the same span compete in all its windows, so only the first
    ``n`` of them are expanded into windows.
    """
    leading = top_n(spans, [*group, "first_window", "last_window"], order, n).drop("rank")
    return top_n(with_window_bounds(expand_windows(leading, size_ms, slide_ms)), [*group, "window_end"], order, n)


def top_n_of_frequent_first(ranged: DataFrame, group: list[str], key: str, count: str, n: int, size_ms: int, slide_ms: int,
                            frequent: int = 4096) -> DataFrame:
    """The ``n`` most frequent values of ``key`` per ``group`` and window, ties to the smaller, with their ``count``.

    ``ranged`` has a row per record with its range of windows. The
    ``frequent`` most common values are ranked first. No other one has more
    records in a window than the next most common has in all, so the rest is
    counted only in windows where that could be enough to be among the
    first ``n``. There are few groups.
    """
    keys, order = [*group, key], [F.col(count).desc(), F.col(key).asc()]

    def leaders(records: DataFrame) -> DataFrame:
        slots = records.groupBy("first_window", "last_window", *keys).agg(F.count("*").alias(count))
        return top_n_per_window(merge_slots(slots, keys, [count]), group, order, n, size_ms, slide_ms)

    totals = ranged.groupBy(*keys).agg(F.count("*").alias("_total")).orderBy(F.col("_total").desc()).limit(frequent + 1)
    *common, most = totals.collect() or [None]
    if len(common) < frequent:
        return leaders(ranged)
    known = ranged.sparkSession.createDataFrame(common, totals.schema).select(*[F.col(name).alias(f"_{name}") for name in keys])
    is_known = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys]
    first = leaders(ranged.join(F.broadcast(known), is_known, "left_semi"))
    if checkpoint_root(ranged.sparkSession):
        first = first.checkpoint()  # used twice below

    # Runs of successive windows whose n-th place is out of reach for the rest.
    number = (F.col("window_start_ms") / slide_ms).cast("long")
    settled = first.where((F.col("rank") == n) & (F.col(count) > most["_total"])).select(*group, number.alias("first_window"))
    run = F.col("first_window") - F.row_number().over(Window.partitionBy(*group).orderBy("first_window"))
    settled = settled.withColumn("_run", run).withColumn("_settled_to", F.max("first_window").over(Window.partitionBy(*group, "_run")))
    rest = (ranged.join(F.broadcast(known), is_known, "left_anti")
            .join(F.broadcast(settled.drop("_run")), [*group, "first_window"], "left")
            .where("_settled_to IS NULL OR _settled_to < last_window"))
    return top_n(first.drop("rank").unionByName(leaders(rest).drop("rank")), [*group, "window_end"], order, n)


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Turn ``window_start_ms``/``window_end_ms`` into timestamp columns."""
    return (df.withColumn("window_start", ms_to_ts(F.col("window_start_ms")))
              .withColumn("window_end", ms_to_ts(F.col("window_end_ms"))))
