"""Sliding-window counts come from spans of windows with equal counts, not from a row per record and window."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators.windows import (
    count_slots, cut_spans, expand_windows, merge_slots, top_n_of_frequent_first, top_n_per_window, with_open_range)


def _spans(spark, rows):
    df = spark.createDataFrame(rows, "item long, at long")
    return merge_slots(count_slots(df, ["item"], {"n": F.count("*")}, "at", 12, 1), ["item"], ["n"])


def test_a_record_stays_one_row_until_windows_are_listed(spark):
    assert [tuple(r) for r in _spans(spark, [(7, 100)]).collect()] == [(7, 89, 100, 1)]
    both = {tuple(r) for r in _spans(spark, [(7, 100), (7, 104), (None, 100)]).collect()}
    assert both == {(7, 89, 92, 1), (7, 93, 100, 2), (7, 101, 104, 1), (None, 89, 100, 1)}


def test_counts_and_leaders_equal_a_count_in_every_window(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(12), rng.randrange(-20, 40)) for _ in range(300)]
    expected = Counter((at - back, item) for item, at in rows for back in range(12))
    spans = _spans(spark, rows)
    got = {(r.window_start_ms, r.item): r.n for r in expand_windows(spans, 12, 1).collect()}
    assert got == expected
    leaders = {}
    for (start, item), n in expected.items():
        leaders.setdefault(start, []).append((-n, item))
    wanted = {(start, rank, item, -n) for start, all_items in leaders.items()
              for rank, (n, item) in enumerate(sorted(all_items)[:3], start=1)}
    for form in (spans, cut_spans(spans, 4)):
        top = top_n_per_window(form, [], [F.col("n").desc(), F.col("item").asc()], 3, 12, 1)
        assert {(r.window_start_ms, r.rank, r.item, r.n) for r in top.collect()} == wanted


def test_open_windows_follow_from_first_arrivals_without_sorting_records(spark):
    rng = random.Random(8)
    rows = [(n // 50, n % 50, 3 * (n // 10) + rng.randrange(-30, 30)) for n in range(400)]
    expected, latest = set(), -1000
    for file, row, at in rows:
        first = max((at - 12) // 5, (latest - 12) // 5) + 1
        if first <= at // 5:
            expected.add((file, row, first, at // 5))
        latest = max(latest, at)
    df = spark.createDataFrame(rows, "file long, row long, at long")
    got = with_open_range(df, df, ["file", "row"], "at", 12, 5)
    assert {(r.file, r.row, r.first_window, r.last_window) for r in got.collect()} == expected
    numbered = df.selectExpr("file * 50 + row AS seq", "at")
    got = with_open_range(numbered, numbered, ["seq"], "at", 12, 5)
    assert {(r.seq // 50, r.seq % 50, r.first_window, r.last_window) for r in got.collect()} == expected


def test_leaders_are_right_whether_or_not_they_are_common(spark):
    rng = random.Random(3)
    # Items 0 and 1 are common, but not at all times; a null item counts like any other.
    rows = [(g, rng.choice([0, 0, 0, 1, 1, *range(2, 9), None]) if at < 60 else rng.randrange(2, 9), at)
            for g in "ab" for at in range(100) for _ in range(5)]
    ranged = spark.createDataFrame(rows, "kind string, item long, at long").selectExpr(
        "kind", "item", "at - 3 AS first_window", "at AS last_window")
    counts = Counter((g, at - back, item) for g, item, at in rows for back in range(4))
    by_window = {}
    for (g, start, item), n in counts.items():
        by_window.setdefault((g, start), []).append((-n, item is not None, item or 0))
    wanted = {(g, start, rank, item if known else None, -n) for (g, start), found in by_window.items()
              for rank, (n, known, item) in enumerate(sorted(found)[:2], start=1)}
    for frequent in (1, 4, 100):
        top = top_n_of_frequent_first(ranged, ["kind"], "item", "n", 2, 4, 1, frequent=frequent)
        assert {(r.kind, r.window_start_ms, r.rank, r.item, r.n) for r in top.collect()} == wanted
