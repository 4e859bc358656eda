"""Approximate queries stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans.behavior import approx_hot_items, approx_unique_visitors, item_view_counts
from eventide.plans.text import approx_top_words, batch_word_count


def test_approx_hot_items_bounds(spark, sf0001):
    exact = {}
    for r in item_view_counts(spark, sf0001).collect():
        exact.setdefault(r["window_end"], {})[r["item_id"]] = r["view_count"]
    est = approx_hot_items(spark, sf0001).collect()
    assert {r["window_end"] for r in est} == set(exact)
    for w, counts in exact.items():
        t = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True) + [0, 0, 0, 0]
        c3, c4 = ranked[2], ranked[3]
        rows = [r for r in est if r["window_end"] == w]
        assert len(rows) == min(3, len(counts))
        assert len({r["item_id"] for r in rows}) == len(rows)
        for r in rows:
            assert abs(r["est_count"] - counts[r["item_id"]]) <= 0.01 * t
            assert counts[r["item_id"]] >= c3 - 0.02 * t
        returned = {r["item_id"] for r in rows}
        assert all(i in returned for i, c in counts.items() if c > c4 + 0.02 * t)


def test_approx_top_words_bounds(spark, odd):
    exact = {r["word"]: r["count"] for r in batch_word_count(spark, odd).collect() if r["word"] != ""}
    t = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True) + [0] * 101
    c100, c101 = ranked[99], ranked[100]
    est = approx_top_words(spark, odd).collect()
    assert len(est) == min(100, len(exact))
    for r in est:
        assert abs(r["est_count"] - exact[r["word"]]) <= 0.001 * t
        assert exact[r["word"]] >= c100 - 0.002 * t
    returned = {r["word"] for r in est}
    assert all(w in returned for w, c in exact.items() if c > c101 + 0.002 * t)


def test_approx_unique_visitors(spark, odd):
    from eventide.sources.tables import read_table

    views = read_table(spark, odd, "user_behavior").filter(F.col("behavior") == "pv")
    hour = (F.floor(F.col("ts_sec") / 3600) * 3600).alias("h")
    exact = {r["h"]: (r["u"], r["i"]) for r in views.groupBy(hour).agg(
        F.countDistinct("user_id").alias("u"), F.countDistinct("item_id").alias("i")).collect()}
    est = approx_unique_visitors(spark, odd).collect()
    assert len(est) == len(exact)
    errs = []
    for r in est:
        u, i = exact[int(r["window_start"].timestamp())]
        for e, x in ((r["visitors_est"], u), (r["items_est"], i)):
            errs.append(abs(e - x) / x)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
