"""The bucketed running aggregates equal a plain sorted scan, whatever the buckets."""

from __future__ import annotations

import random

import pytest

from eventide.operators.ordering import ARRIVAL_BUCKET, running_aggregates


def brute(rows, inclusive):
    out = {}
    state = {}
    for seq, key, v in sorted(rows):
        s = state.setdefault(key, {"n": 0, "sum": None, "max": None, "min": None})
        before = dict(s)
        s["n"] += 1
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["min"] = v if s["min"] is None else min(s["min"], v)
        pick = s if inclusive else before
        out[seq] = (pick["n"], pick["sum"], pick["max"], pick["min"])
    return out


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_running_aggregates_match_scan(spark, inclusive, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    # A hot key, a null key and sparse, bursty arrival numbers.
    seqs = rnd.sample(range(10**12), 400)
    rows = [(s, rnd.choice(["hot"] * 6 + ["b", "c", None]), rnd.choice([None, *range(-5, 20)])) for s in seqs]
    df = spark.createDataFrame(rows, "seq long, key string, v int")
    got = running_aggregates(df, ["key"], ["seq"],
                             {"n": ("count", None), "s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v")},
                             inclusive=inclusive, rows_per_bucket=rows_per_bucket)
    res = {r["seq"]: (r["n"], r["s"], r["mx"], r["mn"]) for r in got.collect()}
    assert res == brute(rows, inclusive)


def test_global_prefix_max_with_carried_value(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 9, 1, 9, 2])]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = running_aggregates(df, [], ["seq"], {"m": ("max", "v")}, inclusive=False, rows_per_bucket=2,
                             initial={"m": 7})
    assert [r["m"] for r in got.orderBy("seq").collect()] == [7, 7, 7, 9, 9, 9]


def test_a_gap_in_arrival_order_leaves_buckets_even(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, 1000000000000000, id) AS seq", "id AS v")
    got = running_aggregates(rows, [], ["seq"], {"n": ("count", None)}, rows_per_bucket=1000, keep_bucket=True)
    assert got.where("n != if(v = 0, 20000, v)").count() == 0
    sizes = [r["count"] for r in got.groupBy(ARRIVAL_BUCKET).count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 2000
