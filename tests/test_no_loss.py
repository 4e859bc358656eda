"""Malformed input is set aside, and nothing else is lost. All lines and messages are made up."""

from __future__ import annotations

import os

import pytest

from eventide.functions.codec import decode_entities, decode_logins
from eventide.operators.sketches import heavy_hitters
from eventide.plans import behavior
from eventide.sources.csv import file_starts, parse_behavior_csv, read_behavior_csv


def test_log_files_in_odd_places_keep_their_lines(spark, scratch):
    files = {"a b.csv": "1,2,3,pv,100", "c.csv": "4,5,6,buy,101\n4,5,abc,buy,101\n4,5,6,buy,101,9", "dt=1/d.csv": "7,8,9,pv,102"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/log/{name}"), exist_ok=True)
        with open(f"{scratch}/log/{name}", "w", encoding="utf-8") as out:
            out.write(text + "\n")
    rows, bad = read_behavior_csv(spark, f"{scratch}/log", with_arrival=True)
    assert [r.user_id for r in rows.orderBy("arrival_byte", "arrival_row").collect()] == [1, 4, 7]
    assert sorted(r.raw_line for r in bad.collect()) == ["4,5,6,buy,101,9", "4,5,abc,buy,101"]


def test_leaderboard_job_reads_its_log_once(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/log/later")
    # Made up: a repeated view, an item without a category, a malformed line, an empty file.
    files = {"a.csv": "1,2,3,pv,100\n1,2,3,pv,100\n4,5,,pv,101\n4,5,-,pv,9999\n", "b.csv": "", "later/c.csv": "7,5,9,buy,4000\n7,8,9,pv,0\n"}

    def write(change):
        for name, text in files.items():
            with open(f"{scratch}/log/{name}", "w", encoding="utf-8") as out:
                out.write(change(text))

    rank = behavior.rank_hot_items

    def rank_after_the_log_changed(rows, **options):
        write(lambda text: text.replace("pv", "xx"))
        return rank(rows, **options)

    write(str)
    plan = parse_behavior_csv(spark, f"{scratch}/log", with_arrival=True)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan  # lines stay where they were read
    monkeypatch.setattr(behavior, "rank_hot_items", rank_after_the_log_changed)
    top = behavior.run_hot_items_job(spark, f"{scratch}/log", f"{scratch}/top", f"{scratch}/bad")
    # The purchase at 4000 s closed the windows that end by then, before the view at 0 s arrived.
    first = [(r["rank"], r.item_id, r.view_count) for r in top.where("window_end = timestamp_seconds(300)").collect()]
    last = [(r["rank"], r.item_id, r.view_count) for r in top.where("window_end = timestamp_seconds(3600)").collect()]
    assert sorted(first) == sorted(last) == [(1, 2, 2), (2, 5, 1)]
    assert [r.raw_line for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["4,5,-,pv,9999"]


def test_flat_input_still_has_most_frequent_items(spark):
    flat = spark.range(5000).selectExpr("id", "0 as g")
    assert heavy_hitters(flat, ["g"], "id", 100).count() >= 100


@pytest.mark.parametrize("text,valid", [
    (b'{"id":1}', True), (b' {"id":"1"} ', True), (b"{'id':1}", False), (b'{"id":1} xyz', False), (b'{"id":1},{"id":2}', False),
    (b'{"id":NaN}', False), (b'[{"id":1}]', False), (b'{"id":1', False), (b'{"name":"\xff"}', False), (None, False)])
def test_only_json_objects_decode(spark, text, valid):
    messages = spark.createDataFrame([(bytearray(text) if text else None,)], "value binary")
    assert decode_entities(messages).first().is_valid == valid
    if text is None or b"\xff" not in text:
        assert decode_logins(messages.selectExpr("cast(value as string) as body")).first().is_valid == valid


def test_logs_of_many_large_files_keep_their_order():
    gigabytes = 1 << 37
    starts = file_starts({f"part-{i:07d}": gigabytes for i in reversed(range(600_000))})
    assert list(starts.values()) == [i * gigabytes for i in range(600_000)] and max(starts.values()) < 1 << 63
