"""The live leaderboard equals the batch form, and moves no more than it needs. All log lines are made up."""

from __future__ import annotations

from eventide.operators.windows import merge_slots
from eventide.plans.behavior import rank_hot_items
from eventide.schemas import USER_BEHAVIOR
from eventide.streaming import leaderboard


def test_slots_are_moved_once_and_only_needed_columns_read(spark, scratch, monkeypatch):
    plans, columns = [], []

    def watched_merge(*args):
        merged = merge_slots(*args)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    class WatchedStream(leaderboard.HotItemsStream):
        def process(self, batch, batch_id):
            columns.append(batch.columns)
            super().process(batch, batch_id)

    monkeypatch.setattr(leaderboard, "merge_slots", watched_merge)
    monkeypatch.setattr(leaderboard, "HotItemsStream", WatchedStream)

    def line(seq, item, behavior, at):  # no category
        known = {"seq": seq, "user_id": 1, "item_id": item, "behavior": behavior, "ts_sec": at}
        return tuple(known.get(field.name) for field in USER_BEHAVIOR)

    # Views of two items, one line without a behavior, one that closes windows, late views and a line that comes twice.
    first = [line(i, i % 2, "pv", 300 * i) for i in range(9)] + [line(9, 5, None, 10)]
    second = [line(10, 3, "buy", 5000), line(11, 1, "pv", 0), line(12, 1, "pv", 2000), *[line(13, 4, "pv", 4000)] * 2]
    for rows, last in ((first, False), (second, True)):
        spark.createDataFrame(rows, USER_BEHAVIOR).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        top = leaderboard.run_hot_items_stream(spark, *[f"{scratch}/{name}" for name in ("log", "top", "checkpoint", "state")], end_of_input=last)
    expected = rank_hot_items(spark.createDataFrame(first + second, USER_BEHAVIOR)).collect()
    assert len(expected) > 20 and sorted(top.collect()) == sorted(expected)
    assert [sorted(names) for names in columns] == [["behavior", "item_id", "seq", "ts_sec"]] * 2
    # Each slot becomes two rows only where its item's slots already are together.
    assert len(plans) == 2 and all(plan.index("Generate") < plan.index("Exchange") for plan in plans)
