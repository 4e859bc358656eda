"""Live top editors equal the batch ranking, however the feed is cut. All edits are made up."""

from __future__ import annotations

import datetime as dt
import random

from eventide.plans.edits import edit_volume, rank_editors
from eventide.schemas import PAGE_EDITS
from eventide.streaming.edits import run_edit_volume_stream


def test_equal_to_the_batch_ranking(spark, scratch):
    draws, rows = random.Random(6), []
    for i in range(200):
        stamp = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=3 * i)
        known = {"edit_id": i, "ingest_ts": stamp, "event_ts": stamp, "title": "t", "is_new": False, "is_minor": False, "is_bot": False,
                 "user": draws.choice(["a", "B", "é", "b", None]), "byte_diff": draws.choice([None, -3, 0, 5])}
        rows.append(tuple(known.get(field.name) for field in PAGE_EDITS))
    expected = sorted(map(tuple, rank_editors(edit_volume(spark.createDataFrame(rows, PAGE_EDITS))).collect()))
    start = 0
    for end in (1, 70, 75, 200):
        spark.createDataFrame(rows[start:end], PAGE_EDITS).write.mode("append").parquet(f"{scratch}/source")
        top = run_edit_volume_stream(spark, f"{scratch}/source", f"{scratch}/output", f"{scratch}/checkpoint", f"{scratch}/state",
                                     end_of_input=end == 200, top=True)
        start = end
    assert sorted(map(tuple, top.collect())) == expected and len(expected) == 30
