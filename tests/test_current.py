"""Tables kept current by micro-batches: any cut, a retry and a restart end with the same rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from eventide.schemas import TOPIC_MESSAGES
from eventide.streaming.current import CurrentEntities

TOPIC = "entity-sync"


def message(offset: int, value: str | None):
    return (None, None if value is None else bytearray(value.encode()), TOPIC, offset % 2, offset,
            dt.datetime(2026, 1, 1) + dt.timedelta(seconds=offset // 3), 1)


def test_one_row_per_entity_for_any_batches(spark, scratch):
    draws = random.Random(3)
    values = [json.dumps({"id": draws.randrange(6), "name": str(i), "create_time": draws.choice([None, 1, 2, 3])}) for i in range(40)]
    rows = [message(i, value) for i, value in enumerate([*values, values[0], "{broken", None, '{"name":"no id"}'])]
    expected = {}
    for _, value, _, partition, offset, stamp, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if value and value != b"{broken":
            new = json.loads(value)
            old = expected.get(new.get("id", 0))
            if old is None or (new.get("create_time") or 0) > (old["create_time"] or 0):
                expected[new.get("id", 0)] = {"create_time": None, **new}
    for cuts in ([44], [1, 2, 30, 44]):
        table, quarantine = f"{scratch}/{len(cuts)}/table", f"{scratch}/{len(cuts)}/quarantine"
        start = 0
        for number, end in enumerate(cuts):
            batch = spark.createDataFrame(rows[start:end], TOPIC_MESSAGES)
            for _ in range(2):  # the second time as a retry after a restart
                job = CurrentEntities(spark, table, quarantine, buckets=4)
                job.process(batch, number)
            start = end
        assert {r.id: (r.name, r.create_time) for r in job.current().collect()} == {
            i: (e["name"], e["create_time"]) for i, e in expected.items()}
        assert job.current().count() == len(expected)


def test_a_batch_rewrites_only_its_buckets_and_tidies_up(spark, scratch):
    job = CurrentEntities(spark, f"{scratch}/table", f"{scratch}/quarantine", buckets=64)
    ids = lambda some: spark.createDataFrame([message(i, json.dumps({"id": i, "create_time": 1})) for i in some], TOPIC_MESSAGES)
    job.process(ids(range(100)), 0)
    before = {r.bucket: r.folder for r in job.table.index.latest().collect()}
    for number in range(1, 6):
        job.process(ids([7]), number)
    after = {r.bucket: r.folder for r in job.table.index.latest().collect()}
    assert sum(before[b] != after[b] for b in before) == 1 and job.current().count() == 100
    # Of bucket folders that were replaced, those that no kept index names are gone.
    left = [name for _, folders, _ in os.walk(f"{scratch}/table/rows") for name in folders if name.startswith("_bucket=")]
    assert len(left) <= len(before) + 3
