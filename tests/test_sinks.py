"""Sources and sinks: CSV round trip with quarantine, idempotent JDBC appends,
and a key-value mirror that a rerun leaves unchanged."""

from __future__ import annotations

import os
import sqlite3
import uuid

import pytest
from pyspark.errors import AnalysisException

from eventide.plans.agents import parent_deletions, parent_entries
from eventide.sinks.keyvalue import sync_key_values
from eventide.sources.csv import read_behavior_csv, write_behavior_csv


def test_csv_round_trip_and_quarantine(spark, scratch):
    # Made-up behaviour rows with blanks, an empty string, nulls and quotes.
    rows = [(1, 2, 3, "pv", 10), (1, 2, None, "", 11), (1, 2, 3, " pv ", 12), (1, 2, 3, None, 13),
            (4, 5, 6, 'say "hi", ok', 14), (7, 8, 9, "买", 15)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts_sec long")
    write_behavior_csv(df, f"{scratch}/csv")
    with open(f"{scratch}/csv/broken.csv", "w") as fh:
        fh.write("x,2,3,pv,1\n1,2\n")
    got, bad = read_behavior_csv(spark, f"{scratch}/csv")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert sorted(r["raw_line"] for r in bad.collect()) == ["1,2", "x,2,3,pv,1"]


def test_parent_map_sync_is_idempotent(spark, scratch):
    # Defined here so the tasks receive the class by value.
    class FileStore:
        """A key-value client over a local sqlite file, standing in for a store."""

        def __init__(self, path):
            self.conn = sqlite3.connect(path, timeout=60)
            self.conn.execute("CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v TEXT)")

        def upsert(self, pairs):
            self.conn.executemany("INSERT OR REPLACE INTO kv VALUES (?, ?)", pairs)
            self.conn.commit()

        def delete(self, keys):
            self.conn.executemany("DELETE FROM kv WHERE k = ?", [(k,) for k in keys])
            self.conn.commit()

        def close(self):
            self.conn.close()

    path = os.path.join(scratch, "kv.sqlite")
    agents = spark.createDataFrame([("1", None), ("2", "1"), ("3", " 1"), ("4", ""), ("5", "5"), ("6", "9")],
                                   "id string, parent_id string")
    pre = FileStore(path)
    pre.upsert([("agent:tree:1", "stale")])
    pre.close()
    for _ in range(2):
        sync_key_values(parent_entries(agents), parent_deletions(agents), lambda: FileStore(path))
        conn = sqlite3.connect(path)
        got = sorted(conn.execute("SELECT k, v FROM kv").fetchall())
        conn.close()
        assert got == [("agent:tree:2", "1"), ("agent:tree:3", " 1"), ("agent:tree:4", ""),
                       ("agent:tree:5", "5"), ("agent:tree:6", "9")]


def test_parent_map_sync_from_database(spark, scratch):
    from eventide.plans.agents import run_parent_map_sync

    # Defined here so the tasks receive the class by value.
    class FileStore:
        """A key-value client over a local sqlite file, standing in for a store."""

        def __init__(self, path):
            self.conn = sqlite3.connect(path, timeout=60)
            self.conn.execute("CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v TEXT)")

        def upsert(self, pairs):
            self.conn.executemany("INSERT OR REPLACE INTO kv VALUES (?, ?)", pairs)
            self.conn.commit()

        def delete(self, keys):
            self.conn.executemany("DELETE FROM kv WHERE k = ?", [(k,) for k in keys])
            self.conn.commit()

        def close(self):
            self.conn.close()

    url = f"jdbc:derby:memory:a{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    agents = spark.createDataFrame([("1", None), ("2", "1"), ("3", "2"), ("4", "x")], "id string, parent_id string")
    agents.write.jdbc(url, "AGENT", properties=props)
    path = os.path.join(scratch, "kv.sqlite")
    for _ in range(2):
        run_parent_map_sync(spark, url, "AGENT", lambda: FileStore(path), props)
    conn = sqlite3.connect(path)
    got = sorted(conn.execute("SELECT k, v FROM kv").fetchall())
    conn.close()
    assert got == [("agent:tree:2", "1"), ("agent:tree:3", "2"), ("agent:tree:4", "x")]


def test_decode_and_router_jobs_write_quarantine_and_side_output(spark, scratch, odd):
    from eventide.plans.entities import entity_decode, late_event_router, run_entity_decode_job, \
        run_late_event_router_job
    from eventide.plans.logins import login_decode, run_login_decode_job

    run_entity_decode_job(spark, odd, f"{scratch}/ent", f"{scratch}/ent_bad")
    dec = entity_decode(spark, odd)
    assert spark.read.parquet(f"{scratch}/ent").count() == dec.filter("is_valid").count()
    bad = spark.read.parquet(f"{scratch}/ent_bad")
    assert bad.count() == dec.filter("not is_valid").count() and "value" in bad.columns

    run_login_decode_job(spark, odd, f"{scratch}/log", f"{scratch}/log_bad")
    ld = login_decode(spark, odd)
    assert spark.read.parquet(f"{scratch}/log_bad").count() == ld.filter("not is_valid").count()

    run_late_event_router_job(spark, odd, f"{scratch}/main", f"{scratch}/side")
    rows = late_event_router(spark, odd)
    assert spark.read.parquet(f"{scratch}/main").count() == rows.filter("status != 'too_late'").count()
    assert spark.read.parquet(f"{scratch}/side").count() == rows.filter("status = 'too_late'").count()


def test_result_tables_are_written_once_or_shown(spark, tmp_path, capsys):
    from eventide.sinks.files import write_result

    rows, path = spark.range(3), str(tmp_path / "result")
    write_result(rows, path)
    assert spark.read.parquet(path).count() == 3
    with pytest.raises(AnalysisException):
        write_result(rows, path)
    write_result(rows, fmt="console")
    assert "id" in capsys.readouterr().out
