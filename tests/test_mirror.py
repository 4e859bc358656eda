"""Refreshes of the agent map write and report only what changed. All agents are made up."""

from __future__ import annotations

import sqlite3

from eventide.streaming.mirror import AgentMapMirror

SCHEMA = "id string, parent_id string"


def test_refreshes_follow_the_agent_table(spark, scratch):
    path = f"{scratch}/store.sqlite"

    # Defined here so the tasks receive the class by value.
    class Store:
        def __init__(self):
            self.conn = sqlite3.connect(path, timeout=60)
            self.conn.execute("CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v TEXT)")
            self.conn.execute("CREATE TABLE IF NOT EXISTS told (k TEXT)")

        def upsert(self, pairs):
            self.conn.executemany("INSERT OR REPLACE INTO kv VALUES (?, ?)", pairs)
            self.conn.executemany("INSERT INTO told VALUES (?)", [(k,) for k, _ in pairs])
            self.conn.commit()

        def delete(self, keys):
            self.conn.executemany("DELETE FROM kv WHERE k = ?", [(k,) for k in keys])
            self.conn.commit()

        def close(self):
            self.conn.close()

    def stored(query="SELECT k, v FROM kv ORDER BY k"):
        with sqlite3.connect(path) as conn:
            return conn.execute(query).fetchall()

    agents = [("1", None), ("2", "1"), ("3", " 1"), ("4", ""), ("5", "4")]
    mirror = AgentMapMirror(spark, lambda: spark.createDataFrame(agents, SCHEMA), Store, f"{scratch}/state", f"{scratch}/report")
    assert {r.change for r in mirror.refresh().collect()} == {"added"}
    assert stored() == [("agent:tree:2", "1"), ("agent:tree:3", " 1"), ("agent:tree:4", ""), ("agent:tree:5", "4")]
    assert mirror.refresh().count() == 0
    agents[:] = [("1", "2"), ("2", "1"), ("3", "1"), ("4", None), ("6", "1")]
    # A new object, as after a restart, goes on from the stored table.
    mirror = AgentMapMirror(spark, lambda: spark.createDataFrame(agents, SCHEMA), Store, f"{scratch}/state", f"{scratch}/report")
    assert sorted(map(tuple, mirror.refresh().collect())) == [
        ("agent:tree:1", "added", None, "2"), ("agent:tree:3", "changed", " 1", "1"), ("agent:tree:4", "removed", "", None),
        ("agent:tree:5", "removed", "4", None), ("agent:tree:6", "added", None, "1")]
    assert stored() == [("agent:tree:1", "2"), ("agent:tree:2", "1"), ("agent:tree:3", "1"), ("agent:tree:6", "1")]
    assert stored("SELECT count(*) FROM told WHERE k = 'agent:tree:2'") == [(1,)]
    assert mirror.reported().count() == 9


def test_live_refresh_reads_the_table_again(spark, scratch):
    class Silent:
        def upsert(self, pairs): pass
        def delete(self, keys): pass
        def close(self): pass

    readings = []
    mirror = AgentMapMirror(spark, lambda: readings.append(1) or spark.createDataFrame([("2", str(len(readings)))], SCHEMA),
                            Silent, f"{scratch}/state", f"{scratch}/report")
    query = mirror.start(f"{scratch}/checkpoint", every="1 second")
    try:
        while len(readings) < 3 and query.isActive:
            query.awaitTermination(1)
        assert query.exception() is None
    finally:
        query.stop()
    assert mirror.reported().count() >= 2
