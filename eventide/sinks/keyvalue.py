"""Mirror a DataFrame of (key, value) pairs into a key-value store.

The store is reached through a client made by a caller's factory inside each
task: ``factory()`` returns an object with ``upsert(pairs)``, ``delete(keys)``
and ``close()``. Writes go out in batches from every partition in parallel;
upserts and deletes are idempotent, so a rerun or a retried task leaves the
store as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def sync_key_values(entries: DataFrame, deletions: DataFrame, factory: Callable[[], object],
                    key: str = "kv_key", value: str = "kv_value", batch_size: int = 1000) -> None:
    def put(rows):
        client = factory()
        try:
            chunk = []
            for r in rows:
                chunk.append((r[key], r[value]))
                if len(chunk) >= batch_size:
                    client.upsert(chunk)
                    chunk = []
            if chunk:
                client.upsert(chunk)
        finally:
            client.close()

    def drop(rows):
        client = factory()
        try:
            chunk = []
            for r in rows:
                chunk.append(r[key])
                if len(chunk) >= batch_size:
                    client.delete(chunk)
                    chunk = []
            if chunk:
                client.delete(chunk)
        finally:
            client.close()

    entries.select(key, value).foreachPartition(put)
    deletions.select(key).foreachPartition(drop)
