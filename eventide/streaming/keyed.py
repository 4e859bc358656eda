"""A table with one row per key that micro-batches keep current.

Rows lie in buckets by a hash of their key. A batch reads and rewrites only the
buckets of the keys it brings; a small index per batch names the newest folder
of every bucket. Reading the table means reading the folders of the newest
index, so a reader never sees half a batch, and a retried batch starts from the
same index as its first try.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming.state import VersionedTable, delete_folder, new_attempt

INDEX_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType())])
_BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], buckets: int = 256):
        """``buckets`` must stay the same for the life of the table."""
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root.rstrip("/"), schema, list(keys), buckets
        self.index = VersionedTable(spark, f"{self.root}/index", INDEX_SCHEMA)
        self._made: set[str] = set()
        self._replaced: list[set[str]] = []

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as the last finished batch left it."""
        return self._read([r.folder for r in self.index.latest().collect()])

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """What the buckets of the keys in ``rows`` held before a batch."""
        folders = {r.bucket: r.folder for r in self.index.latest_before(batch_id).collect()}
        return self._read([folders[b] for b in self._touched(rows) if b in folders])

    def merge(self, rows: DataFrame, batch_id: int, reduce_: Callable[[DataFrame], DataFrame]) -> int:
        """Bring in ``rows`` and return how many buckets they touched.

        ``reduce_`` turns stored and new rows together into one row per key.
        """
        before = {r.bucket: r.folder for r in self.index.latest_before(batch_id).collect()}
        after = dict(before)
        touched = self._touched(rows)
        if touched:
            stored = self._read([before[b] for b in touched if b in before])
            merged = reduce_(stored.unionByName(rows.select(self.schema.names))).select(self.schema.names)
            folder = new_attempt(f"{self.root}/rows/batch={batch_id}")
            # Large buckets are spread over several tasks, small ones share one.
            merged.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
            after |= {b: f"{folder}/{_BUCKET}={b}" for b in touched}
        self.index.save(self.spark.createDataFrame(list(after.items()), INDEX_SCHEMA), batch_id)
        self._forget(set(before.values()) - set(after.values()), {after[b] for b in touched})
        return len(touched)

    def _forget(self, replaced: set[str], made: set[str]) -> None:
        """Delete folders that this object wrote and that no kept index names any more."""
        self._replaced.append(replaced & self._made)
        self._made |= made
        while len(self._replaced) > self.index.keep:
            for folder in self._replaced.pop(0):
                delete_folder(self.spark, folder)
                self._made.discard(folder)
