"""Keep a key-value copy of the agent table up to date by refreshing it on a timer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.agents import entry_changes, parent_entries
from eventide.session import configure_session
from eventide.sinks.keyvalue import sync_key_values
from eventide.streaming.state import VersionedTable, read_output, write_batch

ENTRY_SCHEMA = T.StructType([T.StructField("kv_key", T.StringType()), T.StructField("kv_value", T.StringType())])
CHANGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("kv_key", "change", "old_value", "new_value")])


class AgentMapMirror:
    """Writes to the store only what changed since the last refresh, and reports it.

    The entries that the store holds are also kept as a table in ``state_dir``,
    so a refresh compares two tables and never reads the store. A refresh that
    fails half-way is repeated from the same table; writing an entry twice
    changes nothing.
    """

    def __init__(self, spark: SparkSession, read_agents: Callable[[], DataFrame], factory: Callable[[], object],
                 state_dir: str, report: str):
        self.spark, self.read_agents, self.factory, self.report = configure_session(spark), read_agents, factory, report
        self.entries = VersionedTable(spark, f"{state_dir.rstrip('/')}/entries", ENTRY_SCHEMA)

    def refresh(self) -> DataFrame:
        """Read the agent table anew, bring the store up to date and return the changes."""
        number = self.entries.newest() + 1
        wanted = parent_entries(self.read_agents()).persist()
        changes = entry_changes(self.entries.latest(), wanted).persist()
        try:
            kept = changes.where("change != 'removed'").select("kv_key", F.col("new_value").alias("kv_value"))
            sync_key_values(kept, changes.where("change = 'removed'"), self.factory)
            path = write_batch(changes, self.report, number)
            self.entries.save(wanted, number)
        finally:
            changes.unpersist()
            wanted.unpersist()
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(path)

    def reported(self) -> DataFrame:
        """What all refreshes changed."""
        return read_output(self.spark, self.report, CHANGE_SCHEMA)

    def start(self, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
        """Refresh on a timer until the returned query is stopped."""
        ticks = self.spark.readStream.format("rate").load()
        return (ticks.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every)
                .foreachBatch(lambda _, __: self.refresh() and None).start())
