"""Agent-table jobs: mirror parent links into a key-value store, resolve each
agent's root, and size each agent's subtree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.tree import resolve_roots, subtree_sizes
from eventide.sources.tables import read_table

# Key prefix of the mirrored parent links: agent:tree:<id> -> parent id.
KEY_PREFIX = "agent:tree:"


def parent_entries(agents: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Desired store content: one entry per agent with a parent, values as stored.

    Ids are unique in the table, so each key is written once; were they not,
    the caller's sink keeps the last write per key.
    """
    return agents.filter(F.col("parent_id").isNotNull()).select(
        F.concat(F.lit(prefix), F.col("id")).alias("kv_key"), F.col("parent_id").alias("kv_value"))


def parent_deletions(agents: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Keys to delete: agents whose parent is null (roots)."""
    return agents.filter(F.col("parent_id").isNull()).select(
        F.concat(F.lit(prefix), F.col("id")).alias("kv_key"))


def parent_map_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    return parent_entries(read_table(spark, base_dir, "agents"))


def agent_tree_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_roots(read_table(spark, base_dir, "agents"))


def agent_subtree_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return subtree_sizes(read_table(spark, base_dir, "agents"))


def entry_changes(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keys that must be added, changed or removed to turn ``stored`` into ``wanted``.

    Both hold kv_key and kv_value. Returns kv_key, change, old_value and
    new_value; values are compared exactly, and equal ones give no row.
    """
    old = stored.select("kv_key", F.col("kv_value").alias("old_value"))
    new = wanted.select("kv_key", F.col("kv_value").alias("new_value"))
    change = (F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed"))
    return (old.join(new, "kv_key", "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("kv_key", change.alias("change"), "old_value", "new_value"))


def run_parent_map_sync(spark: SparkSession, url: str, table: str, factory, properties: dict | None = None,
                        **partitioning) -> None:
    """Mirror the agent table of a relational database into a key-value store.

    Reads only ``id`` and ``parent_id`` (split over executors when
    ``partitioning`` options of `read_jdbc` are given), upserts one key per
    agent with a parent and deletes the keys of roots. Upserts and deletes are
    idempotent, so a rerun leaves the store unchanged.
    """
    from eventide.sinks.keyvalue import sync_key_values
    from eventide.sources.jdbc import read_jdbc

    agents = read_jdbc(spark, url, table, ["id", "parent_id"], properties=properties, **partitioning)
    sync_key_values(parent_entries(agents), parent_deletions(agents), factory)
