"""Connected components of a large edge list by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both if large else edges
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    if large:
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v) with the smallest node it reaches.

    Each step aggregates per node before joining, so a node with very many
    edges is never gathered in one task. Self loops, repeated edges and either
    direction are fine; nulls are ignored. Returns (node, component), one row
    per node that has an edge to another node.
    """
    edges = (edges.where("u is not null and v is not null and u != v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges, before = materialize(edges), None
    while True:
        # Equal sums mean that the edges are stars already and stay as they are.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        edges = materialize(_star(_star(edges, large=True), large=False))
