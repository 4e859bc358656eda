"""Bounded-memory heavy-hitter estimates (Misra-Gries summaries).

A Misra-Gries summary with ``k`` counters underestimates every count by at
most ``T / (k + 1)`` where ``T`` is the number of counted items, and keeps
every item whose count is above that bound. Summaries are *mergeable*: add
the counters of two summaries and subtract the ``(k+1)``-th largest counter
from all of them; the bound still holds for the union (Agarwal et al.,
"Mergeable Summaries", 2012). An exact count table is a summary with no
error, which gives a vectorised update: count each Arrow batch exactly with
pandas and merge it into the running summary.

``heavy_hitters`` runs one summary per group inside each partition
(``mapInPandas``), so every task forwards at most ``k`` counters per group
whatever the number of distinct items, and a shuffle then adds the
partition summaries per (group, item). Adding summaries of disjoint inputs
keeps each estimate within ``[c - T/(k+1), c]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shrink(counts: pd.DataFrame, group: list[str], item: str, k: int) -> pd.DataFrame:
    """Subtract each group's (k+1)-th largest counter and keep the k largest, even at 0."""
    if counts.empty:
        return counts
    sizes = counts.groupby(group, sort=False, dropna=False)[item].transform("size")
    if (sizes <= k).all():
        return counts
    ranked = counts.sort_values(group + ["cnt"], ascending=[True] * len(group) + [False],
                                kind="mergesort")
    pos = ranked.groupby(group, sort=False, dropna=False).cumcount()
    cut = ranked.loc[pos == k, group + ["cnt"]].rename(columns={"cnt": "cut"})
    merged = ranked.merge(cut, on=group, how="left")
    merged["cnt"] = merged["cnt"] - merged["cut"].fillna(0).astype("int64")
    return merged.loc[pos.to_numpy() < k, group + [item, "cnt"]]


def heavy_hitters(df: DataFrame, group: Sequence[str], item: str, k: int,
                  buffer_rows: int = 500_000) -> DataFrame:
    """Estimated counts of the frequent ``item`` values per ``group``.

    Returns ``(*group, item, est_count)`` where each estimate is at most the
    true count and at most ``T/(k+1)`` below it (``T`` = rows of the group),
    and every item whose count exceeds ``T/(k+1)`` is present. Each task
    buffers up to ``buffer_rows`` input rows between merges, so its memory is
    bounded by the buffer plus ``k`` counters per group.
    """
    group = list(group)
    whole = not group
    if whole:
        # One summary for the whole input: use a constant group.
        df = df.withColumn("__eventide_all", F.lit(0))
        group = ["__eventide_all"]
    cols = group + [item]
    src = df.select(*cols)
    fields = [src.schema[c] for c in cols]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("cnt", T.LongType(), False)])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        pending: list[pd.DataFrame] = []
        held = 0

        def merge(summary, pending):
            chunk = pd.concat(pending, ignore_index=True)
            exact = chunk.groupby(cols, sort=False, dropna=False).size().rename("cnt").reset_index()
            both = exact if summary is None else pd.concat([summary, exact], ignore_index=True)
            both = both.groupby(cols, sort=False, dropna=False)["cnt"].sum().reset_index()
            return _shrink(both, group, item, k)

        for batch in batches:
            if batch.empty:
                continue
            pending.append(batch)
            held += len(batch)
            if held >= buffer_rows:
                summary = merge(summary, pending)
                pending, held = [], 0
        if pending:
            summary = merge(summary, pending)
        if summary is not None and not summary.empty:
            summary["cnt"] = summary["cnt"].astype("int64")
            yield summary[cols + ["cnt"]]

    partials = src.mapInPandas(summarise, out_schema)
    merged = partials.groupBy(*cols).agg(F.sum("cnt").alias("est_count"))
    return merged.drop("__eventide_all") if whole else merged
