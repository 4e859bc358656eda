"""Top-N per group.

``row_number() <= n`` over a window partitioned by the group is planned by
Spark as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so each map task forwards at most ``n`` rows per group: a group
with millions of candidates never travels whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``; number them from 1.

    ``order`` must be a total order within a group (add a tie-breaker) so the
    result does not depend on partitioning.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
