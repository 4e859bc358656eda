"""Running aggregates over arrival order that stay exact and scale out.

Many rules of the event jobs depend on what arrived *before* a record: the
largest event time seen so far (watermarks and the late-drop rule), a
running sum or count per key, and so on. The obvious Spark form is a window
function ordered by arrival with no partitioning, or partitioned by a key
that may hold a third of all rows. Both put an unbounded group into one task.

`running_aggregates` computes the same values in three bounded steps:

1. Arrival order (the first order column, a number or timestamp) is cut into
   *buckets* of about ``rows_per_bucket`` rows (by default sized from the row
   count: at least 50k rows and at most ``max_buckets`` buckets). The cuts are
   approximate quantiles, so gaps and bursts in the order column leave the
   buckets even; only rows that share one value stay together.
2. Each (key, bucket) is reduced to partial aggregates; a window over those
   partials gives, per key and bucket, the aggregate of all earlier buckets.
   That table has at most one row per key and bucket.
3. A window partitioned by (key, bucket) finishes the running value inside
   the bucket. A group there never exceeds one bucket, whatever the key skew.

The plan adapts to the data: the same job that finds the arrival bounds also
measures the largest key group. When every group has at most 2^20 rows, a
plain window partitioned by the keys is already bounded and the bucket tables
are skipped; only inputs with a larger group (a hot key, or the whole table
when there are no keys) pay for the three steps.

Only associative operations (sum, count, min, max) are offered; averages are
derived from sum and count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPS = ("sum", "count", "max", "min")
# Column holding a row's arrival bucket when a caller keeps it for reuse.
ARRIVAL_BUCKET = "arrival_bucket"


def _as_number(col: Column, dtype: str) -> Column:
    if dtype == "timestamp" or dtype == "timestamp_ntz":
        return F.unix_micros(col.cast("timestamp"))
    return col.cast("long")


def _partial(op: str, col: Column) -> Column:
    if op == "sum":
        return F.sum(col)
    if op == "count":
        return F.count(col)
    if op == "max":
        return F.max(col)
    return F.min(col)


def _combine(op: str, a: Column, b: Column) -> Column:
    """Combine two partial results where either may be null (empty)."""
    if op == "count":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if op == "sum":
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    if op == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def _cut_points(df: DataFrame, lead: Column, buckets: int) -> list[int]:
    """Increasing values of ``lead`` that cut the rows into about ``buckets`` equal parts."""
    if buckets < 2:
        return []
    shares = ",".join(str(i / buckets) for i in range(1, buckets))
    shares = F.split(F.lit(shares), ",").cast("array<double>")
    cuts = df.agg(F.percentile_approx(lead, shares, 4 * buckets)).first()[0]
    return sorted(set(cuts or []))


def _with_bucket(df: DataFrame, value: Column, cuts: list[int]) -> DataFrame:
    """Add ``ARRIVAL_BUCKET``, which rises with ``value`` from one range between ``cuts`` to the next.

    Values are compared as doubles, so neighbours too large to tell apart share a bucket. Nulls come first.
    """
    inner = sorted(set(map(float, cuts)))
    if not inner:
        return df.withColumn(ARRIVAL_BUCKET, F.lit(0).cast("long"))
    place = F.coalesce(value.cast("double"), F.lit(-math.inf))
    ranges = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="__eventide_place", outputCol=ARRIVAL_BUCKET)
    return (ranges.transform(df.withColumn("__eventide_place", place)).drop("__eventide_place")
            .withColumn(ARRIVAL_BUCKET, F.col(ARRIVAL_BUCKET).cast("long")))


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, str | None]],
    *,
    inclusive: bool = True,
    rows_per_bucket: int | None = None,
    max_buckets: int = 1 << 16,
    initial: Mapping[str, object] | None = None,
    bucket_col: str | None = None,
    keep_bucket: bool = False,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregate columns to ``df``.

    ``aggs`` maps an output column to ``(op, input column)`` with ``op`` in
    sum, count, max and min; ``count`` with input ``None`` counts rows. For
    each row the aggregate covers the rows of the same ``keys`` (compared
    null-safely; no keys means the whole table) that come before it in
    ``order``, and the row itself when ``inclusive``. ``order`` must be a
    unique ordering of the rows.

    ``initial`` holds values carried in from earlier input (only without
    keys); they are combined into every row's result. Used by streaming jobs
    that continue a running value across micro-batches.

    With ``keep_bucket`` the arrival bucket stays in the result as
    ``ARRIVAL_BUCKET``; a later call over the same rows (or a subset, in the
    same order) can pass it as ``bucket_col`` and skip cutting buckets again.

    ``stats_from`` is a cheaper superset of ``df`` (for example the raw table
    it was derived from) with the same first order column; buckets are then
    sized from it, which avoids running ``df``'s whole plan once more.
    """
    for out, (op, _) in aggs.items():
        if op not in _OPS:
            raise ValueError(f"unsupported running aggregate {op!r} for {out!r}")
    keys = list(keys)
    order = list(order)
    in_cols = {}
    for out, (op, col) in aggs.items():
        in_cols[out] = F.lit(1) if col is None else F.col(col)
    if bucket_col is not None:
        return _finish(df, keys, order, aggs, in_cols, bucket_col, inclusive, initial, keep_bucket)

    lead_type = dict(df.dtypes)[order[0]]
    lead_num = _as_number(F.col(order[0]), lead_type)

    sized = df if stats_from is None else stats_from
    if keys and stats_from is None:
        # One job gives the number of rows and the size of the largest key group.
        n, largest = sized.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    else:
        n = sized.count()
        largest = None if keys else n
    if not n:
        empty = df
        for out, (op, _) in aggs.items():
            empty = empty.withColumn(out, F.lit(None).cast("long"))
        return empty.withColumn(ARRIVAL_BUCKET, F.lit(0).cast("long")) if keep_bucket else empty

    # Largest group one task may sort in a plain keyed window.
    group_limit = rows_per_bucket or (1 << 20)
    if rows_per_bucket is None:
        # Enough buckets to spread the work over tasks, few enough that the
        # bucket tables stay small: at least 50k rows, at most max_buckets.
        rows_per_bucket = max(50_000, math.ceil(n / max_buckets))
    if largest is not None and (largest <= group_limit if keys else largest <= rows_per_bucket):
        # Every group fits in one task: a plain window partitioned by the keys
        # is bounded and needs no bucket tables. (Without keys the one group is
        # the whole input, so this only applies to inputs of one bucket.)
        work = df.withColumn(ARRIVAL_BUCKET, F.lit(0).cast("long"))
        return _finish(work, keys, order, aggs, in_cols, ARRIVAL_BUCKET, inclusive, initial, keep_bucket,
                       with_prior=False)
    cuts = _cut_points(sized, lead_num, min(max_buckets, math.ceil(n / rows_per_bucket)))
    work = _with_bucket(df, lead_num, cuts)
    return _finish(work, keys, order, aggs, in_cols, ARRIVAL_BUCKET, inclusive, initial, keep_bucket)


def _finish(work, keys, order, aggs, in_cols, bucket, inclusive, initial, keep_bucket, with_prior=True):
    tmp = "__eventide_"
    if not with_prior:
        frame_end = 0 if inclusive else -1
        w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        result = work
        for out, (op, _) in aggs.items():
            value = _partial(op, in_cols[out]).over(w)
            if op == "count":
                value = F.coalesce(value, F.lit(0))
            if initial is not None and out in initial and initial[out] is not None:
                value = _combine(op, value, F.lit(initial[out]))
            result = result.withColumn(out, value)
        return result if keep_bucket else result.drop(bucket)
    # Aggregates of all earlier buckets of the same key.
    partials = work.groupBy(*keys, bucket).agg(
        *[_partial(op, in_cols[out]).alias(out) for out, (op, _) in aggs.items()])
    prior_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base_names = {out: f"{tmp}base_{out}" for out in aggs}
    prior = partials.select(
        *keys, bucket,
        *[(F.sum(out) if op in ("sum", "count") else F.max(out) if op == "max" else F.min(out))
          .over(prior_w).alias(base_names[out]) for out, (op, _) in aggs.items()])

    if keys:
        # Null-safe join on the keys; the bucket keeps each join group bounded.
        # The prior side is renamed so the self-join is unambiguous.
        renamed = {c: f"{tmp}k{i}" for i, c in enumerate(keys)}
        prior_r = prior.select(*[F.col(c).alias(a) for c, a in renamed.items()],
                               F.col(bucket).alias(f"{tmp}pb"), *base_names.values())
        cond = F.col(bucket) == F.col(f"{tmp}pb")
        for c, a in renamed.items():
            cond = cond & F.col(c).eqNullSafe(F.col(a))
        joined = work.join(prior_r, cond, "left").drop(f"{tmp}pb", *renamed.values())
    else:
        # Without keys the prior table has one row per bucket: a bounded broadcast.
        joined = work.join(F.broadcast(prior), bucket, "left")

    frame_end = 0 if inclusive else -1
    inner_w = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    result = joined
    for out, (op, _) in aggs.items():
        inner = _partial(op, in_cols[out]).over(inner_w)
        value = _combine(op, F.col(base_names[out]), inner)
        if initial is not None and out in initial and initial[out] is not None:
            value = _combine(op, value, F.lit(initial[out]))
        result = result.withColumn(out, value)
    result = result.drop(*base_names.values())
    return result if keep_bucket else result.drop(bucket)
