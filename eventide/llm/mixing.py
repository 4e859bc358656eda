"""Mix sources to target weights, spread over output shards.

A source's documents form one stream in the order of a hash, cut into blocks.
A source whose target is larger than itself is streamed again. A splitting
tree deals each source's exact number of blocks out to the shards: every node
splits its blocks between its halves by a multivariate hypergeometric draw, so
shards get as many blocks each, with the sources mixed as in a random deal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.session import prepare

BLOCK_WORDS = 1 << 14
SHARD_BLOCKS = 1 << 10
#: Documents of a source that one task orders, about.
_TASK_DOCS = 20_000


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight; what exceeds ``most`` times a source is dealt out again."""
    left, found = share * sum(sizes), [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            found[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


class SplittingTree:
    """Which shard gets a block, for exact numbers of blocks per source."""

    def __init__(self, blocks: Sequence[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = np.array(blocks, np.int64), shards, seed
        self._left = lru_cache(100_000)(self._split)

    def _split(self, first: int, last: int, counts: bytes) -> np.ndarray:
        """Blocks of each source that the first half of shards [first, last) gets."""
        own = np.frombuffer(counts, np.int64)
        half = int(own.sum()) * ((last - first) // 2) // (last - first)
        return np.random.default_rng([self.seed, first, last]).multivariate_hypergeometric(own, half, method="marginals")

    def shard(self, source: int, block: int) -> int:
        first, last, own = 0, self.shards, self.blocks
        while last - first > 1:
            left, middle = self._left(first, last, own.tobytes()), first + (last - first) // 2
            if block < left[source]:
                last, own = middle, left
            else:
                first, own, block = middle, own - left, block - int(left[source])
        return first


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, seed: int = 7,
                whole: bool = False, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often, how far and for which shard each document is taken.

    Sources, by code point and null last, take ``weights`` in turn and share
    ``share`` times the words of all documents; none gets more than ``most``
    times its own. Adds to every row of ``docs``: ``size`` (words between ASCII
    white space), ``source_size``, ``target`` (both of its source) and
    ``draws``: an array of (shard, words), one for each time that the mix takes
    the first ``words`` words. Only one document per source is taken in part;
    with ``whole``, it is taken whole or not, whichever is nearer.

    Null and empty texts have size 0 and no draws. Null ids and repeated rows
    are dealt with like others. Columns with the added names are replaced. One
    row per source, with its size, comes to the driver.
    """
    prepare(docs.sparkSession)
    plain = docs.drop("size", "source_size", "target", "draws")
    sized = (plain.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
             # Documents without an id are told apart by their texts; only hashes of texts are moved.
             .withColumn("_place", F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col)), F.lit("order")))
             .withColumn("_text", F.xxhash64(text_col)))
    sources = (sized.groupBy(F.col(source_col).alias("s")).agg(F.sum("size"), F.count("*"))
               .orderBy(F.col("s").asc_nulls_last()).collect())
    sizes = [row[1] for row in sources]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    words = [round(a) for a in aims]
    blocks = [-(-n // BLOCK_WORDS) for n in words]
    shard_count, block_words = max(1, math.ceil(sum(blocks) / SHARD_BLOCKS)), BLOCK_WORDS

    # A source is cut by the leading bits of the hash, so that no task orders all of it.
    bits = max(0, math.ceil(math.log2(max([1, *(row[2] for row in sources)]) / _TASK_DOCS + 1)))
    table = docs.sparkSession.createDataFrame(
        [(i, row[0], sizes[i], aims[i], words[i]) for i, row in enumerate(sources)],
        f"_rank int, _source {dict(plain.dtypes)[source_col]}, source_size long, target double, _words long")
    known = sized.join(F.broadcast(table), F.col(source_col).eqNullSafe(F.col("_source")), "left").withColumn(
        "_part", F.shiftright("_place", 64 - bits) if bits else F.lit(0).cast("long"))
    totals = known.groupBy("_rank", "_part").agg(F.sum("size").alias("_all"))
    before = F.sum("_all").over(Window.partitionBy("_rank").orderBy("_part")) - F.col("_all")
    offsets = totals.select("_rank", "_part", before.alias("_before"))
    inside = Window.partitionBy("_rank", "_part").orderBy("_place", id_col, "_text").rowsBetween(Window.unboundedPreceding, 0)
    streamed = known.join(offsets, ["_rank", "_part"]).withColumn(
        "_start", F.col("_before") + F.sum("size").over(inside) - F.col("size"))

    times = F.floor(F.col("_words") / F.greatest(F.col("source_size"), F.lit(1))).cast("int")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_words") - times * F.col("source_size") - F.col("_start")))
    if whole:
        rest = F.when(2 * rest >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    lengths = F.filter(F.concat(F.array_repeat(F.col("size"), times), F.array(rest.cast("long"))), lambda n: n > 0)
    starts = F.transform(F.sequence(F.lit(0), times), lambda k: k * F.col("source_size") + F.col("_start"))

    @F.pandas_udf("array<int>")
    def shards(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tree = SplittingTree(blocks, shard_count, seed)
        for ranks, begins in batches:
            yield pd.Series([[tree.shard(r, min(int(s) // block_words, blocks[r] - 1)) for s in some] if blocks[r] else []
                             for r, some in zip(ranks, begins, strict=True)])

    return (streamed.withColumn("_lengths", lengths).withColumn("_shards", shards("_rank", starts))
            .withColumn("draws", F.zip_with("_lengths", F.slice("_shards", F.lit(1), F.size("_lengths")), lambda n, s: F.struct(s.alias("shard"), n.alias("words"))))
            .select(*[F.col(f"`{c}`") for c in plain.columns], "size", "source_size", "target", "draws"))


def write_order(mixed: DataFrame, seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """One row per draw, a shard's rows together and in random order."""
    drawn = mixed.select("*", F.posexplode("draws").alias("_time", "_draw")).withColumn("_shard", F.col("_draw.shard"))
    partitions = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (drawn.withColumn("_place", F.xxhash64(F.lit(seed), F.col(id_col), "_time"))
            .repartition(partitions, "_shard").sortWithinPartitions("_shard", "_place")
            .drop("_time", "_draw", "_shard", "_place", "size", "source_size", "target", "draws"))
