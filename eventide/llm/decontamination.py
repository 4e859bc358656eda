"""Benchmark text inside documents, found by Wu-Manber search over words.

The test strings are windows of consecutive words of the benchmark items. A
shift table over pairs of words tells how far the search can jump without
missing a window; where it can't jump, the pair selects the few windows that
end with it, and a direct comparison decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import prepare

#: Benchmark text searched for in one pass. A larger benchmark takes more passes.
PASS_BYTES = 2 << 20

# Digits, lower-case letters and all bytes of non-ASCII characters make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds windows of one length, each naming the items that hold it."""

    def __init__(self, length: int):
        self.length = length
        self.pair = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = {}

    def add(self, window: tuple, item) -> None:
        for end in range(self.pair, self.length + 1):
            pair, left = window[end - self.pair:end], self.length - end
            self.shifts[pair] = min(left, self.shifts.get(pair, left))
        self.ending.setdefault(window[-self.pair:], {}).setdefault(window, set()).add(item)

    def find(self, words: list[bytes], spans: list[list[int]], items: set) -> None:
        """Add the [start, end) of each occurrence and the items it comes from."""
        length, pair, shifts = self.length, self.pair, self.shifts
        furthest, at, n = length - pair + 1, length, len(words)
        while at <= n:
            last = tuple(words[at - pair:at])
            jump = shifts.get(last, furthest)
            if jump:
                at += jump
                continue
            found = self.ending[last].get(tuple(words[at - length:at]))
            if found is not None:
                items |= found
                if spans and spans[-1][0] <= at - length <= spans[-1][1]:
                    spans[-1][1] = at
                else:
                    spans.append([at - length, at])
            at += 1


def build_searches(items: list[tuple[int | None, str | None]], window: int) -> list[WindowSearch]:
    """One search for full windows and one for each length of shorter items."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            searches.setdefault(length, WindowSearch(length)).add(words[start:start + length], item)
    return list(searches.values())


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def _search(items, window: int):
    @F.pandas_udf("n_words long, spans array<array<int>>, items array<long>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        searches = build_searches(items.value, window)
        for texts, earlier_spans, earlier_items in batches:
            rows = []
            for text, spans, named in zip(texts, earlier_spans, earlier_items, strict=True):
                words = words_of(text)
                spans, named = [list(map(int, s)) for s in spans], set(named)
                for one in searches:
                    found: list[list[int]] = []
                    one.find(words, found, named)
                    spans += found
                rows.append((len(words), merge_spans(spans), sorted(i for i in named if i is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])
    return search


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20,
                        text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text") -> DataFrame:
    """Mark every document word that lies in an occurrence of a benchmark window.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Adds to every row of ``docs``: ``n_words``, ``n_hit``, ``spans``
    (hit words as [start, end) positions, merged), ``items`` (ids of items with
    an occurring window, ascending) and ``contaminated``: at least one in
    ``share`` words is hit. Columns with these names are replaced.

    Null and empty texts have no words, on either side. An item with a null id
    marks words but isn't named. Repeated rows get equal results. All of the
    benchmark is searched for: it is read in passes of bounded size, and each
    sends its own items to the executors.
    """
    spark = prepare(docs.sparkSession)
    tests = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    plain = docs.drop("n_words", "n_hit", "spans", "items", "contaminated")
    found = plain.withColumn("_found", F.expr(
        "named_struct('n_words', 0L, 'spans', cast(array() as array<array<int>>), 'items', cast(array() as array<bigint>))"))
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        items = spark.sparkContext.broadcast([tuple(row) for row in part])
        found = found.withColumn("_found", _search(items, window)(F.col(text_col), "_found.spans", "_found.items"))
    hit = F.aggregate("_found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return (found.withColumn("n_hit", hit)
            .select(*[F.col(f"`{c}`") for c in plain.columns], "_found.n_words", "n_hit", "_found.spans", "_found.items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))
