"""URL allow and block rules in a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the
corpus that the first one wrongly contains, the third the listed keys that the
second wrongly contains, and so on until nothing is wrong. As every key that a
corpus URL can ask for took part, the answers are exact, and judging a URL
needs no join. Everything is a DataFrame expression.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import materialize, prepare

#: Bits per key, and the most bits of one filter; a fuller filter adds levels.
KEY_BITS = 10
FILTER_BITS = 1 << 25
_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter:
    """Bits of a set of strings, tested by expressions."""

    def __init__(self, keys: DataFrame, count: int, level: int, key_bits: int):
        self.level = level
        self.size = min(FILTER_BITS, max(64, 64 * math.ceil(count * key_bits / 64)))
        self.hashes = max(1, round(math.log(2) * self.size / count))
        bit = F.explode(F.array(*[self._place(F.col("key"), i) for i in range(min(self.hashes, 12))]))
        rows = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).collect())
        words = [0] * (self.size // 64)
        for word, bits in rows:
            words[word] = bits
        self.words = F.from_json(F.lit(json.dumps(words)), "array<bigint>")

    def _place(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.size))

    def contains(self, key: Column) -> Column:
        found = F.lit(True)
        for i in range(min(self.hashes, 12)):
            place = self._place(key, i)
            word = F.get(self.words, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (columns named key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame, key_bits: int = KEY_BITS):
        self.levels: list[BloomFilter] = []
        listed = materialize(listed.select("key").distinct())
        inside, outside = listed, universe.select("key")
        while count := inside.count():
            level = BloomFilter(inside, count, len(self.levels), key_bits)
            wrong = outside.where(level.contains(F.col("key")))
            if not self.levels:
                wrong = wrong.distinct().join(listed, "key", "left_anti")
            self.levels.append(level)
            inside, outside = materialize(wrong), inside

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.contains(key) & ~found
        return found


def _host_and_path(url: Column) -> tuple[Column, Column]:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _ASCII_UPPER, _ASCII_LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit, the longest first; of equally long ones, the longest host."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fits, lambda n: F.struct(
        (-F.length(h) - n).alias("size"), (-F.length(h)).alias("host"), F.concat(h, F.substring(path, F.lit(1), n)).alias("key")))))
    return F.transform(F.sort_array(keys), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url",
               key_bits: int = KEY_BITS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns rule (a host and the beginning of a path, such as
    ``example.com/en/``) and verdict (allow or block). A rule fits its host and
    all subdomains if the URL's path begins with the rule's. The longest one
    wins; without one, ``rule`` is null and the verdict is ``default``. A rule
    that is both allowed and blocked blocks. Null rules are ignored.

    A null URL, or one without ``://``, has an empty host and path. Repeated
    rows get equal answers. Columns with the added names are replaced.
    """
    prepare(pages.sparkSession)
    plain = pages.drop("host", "path", "rule", "verdict")
    host, path = _host_and_path(F.col(url_col))
    rules = rules.where("rule is not null").select(
        F.concat(F.translate(F.substring_index("rule", "/", 1), _ASCII_UPPER, _ASCII_LOWER),
                 F.regexp_extract("rule", "^[^/]*(/.*)?$", 1)).alias("key"), "verdict")
    paths = rules.select(F.length(F.regexp_extract("key", "^[^/]*(/.*)?$", 1)).alias("n")).distinct()
    lengths = sorted(row.n for row in paths.collect())
    urls = pages.select(F.explode(_keys(host, path, lengths)).alias("key"))
    listed = FilterCascade(rules, urls, key_bits)
    blocked = FilterCascade(rules.where("verdict = 'block'"), rules, key_bits)
    judged = plain.withColumns({"host": host, "path": path}).withColumn(
        "rule", F.get(F.filter(_keys(F.col("host"), F.col("path"), lengths), listed.contains), F.lit(0)))
    return judged.withColumn("verdict", F.when(F.col("rule").isNull(), default)
                             .when(blocked.contains(F.col("rule")), "block").otherwise("allow"))
