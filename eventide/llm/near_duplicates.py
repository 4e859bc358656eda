"""Near-duplicate documents by circulant MinHash with exact confirmation.

1. Every text gives its set of word shingles, a circulant MinHash signature
   and band keys. Texts with the same words are represented by the smallest id.
2. In each bucket of a band, members are paired with the bucket's smallest
   member only. Pairs are confirmed on full shingle sets; links form components.
3. Buckets that still hold several components are searched in full, in
   blocks of bounded size, so that no link between two members is lost.

Work in steps 1 and 2 grows with the number of documents, however large a
group of copies is. Step 3 is needed only where look-alikes below the
threshold share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.session import materialize, prepare, release_memory
from eventide.llm.shingles import band_keys, overlap, shingle_set, signature, words_of

#: Coordinates per band, and the accepted chance to miss a pair at the threshold.
BAND_ROWS = 5
MISS_CHANCE = 1e-6
#: Ids of dropped documents that are broadcast, at most; more are joined by key.
BROADCAST_IDS = 500_000
#: Members of one bucket that are compared in one task.
BLOCK_MEMBERS = 512


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at ``threshold`` shares one almost surely."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-threshold ** BAND_ROWS))


def _similar(shared: int, a: int, b: int, percent: int) -> bool:
    return shared > 0 and 100 * shared >= percent * (a + b - shared)


def _sign(size: int, bands: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch["text"]:
                words = words_of(text)
                shingles = shingle_set(words, size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                signatures.append(signature(shingles, bands * BAND_ROWS))
            matrix = np.array(signatures, np.uint32).reshape(len(batch), bands * BAND_ROWS)
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": counts, "words_key": keys,
                "bands": list(band_keys(matrix, BAND_ROWS)),
                "sketch": [row.tobytes() for row in matrix.astype(np.uint8)],
            })
        release_memory()
    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, last, centre = [], None, None
            for i, (a, b) in enumerate(zip(batch["text_u"], batch["text_v"], strict=True)):
                if centre is None or a != last:
                    last, centre = a, shingle_set(words_of(a), size)
                other = shingle_set(words_of(b), size)
                if _similar(overlap(centre, other), len(centre), len(other), percent):
                    kept.append(i)
            yield batch.iloc[kept][["u", "v"]]
    return run


def _search_block(size: int, percent: int, length: int):
    """Links between members of different components of one pair of blocks."""
    # A pair at the threshold agrees in about this many coordinates; six
    # standard deviations below, it is surely no link.
    share = percent / 100
    least = length * share - 6 * math.sqrt(length * share * (1 - share)) - 1

    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates(["id", "text"]).reset_index(drop=True)
        group = dict(zip(members["id"], members["component"], strict=True))
        head = {c: c for c in group.values()}

        def find(c):
            while head[c] != c:
                head[c] = c = head[head[c]]
            return c

        sketches = np.frombuffer(b"".join(members["sketch"]), np.uint8).reshape(len(members), length)
        first, second = members["block"].min(), members["block"].max()
        left = np.flatnonzero(members["block"] == first)
        right = np.flatnonzero(members["block"] == second)
        ids, texts, component = members["id"], members["text"], members["component"].to_numpy()
        sets: dict[int, np.ndarray] = {}
        links = []
        for i in left:
            others = right[right > i] if first == second else right
            others = others[component[others] != component[i]]
            others = others[(sketches[others] == sketches[i]).sum(axis=1) >= least]
            for j in others:
                a, b = find(component[i]), find(component[j])
                if a == b:
                    continue
                for k in (i, j):
                    if k not in sets:
                        sets[k] = shingle_set(words_of(texts[k]), size)
                if _similar(overlap(sets[i], sets[j]), len(sets[i]), len(sets[j]), percent):
                    head[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard of ``percent``/100 or more.

    Returns one row per input row: ``id_col`` (long), ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true for the one document that stays of each group).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id stay, with a null ``component_id``, and join no group.
    An id names one text: equal repeated rows repeat the result. Other columns
    are ignored.
    """
    prepare(docs.sparkSession)
    bands = band_count(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInPandas(
        _sign(words, bands),
        "id long, n_shingles long, words_key binary, bands array<long>, sketch binary"))

    with_words = signed.where("id is not null and words_key is not null")
    same_words = with_words.groupBy("words_key").agg(F.min("id").alias("first"))
    firsts = with_words.join(same_words.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    places = firsts.select("id", F.posexplode("bands").alias("band", "bucket")).drop("band")
    crowded = (places.groupBy("bucket").agg(F.min("id").alias("u"), F.max("id").alias("last"),
                                            F.count("*").alias("members"))
               .where("u < last").drop("last"))
    placed = materialize(places.join(crowded, "bucket"))

    pairs = placed.where("id != u").select("u", F.col("id").alias("v")).distinct()
    linked = materialize(
        pairs.join(texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v")
        .join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u")
        .select("u", "v", "text_u", "text_v")
        .mapInPandas(_confirm(words, percent), "u long, v long"))
    component = connected_components(linked)

    rest = _links_between_components(placed, component, firsts, texts, words, percent, bands)
    component = connected_components(linked.unionByName(rest))

    of_words = (same_words.join(component, F.col("first") == F.col("node"), "left")
                .select("words_key", F.coalesce("component", "first").alias("component_id")))
    found = signed.select("id", "n_shingles", "words_key").join(of_words, "words_key", "left")
    whole = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", whole.alias("component_id"),
        F.coalesce(whole == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    Repeated rows of one id and text count as copies too. Documents without
    words and rows with a null id all stay.
    """
    judged = near_duplicates(docs, id_col, text_col, words, percent)
    judged = materialize(judged.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows")))
    left = _without(docs, id_col, judged.where("not kept"))
    repeated = judged.where("kept and rows > 1")
    if repeated.isEmpty():
        return left
    again = left.join(repeated.select("_id"), F.col(id_col) == F.col("_id"), "left_semi")
    return _without(left, id_col, repeated).unionByName(again.dropDuplicates([id_col, text_col]))


def _without(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    ids = ids.select("_id")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, F.col(id_col) == F.col("_id"), "left_anti")


def _links_between_components(placed, component, firsts, texts, words, percent, bands) -> DataFrame:
    """Search buckets of three or more members that no single component covers."""
    labelled = (placed.where("members > 2").select("bucket", "id", "members")
                .join(component.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a < b").select("bucket"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    members = (labelled.join(mixed, "bucket", "left_semi")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "id", "component", "block"))
    sketches = firsts.select("id", "sketch")
    return materialize(
        members.join(sketches, "id").join(texts, "id")
        .groupBy("bucket", "i", "j")
        .applyInPandas(_search_block(words, percent, bands * BAND_ROWS), "u long, v long").distinct())
