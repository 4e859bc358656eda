"""Document quality and toxicity, with evidence shared by site and path.

A logistic model judges each text on its own. Its judgements are averaged per
site and per path of a site; both averages shrink towards the level above, the
more so the fewer documents they rest on (empirical Bayes credibility). A
document's final odds are its own, moved by what its path makes likely.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.session import materialize, prepare, release_memory

#: Labelled documents that the text model is fitted on, at most.
SAMPLE_DOCS = 12_000
#: Site and path averages that are broadcast, at most; more are joined by key.
BROADCAST_ROWS = 100_000
FEATURES = 1 << 18
TARGETS = ("quality", "toxic")

_CACHED_WORDS = 200_000
_SYMBOLS = string.punctuation + "\u00bf\u00a1\u00ab\u00bb\u2013\u2014\u2026\u3002\u3001"
#: A feature counts if its share of positive documents is this many standard deviations off.
_TELLING = 4.5


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself, its beginnings, and the symbols around it."""
    core = word.strip(_SYMBOLS)
    found = ["w" + core] if core else []
    if len(core) > 4:
        found += ["p" + core[:4], "p" + core[:5]]
    if len(word) - len(core) > 1 or not core:
        found.append("s" + word.replace(core, "", 1)[:4])
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in found]


def layout_features(words: list[str], distinct: int) -> list[int]:
    """Hashed features of how much a text repeats its words."""
    if not words:
        return []
    again = sum(map(str.__eq__, words, words[1:])) / len(words)
    found = f"again{min(9, int(20 * again))}", f"rich{min(9, int(10 * distinct / len(words) ** 0.9))}"
    return [zlib.crc32(f.encode()) % FEATURES for f in found]


def text_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


@dataclass
class TextModel:
    """Feature weights and biases for each target, in log-odds."""

    weights: np.ndarray
    biases: np.ndarray

    def scorer(self):
        """A function from texts to their log-odds, which remembers what words weigh."""
        known: dict[str, complex] = {}
        pairs = (self.weights @ np.array([1, 1j])).tolist()  # both targets in one number
        bias = complex(*self.biases)

        def score(text: str | None) -> tuple[float, float]:
            words = text_words(text)
            distinct = set(words)
            if len(known) > _CACHED_WORDS:
                known.clear()
            for word in distinct.difference(known):
                known[word] = sum([pairs[f] for f in word_features(word)])
            total = sum(map(known.__getitem__, distinct), bias)
            total += sum([pairs[f] for f in layout_features(words, len(distinct))])
            return total.real, total.imag
        return score


def _telling(features: list[np.ndarray], truth: np.ndarray, share: float) -> np.ndarray:
    """Which features are surely more or less common in positive documents."""
    seen, positive = np.zeros(FEATURES), np.zeros(FEATURES)
    for row, y in zip(features, truth, strict=True):
        ids = np.unique(row)
        seen[ids] += 1
        positive[ids] += y
    return np.abs(positive - seen * share) > _TELLING * np.sqrt(seen * share * (1 - share) + 1)


def fit(features: list[np.ndarray], labels: np.ndarray, rounds: int = 12, batch: int = 256, seed: int = 1) -> TextModel:
    """Logistic regression by adaptive gradient steps. labels: 0, 1 or NaN per target."""
    weights, biases = np.zeros((FEATURES, len(TARGETS))), np.zeros(len(TARGETS))
    rng = np.random.default_rng(seed)
    for k in range(len(TARGETS)):
        known = np.flatnonzero(~np.isnan(labels[:, k]))
        if not len(known):
            continue
        truth = labels[known, k]
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        biases[k] = np.log(share / (1 - share))
        used = _telling([features[i] for i in known], truth, share)
        chosen = [features[i][used[features[i]]] for i in known]
        w, steps = np.zeros(FEATURES), np.full(FEATURES, 1e-2)
        for _ in range(rounds):
            for part in np.array_split(rng.permutation(len(known)), -(-len(known) // batch)):
                rows = [chosen[i] for i in part]
                sizes = np.array([len(r) for r in rows])
                ids, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
                odds = biases[k] + np.bincount(doc, w[ids], len(rows))
                miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth[part]
                slope = np.bincount(ids, miss[doc], FEATURES)
                steps += slope ** 2
                w -= 0.15 * slope / np.sqrt(steps) + 1e-5 * w
        weights[:, k] = w
    return TextModel(weights, biases)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = text_words(text)
            distinct = set(words)
            found = [f for word in distinct for f in word_features(word)] + layout_features(words, len(distinct))
            rows.append(np.array(found, np.uint32).tobytes())
        yield batch.assign(features=rows)[["features", *TARGETS]]


def train_text_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample: int = SAMPLE_DOCS) -> TextModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids."""
    prepare(docs.sparkSession)
    chosen = (labels.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), *[F.col(t).cast("double").alias(t) for t in TARGETS])
              .orderBy(F.xxhash64("id"), *TARGETS).limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("text", *TARGETS).mapInPandas(_features, "features binary, quality double, toxic double").toPandas())
    return fit([np.frombuffer(f, np.uint32) for f in rows["features"]], rows[list(TARGETS)].to_numpy(np.float64))


def _text_odds(model, text: Column) -> Column:
    @F.pandas_udf("quality double, toxic double")
    def odds(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.value.scorer()
        for texts in batches:
            yield pd.DataFrame([score(t) for t in texts], columns=list(TARGETS))
        del score
        release_memory()
    # As it is not deterministic for Spark, a filter on the result doesn't score all texts once more.
    return odds.asNondeterministic()(text)


def _credibility(groups: DataFrame, above: DataFrame | None, target: str) -> float:
    """How many documents outweigh the level above, by how far groups spread around its means.

    ``above`` holds the groups that ``groups`` are parts of; None stands for all documents as one.
    """
    between = F.sum(F.col(target) ** 2 / F.col("n"))
    n, total, squares, own, count = groups.agg(F.sum("n"), F.sum(target), F.sum(f"{target}_squares"), between, F.count("*")).first()
    if not n:
        return 1.0
    upper, uppers = (total ** 2 / n, 1) if above is None else above.agg(between, F.count("*")).first()
    within = max(1e-6, (squares - own) / max(1, n - count))
    spread = max(0.0, (own - upper - (count - uppers) * within) / n)
    return min(1e9, within / max(spread, 1e-12))


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def classify(docs: DataFrame, model: TextModel, site_col: str = "source", path_col: str = "lang",
             text_col: str = "text") -> DataFrame:
    """Add ``quality`` and ``toxic`` (probabilities) and ``kept`` to every row of ``docs``.

    A document is kept if it is more likely good than not and not more likely
    toxic than not. Columns of ``docs`` with these names are replaced. Null and
    empty texts are judged by their site and path alone; null sites and paths
    are groups of their own; repeated rows get equal results.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)
    plain = docs.drop("kept", *TARGETS)
    odds = plain.withColumn("_odds", _text_odds(shared, F.col(text_col)))
    chance = {t: 1 / (1 + F.exp(-F.col(f"_odds.{t}"))) for t in TARGETS}
    sums = [c for t in TARGETS for c in (F.sum(t).alias(t), F.sum(F.col(t) ** 2).alias(f"{t}_squares"))]
    paths = materialize(
        odds.select(F.col(site_col).alias("_site"), F.col(path_col).alias("_path"), *[chance[t].alias(t) for t in TARGETS])
        .groupBy("_site", "_path").agg(F.count("*").alias("n"), *sums))
    sites = paths.groupBy("_site").agg(
        F.sum("n").alias("n"), *[F.sum(f"{t}{s}").alias(f"{t}{s}") for t in TARGETS for s in ("", "_squares")])

    level = paths.select("_site", "_path", F.col("n").alias("_n"), *[F.col(t).alias(f"_{t}_path") for t in TARGETS]).join(
        sites.select(F.col("_site").alias("_s"), F.col("n").alias("_site_n"), *[F.col(t).alias(f"_{t}_site") for t in TARGETS]),
        F.col("_site").eqNullSafe(F.col("_s"))).drop("_s").withColumnsRenamed({"_site": "_a", "_path": "_b"})
    if paths.count() <= BROADCAST_ROWS:
        level = F.broadcast(level)
    joined = odds.join(level, F.col(site_col).eqNullSafe(F.col("_a")) & F.col(path_col).eqNullSafe(F.col("_b")), "left")
    final = {}
    for t in TARGETS:
        site_weight, path_weight = _credibility(sites, None, t), _credibility(paths, sites, t)
        mean = min(max(sites.agg(F.sum(t) / F.sum("n")).first()[0] or 0.5, 1e-6), 1 - 1e-6)
        # A document's own judgement doesn't count towards what its site suggests.
        site = (site_weight * F.lit(mean) + F.col(f"_{t}_site") - chance[t]) / (site_weight + F.col("_site_n") - 1)
        path = (path_weight * site + F.col(f"_{t}_path") - chance[t]) / (path_weight + F.col("_n") - 1)
        path = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), path))
        final[t] = 1 / (1 + F.exp(-(F.col(f"_odds.{t}") + _odds(path) - _odds(F.lit(mean)))))
    return joined.select(*[F.col(f"`{c}`") for c in plain.columns], *[final[t].alias(t) for t in TARGETS]).withColumn(
        "kept", (F.col("quality") >= 0.5) & (F.col("toxic") <= 0.5))
