"""Quality classifier: held-out accuracy, shrinkage of sites, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.quality import _credibility, classify, train_text_model


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones carry symbols, hostile ones a made-up insult."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(1500):
        good, toxic = int(rng.random() < 0.7), int(rng.random() < 0.2)
        words = [f"w{rng.randrange(800)}" + ("" if good else "%%%") for _ in range(rng.randrange(5, 120))]
        if toxic:
            words.insert(rng.randrange(len(words)), "grobnik" + rng.choice(["", "s", "er"]))
        docs.append((i, " ".join(words), f"s{i % 5}", "en", "extra"))
        if i < 1000:
            labels.append((i, good, toxic))
    truth = {d[0]: d for d in docs}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, quality string")
    return frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), truth


def test_held_out_accuracy(labelled):
    docs, labels, truth = labelled
    model = train_text_model(docs, labels)
    rows = classify(docs, model).where("doc_id >= 1000").collect()
    right = sum((r.quality > 0.5) == ("%" not in truth[r.doc_id][1]) and (r.toxic > 0.5) == ("grobnik" in truth[r.doc_id][1])
                for r in rows)
    assert len(rows) == 500 and right >= 0.98 * len(rows)


def test_sites_move_unclear_documents(spark, labelled):
    docs, labels, _ = labelled
    model = train_text_model(docs, labels)
    junk = [(i, "w1%%% w2%%% w3%%%" if i % 40 else None, "junk", "en") for i in range(400)]
    good = [(1000 + i, "w1 w2 w3" if i % 40 else None, "fine", "en") for i in range(400)]
    lone = [(5000, None, "lone", None), (None, "", None, None), (5001, "w1 w2", "lone", "x"), (5001, "w1 w2", "lone", "x"),
            (5002, "w1 " * 40_000, "fine", "en")]
    rows = {(r.doc_id, r.source): r for r in classify(
        spark.createDataFrame(junk + good + lone, "doc_id long, text string, source string, lang string"), model).collect()}
    assert len(rows) == 804
    assert rows[0, "junk"].quality < rows[5000, "lone"].quality < rows[1000, "fine"].quality


def test_paths_spread_around_their_own_site(spark):
    """Two sites far apart, whose paths differ no more than chance allows, against a plain analysis of variance."""
    draws, rows = np.random.default_rng(4), []
    for site, share in (("a", 0.2), ("b", 0.8)):
        for path in range(20):
            p = np.clip(draws.normal(share, 0.1, 50), 0, 1)
            rows.append((site, path, 50, float(p.sum()), float((p ** 2).sum())))
    paths = spark.createDataFrame(rows, "site string, path int, n long, toxic double, toxic_squares double")
    sites = paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "toxic", "toxic_squares")])
    assert _credibility(sites, None, "toxic") < 1
    assert _credibility(paths, sites, "toxic") > 500


def test_empty_tables(spark, labelled):
    docs, labels, _ = labelled
    model = train_text_model(docs, labels.limit(0))
    assert all(r.kept for r in classify(docs.limit(5), model).collect())
    assert classify(docs.limit(0), model).collect() == []
