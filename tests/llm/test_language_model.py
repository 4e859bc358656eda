"""Language model: exact counts and base score, and held-out gain over the base."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm import language_model as lm


def test_counts_base_and_gain(spark, monkeypatch):
    monkeypatch.setattr(lm, "TASK_WORDS", 4000)  # several tasks
    rng = random.Random(4)
    rows = []
    for i in range(600):
        word, words = rng.randrange(50), []
        for _ in range(rng.randrange(60)):
            # Each word is mostly followed by one other, which only contexts can tell.
            word = (word * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
            words.append(f"W{word}")
        rows.append((i, " ".join(words), 0))
    rows += [(1000, None, 0), (1001, "", 0), (None, "w1 É é", 0), (1002, "rare\x1cword " * 3, 0), (1003, "w2 " * 20_000, 0), (5, rows[5][1], 0)]
    got = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int")).collect()
    assert len(got) == len(rows)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [w for w in (t or "").encode().lower().split()] + [None]
    counts = Counter(t for i, text, _ in rows if not held(i) for t in tokens(text))
    total = sum(counts.values())
    base = lambda text: sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
    want = sorted((i if i is not None else -1, held(i), len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), total, base(t)) for i, t, _ in rows)
    have = sorted((r.doc_id if r.doc_id is not None else -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    for a, b in zip(want, have, strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9)
    unseen = [r for r in got if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 and r.perplexity > 1 for r in got)


def test_rare_words_are_contexts_of_their_own(spark, monkeypatch):
    """40,000 rare words, each always followed by its own partner, against the same words with other partners."""
    monkeypatch.setattr(lm, "TASK_WORDS", 100_000)
    rng, pairs = random.Random(5), list(range(40_000))
    held = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 7 == 2]
    learned = [i for i in range(3000) if i not in set(held)]
    rows = []
    for _ in range(4):
        rng.shuffle(pairs)
        rows += [(learned[len(rows)], " ".join(f"a{p} b{p}" for p in pairs[k:k + 100])) for k in range(0, len(pairs), 100)]
    rows += [(held[0], " ".join(f"a{p} b{p}" for p in range(500))), (held[1], " ".join(f"a{p} b{(p + 1) % 500}" for p in range(500)))]
    got = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[held[0]] - got[held[1]]) / 500 > 4.2


def test_seating_follows_the_restaurant_process():
    """Tables of many equal cells against customers seated one at a time."""
    rng = np.random.default_rng(1)
    for customers, pull in ((10, 0.5), (400, 3.0)):
        want = []
        for _ in range(300):
            tables = 1
            for seated in range(1, customers):
                tables += rng.random() < pull / (pull + seated - lm.DISCOUNT * tables)
            want.append(tables)
        got = lm.seat(np.full(3000, customers), np.full(3000, pull), rng)
        assert got.mean() == pytest.approx(np.mean(want), rel=0.08)


def test_pairs_and_documents_are_stored_once(spark, capsys):
    """Only sums by context, totals by task and probabilities by chunk are shuffled for the scores."""
    scores = lm.score_documents(spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string"))
    capsys.readouterr()
    scores.explain()
    assert capsys.readouterr().out.count("Exchange ") == 3
    assert scores.count() == 20


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
