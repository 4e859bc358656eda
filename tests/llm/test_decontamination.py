"""Benchmark search against a scan of every position."""

import random
import re

from eventide.llm import decontamination as dc


def brute_force(text, items, window):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, named = find(text), set(), set()
    for item, t in items:
        test = find(t)
        n = min(window, len(test))
        for i in range(len(test) - n + 1 if test else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == test[i:i + n]:
                    hit |= set(range(j, j + n))
                    named |= {item} - {None}
    return len(words), len(hit), sorted(named)


def test_equals_scan_of_all_positions(spark, monkeypatch):
    monkeypatch.setattr(dc, "PASS_BYTES", 400)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "c-d", "É", "x9"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 13, 14, 40]))) for i in range(2, 30)]
    items = [x for x in items if len(dc.words_of(x[1])) > 3] + [(50, "Rare"), (51, "two Rares"), (None, "no id at all"), (52, None), (53, " .,")]
    items.append(items[0])
    docs = [(i, f"{text(rng.randrange(60))} {rng.choice(items)[1] or ''} {text(9)}", 1) for i in range(60)]
    docs += [(90, None, 1), (91, "", 1), (92, "!!", 1), (None, "RARE", 1), (93, "rare two-rares", 1), (93, "rare two-rares", 1),
             (94, "z " * 50_000 + "no ID at ALL", 1)]
    got = dc.find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string, items int"),
                                 spark.createDataFrame(items, "item_id long, text string"), window=8).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(docs)
    for r, (doc_id, text, _) in zip(sorted(got, key=key), sorted(docs, key=key), strict=True):
        n, hit, named = brute_force(text, items, 8)
        assert (r.doc_id, r.n_words, r.n_hit, r["items"]) == (doc_id, n, hit, named)
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in dc.find_benchmark_text(docs, none).collect()] == [0]
    assert dc.find_benchmark_text(docs.limit(0), none).collect() == []
