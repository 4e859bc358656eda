"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random

import pytest

from eventide.llm import near_duplicates as nd


def shingles(text, size):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()]
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            head[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 16)
    rng = random.Random(size)
    rows = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 4, 30, 90])))) for i in range(120)]
    base = [f"b{rng.randrange(300)}" for _ in range(150)]
    # Copies around the threshold: some pairs link, others only share buckets.
    rows += [(1000 + i, edited(rng, base, rng.randrange(9))) for i in range(80)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "Same  TEXT"), (2004, "same text\n"), (2004, "same text\n"),
             (None, "same text"), (2005, "É é"), (2006, "é é"), (2007, "x " * 30_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")
    got = nd.near_duplicates(docs, words=size, percent=percent).collect()
    assert len(got) == len(rows)
    want = brute_force(rows, size, percent)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id], r
            assert r.kept == (r.component_id == r.doc_id)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
