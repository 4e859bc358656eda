"""Source mixing: exact targets, disjoint blocks over shards, and odd rows."""

import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import mixing


def test_targets_stop_and_are_reshared():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.targets([0, 10], [1, 1], 1.5, 2) == [0, 15]
    assert mixing.targets([], [], 1.5, 2) == []


def test_tree_deals_every_block_once_and_evenly():
    blocks = [1000, 37, 0, 411]
    tree = mixing.SplittingTree(blocks, 11, 3)
    shards = [[tree.shard(s, b) for b in range(n)] for s, n in enumerate(blocks)]
    sizes = Counter(s for some in shards for s in some)
    assert set(sizes) == set(range(11)) and max(sizes.values()) - min(sizes.values()) <= 4
    share = np.array([Counter(shards[0])[k] / sizes[k] for k in range(11)])
    assert abs(share - 1000 / sum(blocks)).max() < 0.15


@pytest.mark.parametrize("whole", [False, True])
def test_mix(spark, monkeypatch, whole):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 8)
    monkeypatch.setattr(mixing, "_TASK_DOCS", 20)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "b", "c", "É", None]) if i % 3 else "a", 5) for i in range(600)]
    rows += [(None, "no id", "a", 5), (700, None, "b", 5), (701, "x " * 5000, "c", 5), (702, "same", "z", 5), (702, "same", "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, whole=whole).collect()
    assert len(mixed) == len(rows)
    sizes, taken, aims = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += sum(d.words for d in r.draws)
        aims[r.source] = r.target
        assert r["size"] == len((r.text or "").split()) and sum(d.words for d in r.draws) <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = mixing.targets([sizes[s] for s in order], [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5, 2)
    for s, target in zip(order, want, strict=True):
        assert aims[s] == pytest.approx(target) and abs(taken[s] - target) <= (2500 if whole else 0.5)
    again = mixing.mix_sources(docs.repartition(7), (3, 1, 2), 1.5, whole=whole).collect()
    assert Counter(map(str, mixed)) == Counter(map(str, again))
    assert len({d.shard for r in mixed for d in r.draws}) > 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.write_order(mixing.mix_sources(docs, (1,), 1.5)).collect() == []
