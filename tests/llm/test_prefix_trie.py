"""The prefix trie against one built turn by turn; slots of the node table; odd rows. All turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import prefix_trie as pt
from eventide.llm.queries import shared_prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node int"


def plain_trie(conversations):
    """Rows of all nodes by (conv_id, depth), from {id: turns}."""
    nodes = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(i)
    rows = {}
    for node, members in nodes.items():
        below = [x for x in nodes if x[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in nodes)]
        ends = ",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(node))
        rows[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), sum(len(x) == len(node) + 1 for x in below), len(leaves),
            sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def found(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("hot", [0.001, 0.3, 1.0])
def test_random_conversations(spark, monkeypatch, hot):
    monkeypatch.setattr(pt, "SHARD_PREFIXES", 20)
    monkeypatch.setattr(pt, "HOT_SHARE", hot)
    draws = random.Random(5)
    made = {i * 40_000: [(draws.choice(["user", "u"]), draws.choice(["é", "ser", ""])) for _ in range(draws.choice([0, 1, 2, 3, 7]))]
            for i in range(-5, 90)}
    df = shared_prefixes(spark.createDataFrame([(i, t, 1) for i, t in made.items()], SCHEMA).repartition(5))
    assert df.dtypes == [(c, "bigint") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends_sha256", "string")]
    assert found(df) == plain_trie(made)


def test_odd_conversations(spark):
    rows = [(3, None, 1), (4, [], 1), (5, [(None, None)], 1), (6, [("", "")], 1), (6, [("", "")], 1), (None, [("user", "hi")], 1), (7, [None], 1)]
    got = found(shared_prefixes(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain_trie({3: [], 4: [], 5: [("", "")], 6: [("", "")], 7: [("", "")]})
    assert found(shared_prefixes(spark.createDataFrame([], SCHEMA))) == {}


def test_long_conversation(spark):
    made = {i: [("user", str(d)) for d in range(300 + i)] for i in range(3)}
    assert found(shared_prefixes(spark.createDataFrame([(i, t, 1) for i, t in made.items()], SCHEMA))) == plain_trie(made)


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_slots_have_no_gaps(n):
    draws = np.random.default_rng(n).integers(0, 1 << 63, (n, 2), np.uint64)
    digests = np.array([tuple(d) for d in draws], [("a", np.uint64), ("b", np.uint64)])
    table = pt.NodeTable(digests)
    assert sorted(table.slots(digests)) == list(range(n))
    with pytest.raises((KeyError, IndexError)):
        table.slots(np.array([(1, 2)], digests.dtype))
