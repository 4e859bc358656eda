"""Root resolution and subtree sizes equal a step-by-step walk on random tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.tree import resolve_roots, subtree_sizes


def walk(agents):
    parent = dict(agents)
    ids = set(parent)
    roots, below = {}, {a: 0 for a in ids}
    for a in ids:
        path, cur = [a], a
        while True:
            p = parent[cur]
            if p is None:
                status = "root" if cur == a else "ok"
                roots[a] = (status, cur, len(path) - 1)
                break
            if p not in ids:
                roots[a] = ("dangling", cur, len(path) - 1)
                break
            if p in path:
                roots[a] = ("cycle", None, None)
                break
            path.append(p)
            cur = p
        for b in path[1:]:
            below[b] += 1
        if roots[a][0] == "cycle":
            # The walk wraps around the cycle, reaching every member.
            cur = parent[path[-1]]
            start = cur
            while True:
                if cur not in path[1:] and cur != a:
                    below[cur] += 1
                cur = parent[cur]
                if cur == start:
                    break
    return roots, below


ids = [f"a{i}" for i in range(12)]
parents = st.one_of(st.none(), st.sampled_from(ids + ["", " a1", "zz"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(parents, min_size=12, max_size=12))
def test_tree_ops_match_walk(spark, picks):
    agents = list(zip(ids, picks))
    df = spark.createDataFrame(agents, "id string, parent_id string")
    roots, below = walk(agents)
    got = {r["id"]: (r["status"], r["root_id"], r["depth"]) for r in resolve_roots(df).collect()}
    assert got == roots
    sizes = {r["id"]: r["descendants"] for r in subtree_sizes(df).collect()}
    assert sizes == below
