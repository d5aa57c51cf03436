"""Connected components against a union-find, and chains that take few rounds."""

from __future__ import annotations

import random

from dabbalake.operators import components


def brute_force(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(1000, k) for k in range(1001, 1200)]  # one node with very many links
    expected = brute_force([x for x in links if x[0] != x[1]])
    rows = components.connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    assert len(rows) == len(expected)
    assert {r.node: r.component for r in rows} == expected


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    state = components._state
    monkeypatch.setattr(components, "_state", lambda edges: rounds.append(1) or state(edges))
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)), "a long, b long")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}
    assert len(rounds) < 25


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
