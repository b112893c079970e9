"""Cores, mutual reach and audiences against plain searches of small graphs."""

import random

import pytest

from streamgraph.operators import reach
from streamgraph.plans.graph_jobs import parse_edge_list_file


def follows(edges, steps=None):
    """Per id, all ids that lead to it, itself included."""
    before = {}
    for a, b in edges:
        before.setdefault(b, set()).add(a)
        before.setdefault(a, set())
    found = {}
    for start in before:
        seen, last, n = {start}, {start}, 0
        while last and n != steps:
            last = {a for b in last for a in before[b]} - seen
            seen, n = seen | last, n + 1
        found[start] = seen
    return found


def plain_cores(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    near = {a: others - {a} for a, others in near.items()}
    cores, k = {}, 0
    while near:
        low = [a for a in near if len(near[a]) <= k]
        if not low:
            k += 1
        for a in low:
            cores[a] = k
            for b in near.pop(a):
                near[b].discard(a)
    return cores


def graphs():
    draw = random.Random(4)
    chain = list(range(1, 25))
    draw.shuffle(chain)
    yield [(1, 2), (2, 3), (3, 1), (1, 4), (4, 4), (5, 5), (1, 2)]
    yield list(zip(chain, chain[1:])) + [(i, i + 1) for i in range(100, 112)] + [(112, 100)]
    for n, m in ((30, 45), (60, 100), (40, 300)):
        yield [(draw.randrange(n), draw.randrange(n)) for _ in range(m)] + [(0, i) for i in range(n)]


@pytest.mark.parametrize("edges", graphs())
def test_small_graphs(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.id: r.core for r in reach.core_numbers(df).collect()} == plain_cores(edges)
    before = follows(edges)
    groups = {a: {b for b in before[a] if a in before[b]} for a in before}
    found = {r.id: (r.group_id, r.members) for r in reach.mutual_reach(df).collect()}
    assert found == {a: (min(group), len(group)) for a, group in groups.items()}
    audiences = {r.id: r.audience for r in reach.audience_sizes(df).collect()}
    assert audiences == {a: len(ids) - 1 for a, ids in follows(edges, 3).items()}


def test_no_edges(spark):
    df = spark.createDataFrame([], "src long, dst long")
    for operator in (reach.core_numbers, reach.mutual_reach, reach.audience_sizes):
        assert operator(df).count() == 0


def test_follower_file(spark, sf001):
    df = parse_edge_list_file(spark, sf001)
    edges = [tuple(r) for r in df.collect()]
    assert {r.id: r.core for r in reach.core_numbers(df).collect()} == plain_cores(edges)
    exact = {a: len(ids) - 1 for a, ids in follows(edges, 3).items()}
    audiences = {r.id: r.audience for r in reach.audience_sizes(df).collect()}
    assert audiences.keys() == exact.keys()
    assert all(abs(audiences[a] - n) <= max(1, 0.15 * n) for a, n in exact.items())
    assert audiences == {r.id: r.audience for r in reach.audience_sizes(df.orderBy("dst").repartition(3)).collect()}
