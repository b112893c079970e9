"""Suggestions of whom to follow, against counting every way, and over a large hub."""

import random
import time
from collections import Counter

import pytest

from streamgraph.operators.suggestions import follow_suggestions


def every_way(edges, places):
    follows = {}
    for a, b in edges:
        if a != b:
            follows.setdefault(a, set()).add(b)
    rows = []
    for user, near in follows.items():
        via = Counter(c for b in near for c in follows.get(b, ()) if c != user and c not in near)
        best = sorted(via.items(), key=lambda x: (-x[1], x[0]))[:places]
        rows += [(user, place, c, n) for place, (c, n) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("hubs", [0, 3, 63])
def test_hubs_change_nothing(spark, hubs):
    draw = random.Random(5)
    some = lambda: int(150 * draw.random() ** 3) - 5
    edges = [(some(), some()) for _ in range(900)] + [(0, i) for i in range(1, 140)] + [(i, 0) for i in range(1, 140, 2)]
    df = spark.createDataFrame(edges, "src long, dst long")
    assert sorted(map(tuple, follow_suggestions(df, 4, hubs).collect())) == every_way(edges, 4)


def test_large_hub(spark):
    """Three thousand million ways lead over one id; counting each takes many minutes."""
    n = 55_000
    edges = spark.range(1, n + 1).selectExpr("id as src", "0L as dst").union(spark.range(n + 1, 2 * n + 1).selectExpr("0L as src", "id as dst"))
    began = time.monotonic()
    rows = follow_suggestions(edges).groupBy("place", "suggested_id", "via").count().collect()
    assert sorted(map(tuple, rows)) == [(i, n + i, 1, n) for i in range(1, 11)]
    assert time.monotonic() - began < 60
