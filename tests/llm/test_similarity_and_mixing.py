import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamgraph.llm import jaccard_join, mixing


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_classes(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def copies(seed):
    """Texts with exact, near and partial copies, chains of edits, and odd rows."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(4000)}"
    texts = [None, "", " \n\t", "one", "ONE", "a b c", "A  b\nc"]
    shared = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(8, 90))]
        texts += [" ".join(base)] * 2
        for _ in range(6):
            base = list(base)
            base[draw.randrange(len(base))] = word()
            texts.append(" ".join(base))
        texts.append(" ".join(base[:20] + shared))
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_classes_match_all_pairs(spark, size, percent):
    rows = copies(size)
    # a column that clashes with the operator's own names
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("id", F.lit(0))
    found = jaccard_join.similar_documents(docs, words=size, percent=percent).collect()
    assert {r.id: (r.n, r.component) for r in found} == brute_classes(rows, size, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard_join.similar_documents(docs).count() == 0
    assert mixing.mix(docs).count() == 0


def test_exponent_meets_entropy_and_limit(spark):
    words = {"a": 1_000_000, "b": 50_000, "c": 10_000, "d": 900}
    sizes = spark.createDataFrame(list(words.items()), "key string, words long")
    total = sum(words.values())

    def weights(exponent):
        raw = {k: (w / total) ** exponent for k, w in words.items()}
        return {k: v / sum(raw.values()) for k, v in raw.items()}

    free = weights(mixing.choose_exponent(sizes, target_entropy=0.8, max_passes=1e9))
    assert abs(-sum(w * math.log(w) for w in free.values()) / math.log(4) - 0.8) < 1e-3
    limited = weights(mixing.choose_exponent(sizes, target_entropy=0.8, max_passes=3))
    assert abs(max(w * total / words[k] for k, w in limited.items()) - 3) < 1e-2


def test_mix_spends_each_sources_budget(spark):
    rows = [(i, "big" if i % 10 else None, "w " * 20) for i in range(5000)] + [(9000, "blank", None), (9001, "tiny", "w " * 9), (9001, "tiny", "w " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("key", F.lit(1)).withColumn("epoch", F.lit("x"))
    mixed = mixing.mix(docs, target_entropy=0.6, max_passes=2.5)
    used = mixed.select("row.doc_id", "row.source", "epoch", "turn").collect()
    per_document = Counter((r.doc_id, r.epoch) for r in used)
    assert all(n == 1 or doc == 9001 for (doc, _), n in per_document.items())  # once in a pass
    assert all(0 <= r.turn <= 1 for r in used)
    counts = Counter(r.source for r in used)
    assert counts["blank"] == 1 and counts["tiny"] == 4  # two full passes; half a pass holds no whole document
    assert abs(sum(20 for r in used if r.source in ("big", None)) - 5000 * 20) < 100
    assert sorted(map(tuple, used)) == sorted(map(tuple, mixed.select("row.doc_id", "row.source", "epoch", "turn").collect()))
