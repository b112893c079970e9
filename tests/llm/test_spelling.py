"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from streamgraph.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, letters="abé", sizes=(5, 9), seed=3):
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.randint(*sizes))) for _ in range(n)})


def test_sorted_words_find_all_words_one_edit_away():
    words = [""] + made_up_words(400, sizes=(1, 6)) + ["b" * 3000, "b" * 3001]
    words.sort()
    for parts in (1, 3):
        groups = np.arange(len(words)) * parts // len(words)
        found = spelling._SortedWords(words, groups).near(np.arange(len(words)))
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if groups[i] == groups[j] and abs(len(a) - len(b)) < 2 and one_edit(a, b)}
        assert sorted(zip(*(f.tolist() for f in found))) == sorted(expected)


@pytest.mark.parametrize("group_words", [4, 2000])
def test_variants_match_a_comparison_of_all_words(spark, group_words, monkeypatch):
    monkeypatch.setattr(spelling, "near_words", lambda words, f=spelling.near_words: f(words, group_words))
    draw = random.Random(5)
    counts = {w: draw.choice([3, 4, 6, 9, 20, 50]) for w in made_up_words(700)} | {"z" * 5000: 3, "z" * 4999: 6}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("*", "'x' as root", "1 as near")
    found = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_of_odd_texts(spark):
    texts = [None, "", " \n", "Étage ÉTAGE étage Étage it's", "naïve-naïve naïve x1abcde", "abcde " * 30_000]
    docs = spark.createDataFrame([(t, 1) for t in texts + texts[3:4]], "text string, word int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == Counter({"Étage": 6, "naïve": 3, "abcde": 30_001})
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
