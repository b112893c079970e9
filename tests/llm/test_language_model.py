"""The language model against a plain one in dictionaries. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest

from streamgraph.llm import language_model as lm


class PlainModel:
    """The same formulas, counted word by word."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {order: Counter(g for t in texts for g in self.grams(t))}
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])
        self.words = Counter(g[-1] for t in texts for g in self.grams(t))
        self.discounts, self.after = {}, {}
        for n, counts in self.counts.items():
            times = Counter(counts.values())
            self.discounts[n] = (0, *lm._discounts(*(times[i] for i in range(1, 5))))
            self.after[n] = defaultdict(list)
            for gram, count in counts.items():
                self.after[n][gram[:-1]].append(count)

    def grams(self, text):
        tokens = ["<s>"] * (self.order - 1) + (text or "").lower().split() + ["</s>"]
        return [tuple(tokens[i - self.order + 1 : i + 1]) for i in range(self.order - 1, len(tokens))]

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        n, shorter = len(gram), self.chance(gram[1:])
        if not (after := self.after[n].get(gram[:-1])):
            return shorter
        count, cut = self.counts[n][gram], self.discounts[n]
        return (count - cut[min(count, 3)] + sum(cut[min(c, 3)] for c in after) * shorter) / sum(after)

    def score(self, text):
        return sum(math.log10(self.chance(g)) for g in self.grams(text))


def made_up_texts(n, seed=1):
    """Word i is mostly followed by word i + 1."""
    draw, texts = random.Random(seed), []
    for _ in range(n):
        at, words = draw.randrange(50), []
        for _ in range(draw.randrange(1, 60)):
            at = (at + 1) % 50 if draw.random() < 0.7 else int(draw.paretovariate(1)) % 50
            words.append(f"W{at}")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_a_plain_model(spark, order, monkeypatch):
    monkeypatch.setattr(lm, "SHARD_BYTES", 4000)
    texts = made_up_texts(200) + [None, "", " \n", "w1 " * 5000]
    model = lm.train(spark.createDataFrame([(t, 1) for t in texts], "text string, kind int"), order=order)
    plain = PlainModel(texts, order)
    assert model.shards > 3 and (model.tokens, model.vocabulary) == (plain.words.total(), len(plain.words))
    seen = ["w1", "w2", "never"] if order > 1 else ["w1"]
    context = " ".join(seen[: order - 1])
    assert sum(plain.chance((*context.split(), w)) for w in [*plain.words, "never"]) == pytest.approx(1)
    asked = made_up_texts(30, seed=2) + ["never seen W1", None, "", "x" * 50_000]
    rows = spark.createDataFrame(list(enumerate(asked)) + [(0, asked[0])], "doc_id int, text string").selectExpr("*", "'a' as id", "0 as score")
    found = lm.score(rows, model).collect()
    assert len(found) == len(asked) + 1
    for r in found:
        words = [g[-1] for g in plain.grams(asked[r.id])]
        base = sum(math.log10((plain.words[w] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain.words for w in words))
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(plain.score(asked[r.id]), rel=1e-6))
        assert r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens))


def test_order_of_words_lowers_perplexity_of_new_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(600))], "doc_id int, text string")
    new = docs.where("doc_id % 3 = 0")
    known = docs.where("doc_id % 3 > 0")
    single, pairs = (lm.score(new, lm.train(known, order=n)).agg({"score": "sum"}).first()[0] for n in (1, 2))
    assert pairs > 0.7 * single


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    model = lm.train(docs.limit(0))
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score(docs, model).collect()] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert lm.score(docs.limit(0), lm.train(docs)).count() == 0


def test_a_folder_that_cannot_be_mapped_is_refused():
    with pytest.raises(ValueError, match="mount"):
        lm._mounted("hdfs://cluster/models")
    assert lm._mounted("file:///shared/models") == lm._mounted("/shared/models")
