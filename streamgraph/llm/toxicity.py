"""Toxicity of texts, by a grammar over clauses.

Five small transducers read a clause word by word: insults, threats, targets
(whom a clause addresses), negation and reported speech. Composed, they turn
each insult or threat into a match that knows whether it is aimed at someone,
negated or merely reported. Weights on these matches, fitted to labelled
documents, make a text's score; an insult's surroundings count, not the word
alone. The insults themselves, words and word beginnings, are learned too.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.batches import map_texts

#: Labelled documents that the grammar is fitted to, at most.
MAX_LABELLED = 20_000
#: Least share of a term's labelled documents that are toxic.
MIN_TERM_PRECISION = 0.9
#: A score from here on counts as toxic.
THRESHOLD = 0.7
#: Lengths of word beginnings that may be an insult's stem.
STEM_CHARS = (4, 5, 6)

TARGETS = frozenset("you your youre yourself he she they him her them his their who everyone people du ihr sie tu vous il elle ils usted ellos".split())
NEGATIONS = frozenset("not no never neither nor isnt arent wasnt dont doesnt nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says say told called calls wrote writes claimed quoted according sagte dit dijo".split())
THREATS = frozenset("kill hurt destroy beat stab shoot burn punch".split())
#: Words that negation reaches, and words over which a threat needs a target.
NEGATION_REACH = 4
THREAT_REACH = 3

#: What a text's matches are summed up to, and the weight of each before any
#: label has been seen; the fit departs from these only as labels demand.
FEATURES = {"any_insult": 3.0, "insults": 1.0, "aimed": 0.5, "negated": -0.5, "reported": -0.5, "threats": 3.0}
START = -3.0
#: How firmly the fit holds to the weights above.
PRIOR_STRENGTH = 0.5

_TOKENS = re.compile(r"[^\W_]+|[.!?;:\n]")
_STOPS = frozenset(".!?;:\n")


class Grammar(NamedTuple):
    insults: tuple[str, ...]  # a trailing * marks a word beginning
    weights: tuple[float, ...]  # START first, then by FEATURES


class Match(NamedTuple):
    threat: bool
    aimed: bool
    negated: bool
    reported: bool


def _terms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in STEM_CHARS if len(word) > n]]


def _clause_matches(words: list[str], insults: frozenset[str]) -> Iterator[Match]:
    """The composed transducers' output for one clause."""
    aimed = any(w in TARGETS for w in words)
    reported, negated_for, threat_for = False, 0, 0
    for word in words:
        if word in REPORTS:
            reported = True
        elif word in NEGATIONS:
            negated_for = NEGATION_REACH + 1
        elif word in THREATS:
            threat_for = THREAT_REACH + 1
        elif word in TARGETS and threat_for:
            yield Match(True, True, negated_for > 0, reported)
            threat_for = 0
        elif any(term in insults for term in _terms(word)):
            yield Match(False, aimed, negated_for > 0, reported)
        negated_for, threat_for = max(0, negated_for - 1), max(0, threat_for - 1)


def find_matches(text: str | None, insults: frozenset[str]) -> list[Match]:
    """All matches in the clauses of a whole text."""
    tokens = _TOKENS.findall((text or "").lower())
    heads = {term[:4].rstrip("*") for term in insults} | {word[:4] for word in THREATS}
    hits = [i for i, token in enumerate(tokens) if token[:4] in heads]
    out: list[Match] = []
    done = 0
    for i in hits:
        if i < done:
            continue
        start = end = i
        while start > done and tokens[start - 1] not in _STOPS:
            start -= 1
        while end < len(tokens) and tokens[end] not in _STOPS:
            end += 1
        out += _clause_matches(tokens[start:end], insults)
        done = end
    return out


def features(matches: list[Match]) -> list[float]:
    insults = [m for m in matches if not m.threat]
    share = lambda name: sum(getattr(m, name) for m in insults) / max(1, len(insults))
    threats = sum(m.threat and not m.negated and not m.reported for m in matches)
    return [float(bool(insults)), float(np.log1p(len(insults))), share("aimed"), share("negated"), share("reported"), float(np.log1p(threats))]


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, drawn towards FEATURES."""
    x = np.column_stack((np.ones(len(x)), x))
    prior = np.array([START, *FEATURES.values()])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + PRIOR_STRENGTH * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _choose_insults(owned: dict[int, list[str]], precision: dict[str, float], least: float) -> tuple[str, ...]:
    """Terms in order of the toxic documents that they explain. A document
    counts half as much with each term chosen from it, so a group of copies
    can't bring in its other words."""
    weight = dict.fromkeys(owned, 1.0)
    holders: dict[str, list[int]] = {}
    for doc, terms in owned.items():
        for term in terms:
            holders.setdefault(term, []).append(doc)
    chosen: list[str] = []
    stems, beginnings = set(), set()  # of the chosen terms; words too short for a stem are related to no other
    beginnings_of = lambda stem: {stem[:n] for n in range(STEM_CHARS[0], len(stem) + 1)}
    worth = lambda t: (round(sum(weight[d] for d in holders[t]) * precision[t] ** 10, 6), len(t), t)
    # terms only lose worth, so one that is still first when it is weighed anew is the best
    waiting = sorted((worth(t) for t in holders))
    while waiting:
        known = waiting.pop()
        term = known[-1]
        stem = term.rstrip("*")
        if stem in beginnings or beginnings_of(stem) & stems:
            continue
        now = worth(term)
        if now != known:
            bisect.insort(waiting, now)
            continue
        if sum(weight[d] for d in holders[term]) < least:
            break
        chosen.append(term)
        stems.add(stem)
        beginnings |= beginnings_of(stem)
        for d in holders[term]:
            weight[d] /= 2
    return tuple(chosen)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Grammar:
    """A grammar fitted to at most ``max_labelled`` documents, those whose ids
    hash lowest; the caller leaves held-out rows out of ``labels``. Without
    usable labels only the built-in threats count."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    sample = sample.select(F.xxhash64("id").alias("id"), "label", "text")

    def terms_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for doc, label, text in zip(*[batch.column(c).to_pylist() for c in ("id", "label", "text")]):
            words = set(_TOKENS.findall((text or "").lower())) - _STOPS
            terms = sorted({term for w in words for term in _terms(w)})
            yield pa.RecordBatch.from_pydict({"id": pa.array([doc] * len(terms), pa.int64()), "label": pa.array([label] * len(terms), pa.int32()), "term": pa.array(terms, pa.string())})

    held = map_texts(sample, "text", terms_of, "id long, label int, term string")
    toxic = F.sum("label")
    counted = held.groupBy("term").agg(toxic.alias("toxic"), F.count("*").alias("docs"))
    likely = counted.where((F.col("toxic") >= 3) & (F.col("toxic") >= MIN_TERM_PRECISION * F.col("docs")))
    best = likely.collect()  # words of the labelled sample, so bounded with it
    precision = {r.term: r.toxic / r.docs for r in best}

    def incidence(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        wanted = frozenset(precision)
        texts = batch.column("text").to_pylist()
        own = [sorted({t for w in set(_TOKENS.findall((text or "").lower())) for t in _terms(w)} & wanted) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.list_(pa.string()))], names=["id", "terms"])

    rows = map_texts(sample.where("label = 1"), "text", incidence, "id long, terms array<string>").collect()
    owned = {r.id: r.terms for r in sorted(rows)}
    insults = _choose_insults(owned, precision, max(2.0, len(owned) / 200))
    found = score_features(sample, insults).select("row.label", "features").collect()
    if not found:
        return Grammar(insults, (START, *FEATURES.values()))
    order = sorted((r.label, r.features) for r in found)
    return Grammar(insults, _fit(np.array([f for _, f in order]), np.array([label for label, _ in order], dtype=float)))


def score_features(docs: DataFrame, insults: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``row, features``: the row without its text, and its matches' sums."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lexicon = frozenset(insults)
        values = [features(find_matches(t, lexicon)) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values, pa.list_(pa.float64()))], names=["row", "features"])

    return map_texts(rows, "text", run, f"row {rows.schema['row'].dataType.simpleString()}, features array<double>")


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, predicted`` for each row: the probability that the text is
    toxic, and whether it reaches THRESHOLD. Nothing but the text counts. Null
    and empty texts have no matches and get the lowest score; repeated rows
    are scored each; other columns are ignored whatever their names."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = F.lit(grammar.weights[0])
    for i, weight in enumerate(grammar.weights[1:]):
        total += F.col("features")[i] * weight
    scored = score_features(rows, grammar.insults).select("row.id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
