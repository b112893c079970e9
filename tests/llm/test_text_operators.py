"""Filters, scans and scores of texts against plain versions on small rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from streamgraph.llm import decontamination, pii, quality_rules, secret_scan, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts and credentials are made up for the tests.
ODD = [None, "", " \n", "x", "é😀 " * 40, "a " * 30_000, "7" * 50_000]


def test_text_stats_match_plain_counts():
    draw = random.Random(5)
    texts = ODD + ["\n".join(" ".join(draw.choice("ab#|c") for _ in range(draw.randrange(12))) for _ in range(20)) for _ in range(30)]
    for text, stats in zip(texts, quality_rules.text_stats(texts)):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert [stats[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        ]


def test_rules_recover_a_threshold():
    draw = np.random.default_rng(1)
    x = draw.random((3000, len(quality_rules.FEATURES)))
    y = ((x[:, 1] > 0.8) | ((x[:, 4] > 0.7) & (x[:, 5] <= 0.3))).astype(int)
    rules = quality_rules.learn_rules(x, y)
    caught = np.any([quality_rules._covers(r, x) for r in rules], axis=0)
    assert (caught == y).mean() > 0.98
    assert quality_rules.learn_rules(x, np.zeros(3000, dtype=int)) == []


def test_quality_keeps_rows_and_clashing_columns(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (1, good), (2, None), (3, "#### " * 40)], "doc_id long, text string").withColumn("stats", F.lit("s")).withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.train(docs, labels) == []
    kept = quality_rules.judge(docs, []).where("kept").select("row.*")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]
    assert quality_rules.judge(docs.limit(0), []).count() == 0


def test_personal_data_spans(spark):
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 999.1.1.1 10.0.0.255 a@b.c_d@e.f; phone (499) 555-1234; DE89 3704 0044 0532 0130 00"
    rows = [(i, t) for i, t in enumerate([text, *ODD])]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("sure", F.lit(1))
    found = {r.id: r.findings for r in pii.find_personal_data(docs, id_col="id").collect()}
    assert len(found) == len(rows) and all(not found[i] for i in range(1, len(ODD)))
    values = {(f.kind, f.value) for f in found[0]}
    assert values == {
        ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("email", "a@b.c"), ("email", "_d@e.f"),
        ("phone", "(499) 555-1234"), ("iban", "DE89 3704 0044 0532 0130 00"),
    }
    assert all(text[f.start : f.end] == f.value for f in found[0])


def test_secrets_random_tokens_and_redaction(spark):
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    token = "".join(draw.choice(letters) for _ in range(40))
    text = f"é Password: 'abcdef12' and {token} in version2-release-candidate-final-build"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([text, *ODD[:-1]])], "doc_id long, text string").withColumn("findings", F.lit(1))
    found = {r.id: r.findings for r in secret_scan.find_secrets(docs).collect()}
    assert [(f.kind, f.value) for f in found[0]] == [("assign", "Password: 'abcdef12"), ("random", token)]
    assert not any(found[i] for i in range(1, len(ODD)))
    masked = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert masked[0] == "é [SECRET]' and [SECRET] in version2-release-candidate-final-build"
    assert [masked[i] for i in range(1, len(ODD))] == ODD[:-1]


def test_benchmark_items_with_replaced_words(spark):
    draw = random.Random(9)
    words = lambda n: [f"t{draw.randrange(500)}" for _ in range(n)]
    items = [words(n) for n in (15, 30, 59)]
    changed = [[w if i % 9 else "other" for i, w in enumerate(item)] for item in items]
    texts = [" ".join(words(50) + item + words(31)).upper() for item in items + changed] + [" ".join(words(300)), *ODD]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "short")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    found = {(r.id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {(i, i) for i in range(3)} <= found <= {(i, i % 3) for i in range(6)} and {(4, 1), (5, 2)} <= found
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_at_every_place_and_with_inserted_words(spark):
    draw = random.Random(4)
    words = lambda n: [f"t{draw.randrange(5000)}" for _ in range(n)]
    items = {n: words(n) for n in (8, 9, 11, 12, 25, 40, 59, 150)}
    texts, expected = [], []
    for n, item in items.items():
        for lead in range(3):
            forms = [item]
            if n >= 40:
                half = n // 2
                forms += [item[:half] + ["new"] + item[half:], item[:half] + item[half + 1 :], [w if i % 5 else "other" for i, w in enumerate(item)]]
            for form, shared in zip(forms, (n, n, n - 1, n - len(item[::5]))):
                expected.append((len(texts), n, shared))
                texts.append(" ".join(words(30 + lead) + form + words(20)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert sorted((r.id, r.item_id, r.shared_words) for r in found) == expected


def test_toxic_clauses_and_held_out_accuracy(spark):
    insults = frozenset(["idiot", "zorg*"])
    matches = toxicity.find_matches("You are an idiot. He said: she is no zorgling! I will kill you", insults)
    assert [(m.threat, m.aimed, m.negated) for m in matches] == [(False, True, False), (False, True, True), (True, True, False)]
    draw = random.Random(2)
    plain = lambda: [f"p{draw.randrange(3000)}lain" for _ in range(60)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, " ".join(plain() + ([f"zorg{draw.choice('abcdef')}{draw.randrange(99)}", "grumpf"] if toxic else [])), int(toxic)))
    docs = spark.createDataFrame(rows + [(900 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, score int")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", F.col("score").alias("toxic"))
    grammar = toxicity.train(docs.drop("score"), labels)
    scored = {r.id: r.predicted for r in toxicity.score(docs, grammar).collect()}
    held = [(i, t) for i, _, t in rows if i % 3 == 0]
    assert len(scored) == 600 + len(ODD) and sum(scored[i] == t for i, t in held) >= 0.97 * len(held)
    assert not any(scored[900 + i] for i in range(len(ODD)))


def test_short_insults_are_learned(spark):
    draw = random.Random(6)
    rows = [(i, " ".join([f"p{draw.randrange(100)}lain" for _ in range(40)] + ["the", "zog" if i % 4 == 0 else "and"]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.train(docs, docs.where("doc_id % 3 > 0"))
    assert "zog" in grammar.insults and "the" not in grammar.insults
    assert {r.id: r.predicted for r in toxicity.score(docs, grammar).collect()} == {i: toxic for i, _, toxic in rows}
