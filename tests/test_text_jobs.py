import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamgraph.plans import text_jobs
from streamgraph.operators.aggregates import count_lines_by_term
from streamgraph.sources.text import read_numbered_lines

SENTENCES = ["test my dog", "dog is good", "ok good"]


def java_split(text, d=" "):
    if text == "":
        return [""]
    parts = text.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_word_counts_sentences(spark):
    got = {r.word: r["count"] for r in text_jobs.word_counts(lines_df(spark, SENTENCES)).collect()}
    assert got == {"dog": 2, "good": 2, "is": 1, "my": 1, "ok": 1, "test": 1}


def test_word_counts_keep_empty_and_case(spark):
    rows = text_jobs.word_counts(lines_df(spark, ["a  b", "", "  ", "Dog dog ", "\tx"])).collect()
    got = {r.word: r["count"] for r in rows}
    assert got == {"a": 1, "": 2, "b": 1, "Dog": 1, "dog": 1, "\tx": 1}


def test_term_line_counts(spark):
    df = lines_df(spark, SENTENCES)
    got = {r.term: r.lines for r in count_lines_by_term(df, ["dog", "good", "dog", "cat"]).collect()}
    assert got == {"dog": 2, "good": 2, "cat": 0}
    more = lines_df(spark, SENTENCES + ["dogma dog", "Dog"])
    assert {r.term: r.lines for r in count_lines_by_term(more, ["dog"]).collect()} == {"dog": 3}


def test_case_insensitive_matches_python(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "corpus_lines.parquet")).select("value").collect()
    want = Counter(t for r in lines for t in java_split(r.value.lower()))
    got = {r.token: r["count"] for r in text_jobs.case_insensitive_word_count(spark, sf001).collect()}
    assert got == dict(want)


def test_word_count_matches_python(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "corpus_lines.parquet")).select("value").collect()
    want = Counter(t for r in lines for t in java_split(r.value))
    got = {r.word: r["count"] for r in text_jobs.word_count_text_files(spark, odd_dir).collect()}
    assert got == dict(want)


def test_grep_count_equals_term_count(spark, sf001):
    n = text_jobs.grep_lines(spark, sf001, "dog").count()
    counts = {r.term: r.lines for r in text_jobs.term_line_counts(spark, sf001).collect()}
    assert n == counts["dog"]


def test_run_word_count_writes_pairs_and_refuses_existing(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(SENTENCES) + "\n")
    out = os.path.join(scratch, "out")
    text_jobs.run_word_count(spark, src, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["(dog,2)", "(good,2)", "(is,1)", "(my,1)", "(ok,1)", "(test,1)"])
    with pytest.raises(Exception):
        text_jobs.run_word_count(spark, src, out)


def test_read_numbered_lines(spark, scratch):
    path = os.path.join(scratch, "f.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("one\n\nthree dog\n")
    rows = read_numbered_lines(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in rows] == [(1, "one"), (2, ""), (3, "three dog")]
    assert rows[0].file_path.endswith("f.txt")


def test_run_term_line_counts_prints(spark, scratch, capsys):
    path = os.path.join(scratch, "t.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(SENTENCES) + "\n")
    got = {r.term: r.lines for r in text_jobs.run_term_line_counts(spark, path).collect()}
    assert got == {"dog": 2, "good": 2}
    assert "dog" in capsys.readouterr().out
