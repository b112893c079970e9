from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamgraph.functions import (
    format_stamp,
    lower_unicode,
    parse_strict_long,
    split_keep_leading,
    split_whitespace_runs,
    uniform_draw,
)


def java_split(text, delimiter):
    """Model of the JVM's one-character String.split: trailing empties dropped."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _split_all(spark, values, delimiter):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", split_keep_leading(F.col("v"), delimiter).alias("s")).collect()
    return {r.i: r.s for r in rows}


def test_split_cases(spark):
    cases = {"a b": ["a", "b"], " a": ["", "a"], "a  b": ["a", "", "b"], "a b  ": ["a", "b"], "  ": [], "": [""]}
    got = _split_all(spark, list(cases), " ")
    for i, (text, want) in enumerate(cases.items()):
        assert got[i] == want, text


def test_split_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(split_keep_leading(F.col("v"), ",").alias("s")).first().s is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="a ,_.|\t\n", max_size=7), min_size=1, max_size=30))
def test_split_matches_model(spark, values):
    for d in (" ", ",", "_", ".", "|"):
        got = _split_all(spark, values, d)
        for i, v in enumerate(values):
            assert got[i] == java_split(v, d), (v, d)


def test_whitespace_split(spark):
    cases = {"1 2": ["1", "2"], "1\t\t2 3": ["1", "2", "3"], " 1 2": ["", "1", "2"], "1 2 \t": ["1", "2"],
             "   ": [], "1\x0b2": ["1", "2"]}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", split_whitespace_runs(F.col("v")).alias("s")).collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == want


def test_strict_long(spark):
    cases = {"+007": 7, "-0": 0, "12": 12, "12.5": None, " 5": None, "5 ": None, "": None, "x3": None,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "٣": None,
             "-9223372036854775808": -9223372036854775808}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", parse_strict_long(F.col("v")).alias("n")).collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == want


def test_lower_unicode_full_mapping(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΔΟΣ ΣΑ Straße DOG",)], "v string")
    assert df.select(lower_unicode(F.col("v")).alias("l")).first().l == "i̇stanbul οδος σα straße dog"


def test_uniform_draw_is_stable_across_partitioning(spark):
    base = spark.range(5000).select(F.col("id"), (F.col("id") % 7).cast("int").alias("p"))
    a = {r.id: r.u for r in base.select("id", uniform_draw(42, "id", "p").alias("u")).collect()}
    b = {r.id: r.u for r in base.repartition(13).select("id", uniform_draw(42, "id", "p").alias("u")).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    share = sum(1 for u in a.values() if u < 0.25) / len(a)
    assert 0.2 < share < 0.3
    c = {r.id: r.u for r in base.select("id", uniform_draw(7, "id", "p").alias("u")).collect()}
    assert a != c


def test_stamp_pattern_is_twelve_hour(spark):
    df = spark.createDataFrame([("2026-11-15 15:04:05",)], "t string").select(F.to_timestamp("t").alias("t"))
    assert df.select(format_stamp(F.col("t")).alias("s")).first().s == "15-11-2026 03:04:05"


def java_split_whitespace(text):
    """Model of the JVM's split on runs of ASCII white space."""
    import re

    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="ab1 \t\x0b\r#", max_size=8), min_size=1, max_size=30))
def test_whitespace_split_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", split_whitespace_runs(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_split_whitespace(v), repr(v)
