"""Addresses, pages and archives on small, invented rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from streamgraph.llm import url_filters, warc
from streamgraph.session import new_folder

RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("ok.bad.com", "/x/", "allow")]


def test_rules_and_aliases(spark):
    rows = [
        (1, "http://BAD.com/x/1#top", "allow?"), (2, "http://ok.bad.com/x/1", ""), (3, "https://notbad.com/x/1", None), (4, None, None), (5, "no host", ""),
        (6, "https://alias.org/p/?utm_source=feed", ""), (6, "https://alias.org/p/?utm_source=feed", ""), (7, "http://far.org/q", ""), (8, "http://both.org/", ""),
    ]
    links = [("http://far.org/q", "http://alias.org/p"), ("http://alias.org/p", "http://bad.com/x/9"), ("http://both.org", "http://bad.com/x/8"), ("http://both.org", "http://a.com/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_filters.judge(pages, rules, spark.createDataFrame(links, "source string, target string")).collect()
    assert sorted((r.id, r.rule, r.verdict) for r in judged if r.id < 4) == [(1, "bad.com/x/", "block"), (2, "ok.bad.com/x/", "allow"), (3, "com/", "allow")]
    assert sorted((r.id, r.verdict) for r in judged if r.id > 3) == [(4, "allow"), (5, "allow"), (6, "block"), (6, "block"), (7, "block"), (8, "allow")]
    html = '<link href="http://bad.com/x/1" rel="canonical"><meta http-equiv=refresh content="0; url=http://b.org/">'
    found = url_filters.links_in_pages(spark.createDataFrame([("u", html), ("v", None)], "url string, html string"))
    assert sorted(r.target for r in found.collect()) == ["http://b.org/", "http://bad.com/x/1"]


def test_relative_links_start_from_the_page(spark):
    base = "http://a.net/d/old?q=1#top"
    expected = {
        "/es/new": "http://a.net/es/new", "//b.org/x": "http://b.org/x", "new": "http://a.net/d/new", "../es/./new": "http://a.net/es/new", "../../..": "http://a.net/",
        "?q=2": "http://a.net/d/old?q=2", "#end": "http://a.net/d/old?q=1#end", "https://c.org/a/../b?u=/../": "https://c.org/b?u=/../",
    }
    targets = spark.createDataFrame([(t,) for t in expected], "target string")
    assert {r.target: r.found for r in targets.select("target", url_filters.resolve(F.col("target"), F.lit(base)).alias("found")).collect()} == expected
    rows = [
        (1, "http://a.net/old", "<meta http-equiv=refresh content=\"0; url='/es/new'\">"), (2, "http://b.net", "<link rel=canonical href=es/new>"),
        (3, "http://c.net/x", '<base href="/es/"><link rel="canonical" href="new">'), (4, "http://d.net/x", "<link rel=canonical href=y>"), (5, None, "<link rel=canonical href=y>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.source: r.target for r in url_filters.links_in_pages(pages).collect()}
    assert found == {"http://a.net/old": "http://a.net/es/new", "http://b.net": "http://b.net/es/new", "http://c.net/x": "http://c.net/es/new", "http://d.net/x": "http://d.net/y"}


def test_archives_round_trip(spark):
    rows = [(5, "http://a\r\nb", "é😀" * 90_000), (2, "u", "x" * 100), (3, None, "x" * 100), (4, "u", None), (8, "u", "short"), (9, "u", "short"), (11, "q", "WARC/1.1\r\n\r\n" * 9000), (11, "q", "WARC/1.1\r\n\r\n" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = new_folder(spark, "archive")
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark, folder).collect()
    assert sorted(int(r.id) for r in found) == sorted(r[0] for r in rows)
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for r in found:
        payload = payloads[int(r.id)]
        assert r.intact and r.payload_bytes == len(payload) and r.digest == hashlib.sha256(payload).hexdigest()
        assert (r.type, r.refers_to) == (("revisit", "2") if r.id == "3" else ("response", None))
        assert r.payload == (b"" if r.id == "3" else payload)


def test_missing_segment_is_noticed(spark):
    rows = [("a", "response", None, 1, None, b"one"), ("a:3", "continuation", "a", 3, 9, b"end")]
    segments = spark.createDataFrame(rows, "id string, type string, origin string, number int, total long, block binary")
    for name in ("url", "refers_to", "digest"):
        segments = segments.withColumn(name, F.lit(None).cast("string"))
    whole = segments.unionByName(segments.limit(1).withColumns({"id": F.lit("a:2"), "type": F.lit("continuation"), "origin": F.lit("a"), "number": F.lit(2), "block": F.lit(b"two")}))
    assert warc.reassemble(segments).first().block is None
    assert bytes(warc.reassemble(whole).first().block) == b"onetwoend"
