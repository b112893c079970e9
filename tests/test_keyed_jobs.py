import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamgraph.operators.keyed import (
    latest_by_key,
    latest_snapshots,
    minimum_by_key,
    minimum_history,
    minimum_text_history,
    minimum_text_protocol,
    rejected_readings,
    valid_readings,
)
from streamgraph.operators.records import distinct_records
from streamgraph.plans import keyed_jobs
from streamgraph.plans.keyed_jobs import word_occurrence_history
from streamgraph.sources.tables import RECORD_SCHEMA
from streamgraph.streaming.protocol import fold_step

T0 = dt.datetime(2026, 11, 1, 15, 4, 5, tzinfo=dt.timezone.utc)
STAMP = "01-11-2026 03:04:05"

# One key per sequence of values, in record order.
READING_CASES = [
    (["5_a"], (5, "a"), "5_a"),
    (["5_a", "3_b", "4_c"], (3, "b"), f"3_b_end:{STAMP}"),
    (["10_a", "9_b"], (9, "b"), f"9_b_end:{STAMP}"),
    (["3_z", "3_a"], (3, "z"), f"3_z_end:{STAMP}"),
    (["+007_a_x", "8_b"], (7, "a"), f"7_a_end:{STAMP}"),
    (["5_a", "9"], (5, "a"), f"5_a_end:{STAMP}"),
    (["5_a", "1"], (5, "a"), "Not valid value v1 = 5_a  v2 = 1"),
    (["5_a", "x_b", "1_c"], (1, "c"), "Not valid value v1 = Not valid value v1 = 5_a  v2 = x_b  v2 = 1_c"),
]


def reading_records(spark):
    rows = []
    for k, (values, _, _) in enumerate(READING_CASES):
        for i, v in enumerate(values):
            rows.append((f"k{k}", v, "sensor.readings", 0, k * 100 + i, T0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_minimum_golden(spark):
    got = {r.key: (r.n, r.tag) for r in minimum_by_key(valid_readings(reading_records(spark))).collect()}
    assert got == {f"k{k}": want for k, (_, want, _) in enumerate(READING_CASES)}


def full_text(state, errors, values):
    """The protocol's text, from the state before the first error and all values."""
    later = values[len(values) - errors :]
    return "Not valid value v1 = " * errors + state + "".join("  v2 = " + v for v in later)


def test_text_protocol_golden(spark):
    got = {r.key: r for r in minimum_text_protocol(reading_records(spark)).collect()}
    for k, (values, _, want) in enumerate(READING_CASES):
        row = got[f"k{k}"]
        assert row.records == len(values) and full_text(row.state, row.errors, values) == want
        assert row.error_value == (values[-row.errors] if row.errors else None)


def test_text_history_golden(spark):
    got = {(r.key, r.offset): r for r in minimum_text_history(reading_records(spark)).collect()}
    assert len(got) == sum(len(values) for values, _, _ in READING_CASES)
    for k, (values, _, want) in enumerate(READING_CASES):
        first, last = got[f"k{k}", k * 100], got[f"k{k}", k * 100 + len(values) - 1]
        assert (first.state, first.errors) == (values[0], 0)
        assert full_text(last.state, last.errors, values) == want


def test_rejected_reasons(spark):
    rows = [(None, "1_a"), ("k", None), ("k", "x3_ok"), ("k", "123"), ("k", "123_"), ("k", "12.5_ok"), ("k", ""),
            ("k", " 1_a"), ("k", "99999999999999999999_a"), ("k", "1_ok_r3"), ("k", "_ok"), ("k", "+004_ok")]
    df = spark.createDataFrame(
        [(k, v, "sensor.readings", 0, i, T0) for i, (k, v) in enumerate(rows)], RECORD_SCHEMA
    )
    got = {r.offset: r.reason for r in rejected_readings(df).collect()}
    assert got == {0: "null_key", 1: "null_value", 2: "bad_number", 3: "no_tag", 4: "no_tag", 5: "bad_number",
                   6: "bad_number", 7: "bad_number", 8: "bad_number", 10: "bad_number"}


def _java_split(text, d):
    if text == "":
        return [""]
    parts = text.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


_LONG = re.compile(r"[+-]?[0-9]+\Z", re.ASCII)


def _strict_long(text):
    if not _LONG.match(text):
        return None
    n = int(text)
    return n if -(1 << 63) <= n < (1 << 63) else None


def _records_by_key(spark, path, topic):
    df = distinct_records(spark.read.parquet(path).where(F.col("topic") == topic))
    by_key = defaultdict(list)
    for r in df.collect():
        by_key[r.key].append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: (r.partition, r.offset))
    return by_key


def test_text_protocol_matches_fold(spark, odd_dir):
    path = os.path.join(odd_dir, "reading_records.parquet")
    want = {}
    for key, rows in _records_by_key(spark, path, "sensor.readings").items():
        if key is None:
            continue
        state = None
        for r in rows:
            if r.value is None:
                continue
            state = fold_step(state, r.value, r.timestamp.astimezone(dt.timezone.utc).strftime("%d-%m-%Y %I:%M:%S"), r.partition, r.offset)
        if state is not None:
            want[key] = tuple(state)
    got = {r.key: tuple(r)[1:] for r in keyed_jobs.running_minimum_text_protocol(spark, odd_dir).collect()}
    assert got == want


def test_minimum_history_matches_brute_force(spark, odd_dir):
    path = os.path.join(odd_dir, "reading_records.parquet")
    want = {}
    for key, rows in _records_by_key(spark, path, "sensor.readings").items():
        if key is None:
            continue
        best = None
        for r in rows:
            if r.value is None:
                continue
            f = _java_split(r.value, "_")
            n = _strict_long(f[0])
            if n is None or len(f) < 2:
                continue
            if best is None or n < best[0]:
                best = (n, f[1])
            want[(r.partition, r.offset)] = (key, n, f[1], best[0], best[1])
    readings = valid_readings(distinct_records(spark.read.parquet(path).where(F.col("topic") == "sensor.readings")))
    for chunk in (1 << 20, 7):
        got = {(r.partition, r.offset): (r.key, r.n, r.tag, r.min_n, r.min_tag)
               for r in minimum_history(readings, chunk_offsets=chunk).collect()}
        assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_word_history_matches_brute_force(spark, data_root, which):
    sf001 = os.path.join(data_root, which)
    path = os.path.join(sf001, "chat_records.parquet")
    occ = []
    for rows in _records_by_key(spark, path, "chat.lines").values():
        occ.extend(r for r in rows if r.value is not None)
    occ.sort(key=lambda r: (r.partition, r.offset))
    seen = Counter()
    want = {}
    for r in occ:
        for pos, tok in enumerate(_java_split(r.value.lower(), " ")):
            seen[tok] += 1
            want[(r.partition, r.offset, pos)] = (tok, seen[tok])
    got = {(r.partition, r.offset, r.position): (r.token, r.running_count)
           for r in keyed_jobs.running_word_count_history(spark, sf001).collect()}
    assert got == want
    totals = {r.token: r["count"] for r in keyed_jobs.running_word_count(spark, sf001).collect()}
    assert totals == dict(seen)
    recs = distinct_records(spark.read.parquet(path).where(F.col("topic") == "chat.lines"))
    from streamgraph.operators.scans import running_count
    from streamgraph.operators.records import explode_tokens

    toks = explode_tokens(recs.select("partition", "offset", "value"), lower=True, position_col="position")
    small = running_count(toks, "token", tiebreak=["position"], chunk_offsets=50)
    got_small = {(r.partition, r.offset, r.position): (r.token, r.running_count) for r in small.collect()}
    assert got_small == want


def test_snapshots_block_size_invariant_and_as_of(spark, sf001):
    recs = spark.read.parquet(os.path.join(sf001, "chat_records.parquet")).where(F.col("topic") == "chat.lines")
    a = latest_snapshots(recs).groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash("tick_start", "key", "value")).alias("h")).first()
    b = latest_snapshots(recs, expand_block=3).groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash("tick_start", "key", "value")).alias("h")).first()
    assert (a.n, a.h) == (b.n, b.h)
    late = keyed_jobs.latest_value_as_of(spark, sf001, as_of=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(late.collect()) == sorted(keyed_jobs.latest_value_by_key(spark, sf001).collect())


def test_latest_keeps_null_value(spark):
    rows = [("a", "1", 0, 1), ("b", "2", 0, 2), ("a", "3", 0, 3), ("b", "4", 0, 4), ("a", None, 0, 5), (None, "z", 0, 6)]
    df = spark.createDataFrame([(k, v, "t", p, o, T0) for k, v, p, o in rows], RECORD_SCHEMA)
    got = {r.key: r.value for r in latest_by_key(df).collect()}
    assert got == {"a": None, "b": "4"}


def test_running_aggregates_match_brute_force(spark):
    import random

    from streamgraph.operators.scans import running_aggregates

    rng = random.Random(7)
    rows = []
    for off in range(0, 4000, 3):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(9)}"
        val = rng.choice([None, rng.randrange(-50, 50)])
        rows.append((key, rng.randrange(3), off, val))
    df = spark.createDataFrame(rows, "key string, partition int, offset long, v long")
    specs = [
        ("mx_in", "max", F.col("v"), True),
        ("mx_ex", "max", F.col("v"), False),
        ("mn_ex", "min", F.col("v"), False),
        ("sm_in", "sum", F.col("v"), True),
        ("n_ex", "count", None, False),
    ]
    for chunk in (1 << 20, 10):
        got = {(r.partition, r.offset): (r.mx_in, r.mx_ex, r.mn_ex, r.sm_in, r.n_ex)
               for r in running_aggregates(df, "key", specs, chunk_offsets=chunk).collect()}
        seen = defaultdict(list)
        want = {}
        for key, part, off, val in sorted(rows, key=lambda r: (r[1], r[2])):
            before = [x for x in seen[key] if x is not None]
            now = before + ([val] if val is not None else [])
            want[(part, off)] = (
                max(now) if now else None,
                max(before) if before else None,
                min(before) if before else None,
                sum(now),
                len(seen[key]),
            )
            seen[key].append(val)
        assert got == want


def test_histories_do_not_depend_on_input_partitioning(spark, sf001):
    recs = distinct_records(
        spark.read.parquet(os.path.join(sf001, "reading_records.parquet")).where(F.col("topic") == "sensor.readings")
    )
    a = Counter(tuple(r) for r in minimum_history(valid_readings(recs)).collect())
    b = Counter(tuple(r) for r in minimum_history(valid_readings(recs.repartition(13, "offset"))).collect())
    assert a == b
    chat = distinct_records(
        spark.read.parquet(os.path.join(sf001, "chat_records.parquet")).where(F.col("topic") == "chat.lines")
    )
    c = Counter(tuple(r) for r in word_occurrence_history(chat).collect())
    d = Counter(tuple(r) for r in word_occurrence_history(chat.repartition(7)).collect())
    assert c == d


def test_blocked_index_and_next_match_brute_force(spark):
    import random

    from streamgraph.operators.scans import dense_index, next_in_key

    rng = random.Random(3)
    values = sorted(set(rng.randrange(0, 5000) for _ in range(700)))
    df = spark.createDataFrame([(v,) for v in values], "b long")
    for block in (3600, 7):
        got = {r.b: r.idx for r in dense_index(df, "b", "idx", block=block).collect()}
        assert got == {v: i for i, v in enumerate(values)}
    pairs = sorted(set((rng.choice(["hot", "a", "b"]), rng.randrange(0, 3000)) for _ in range(900)))
    kd = spark.createDataFrame(pairs, "key string, i long")
    for block in (4096, 5):
        got = {(r.key, r.i): r.nxt for r in next_in_key(kd, "key", "i", "nxt", block=block).collect()}
        want = {}
        for key in {k for k, _ in pairs}:
            xs = sorted(i for k, i in pairs if k == key)
            for a, b in zip(xs, xs[1:] + [None]):
                want[(key, a)] = b
        assert got == want
