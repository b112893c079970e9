import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from streamgraph.operators.aggregates import sampled_match_estimate
from streamgraph.operators.records import distinct_records
from streamgraph.plans import topic_jobs
from streamgraph.sources.tables import RECORD_SCHEMA
from streamgraph.sources.topics import FileTopic, kafka_batch_options, KafkaTopic

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """Rows of (key, value, partition, offset[, topic]) as topic records."""
    full = []
    for r in rows:
        key, value, part, off = r[:4]
        topic = r[4] if len(r) > 4 else "ops.metrics"
        full.append((key, value, topic, part, off, T0 + dt.timedelta(seconds=off)))
    return spark.createDataFrame(full, RECORD_SCHEMA)


def test_offset_range_is_end_exclusive(spark, scratch):
    df = records(spark, [("k", "job-sm", 0, i) for i in range(5)] + [("k", "job-sm", 1, 2)])
    df.write.parquet(os.path.join(scratch, "metric_records.parquet"))
    got = topic_jobs.offset_range_read(spark, scratch, "ops.metrics", 0, 1, 3)
    assert sorted(r.offset for r in got.collect()) == [1, 2]


def test_grep_literal_case_sensitive(spark):
    df = records(spark, [("a", "job-sm up", 0, 1), ("b", "JOB-SM", 0, 2), ("c", "job-xl", 0, 3), ("d", None, 0, 4),
                         ("e", "job-small", 0, 5)])
    got = sorted(r.value for r in topic_jobs.grep_records(df, "job-sm").collect())
    assert got == ["job-sm up", "job-small"]


def test_rewrite_for_publish(spark):
    df = records(spark, [("a", "job-sm job2", 0, 1), ("b", "job-xl", 0, 2), ("c", "JOB job-sm Job jobjob", 0, 3)])
    got = {(r.key, r.value) for r in topic_jobs.rewrite_for_publish(df).collect()}
    assert got == {("my_key", "WORKER-sm WORKER2"), ("my_key", "JOB WORKER-sm Job WORKERWORKER")}


def test_suffix_and_prefix_render_null(spark):
    df = records(spark, [("k", "hi", 0, 1), (None, None, 0, 2), ("e", "", 0, 3)])
    suf = {(r.key, r.value) for r in topic_jobs.add_suffix(df).collect()}
    assert suf == {("k", "hi TEST"), (None, "null TEST"), ("e", " TEST")}
    pre = {r.value for r in topic_jobs.add_prefix_keyless(df).collect()}
    assert pre == {"Do it hi", "Do it null", "Do it "}
    assert topic_jobs.add_prefix_keyless(df).columns == ["partition", "offset", "value"]


def test_copies_count_once(spark):
    rows = [("a", "x,y,x", 0, 1), ("a", "x,y,x", 0, 1), ("b", "a, b,", 0, 2)]
    df = distinct_records(records(spark, rows))
    assert df.count() == 2
    counts = {r.key: r.records for r in topic_jobs.count_records_by_key(df).collect()}
    assert counts == {"a": 1, "b": 1}


def test_batch_token_counts_windows(spark):
    base = dt.datetime(2026, 11, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("a,b,a", base), ("a, b,", base + dt.timedelta(seconds=1, microseconds=5)), ("a", base + dt.timedelta(seconds=2))]
    df = spark.createDataFrame(rows, "value string, timestamp timestamp")
    got = {(r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start, r.token): r["count"]
           for r in topic_jobs.batch_token_counts(df).collect()}
    w0 = base.replace(tzinfo=None)
    w1 = w0 + dt.timedelta(seconds=2)
    assert got == {(w0, "a"): 3, (w0, "b"): 1, (w0, " b"): 1, (w1, "a"): 1}


def test_sampled_estimate_within_bounds_and_stable(spark, sf001):
    f = 0.25
    est = topic_jobs.sampled_match_count_estimate(spark, sf001).first()
    recs = distinct_records(
        spark.read.parquet(os.path.join(sf001, "metric_records.parquet")).where(F.col("topic") == "ops.metrics")
    )
    n = recs.count()
    m = recs.where(F.col("value").contains("job-sm")).count()
    assert abs(est.estimate - m) <= 5 * math.sqrt(m * (1 - f) / f) + 1 / f
    assert abs(est.sampled - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert est.estimate == est.matches / f
    raw = spark.read.parquet(os.path.join(sf001, "metric_records.parquet")).where(F.col("topic") == "ops.metrics")
    again = sampled_match_estimate(raw.repartition(17), "job-sm", f, 42).first()
    assert (again.sampled, again.matches) == (est.sampled, est.matches)


def test_offset_range_grep_dump_writes_json_once(spark, scratch):
    df = records(spark, [("k", "job-sm,cpu", 0, 10), ("k", "job-xl", 0, 11), ("k", "job-sm", 0, 12), ("j", "job-sm", 0, 99)])
    folder = os.path.join(scratch, "topic")
    df.write.parquet(os.path.join(folder, "metric_records.parquet"))
    out = os.path.join(scratch, "dump")
    src = FileTopic(os.path.join(folder, "metric_records.parquet"))
    topic_jobs.run_offset_range_grep_dump(spark, src, out, start=10, end=13)
    lines = [json.loads(x.value) for x in spark.read.text(out).collect()]
    assert sorted(d["offset"] for d in lines) == [10, 12]
    assert set(lines[0]) == {"key", "value", "topic", "partition", "offset", "timestamp"}
    with pytest.raises(Exception):
        topic_jobs.run_offset_range_grep_dump(spark, src, out, start=10, end=13)


def test_kafka_batch_options_bound_one_partition():
    opts = kafka_batch_options(KafkaTopic("b:9092", "ops.metrics"), 0, 14813580, 14813610)
    assert json.loads(opts["assign"]) == {"ops.metrics": [0]}
    assert json.loads(opts["startingOffsets"]) == {"ops.metrics": {"0": 14813580}}
    assert json.loads(opts["endingOffsets"]) == {"ops.metrics": {"0": 14813610}}


def test_kafka_stream_options():
    from streamgraph.sources.topics import kafka_stream_options

    opts = kafka_stream_options(KafkaTopic("b:9092", "chat.lines", {"kafka.security.protocol": "SSL"}), "latest")
    assert opts["subscribe"] == "chat.lines" and opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "b:9092" and opts["kafka.security.protocol"] == "SSL"


def test_keys_in_several_partitions(spark):
    rows = [("a", "1", 0, 1), ("a", "2", 1, 2), ("a", "2", 1, 2), ("b", "3", 0, 3), ("b", "4", 0, 4), (None, "5", 1, 5),
            (None, "6", 0, 6)]
    df = distinct_records(records(spark, rows))
    got = [tuple(r) for r in topic_jobs.keys_in_several_partitions(df).collect()]
    assert got == [("ops.metrics", "a", 2, 2)]


def test_measurements_are_told_from_other_records(spark):
    good = ["job-sm, cpu, job7, 12.50,", "h,m,j,-3", "h,m,j,0.0,,"]
    bad = [None, "", "h,m,j,1, ", "h,,j,1", "h,m,j,+1", "h,m,j,1.", "h,m,j,1\n", "h,m,j,1,x", "h,m,j"]
    at = dt.datetime(2026, 1, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(v, at) for v in good + bad], "value string, timestamp timestamp")
    measured, rejected = topic_jobs.parse_measurements(records)
    assert sorted(tuple(r) for r in measured.collect()) == [
        (at.date(), "j", "m", -3.0), (at.date(), "j", "m", 0.0), (at.date(), "job7", "cpu", 12.5)
    ]
    assert {r.value for r in rejected.collect()} == set(bad) and rejected.columns == records.columns


def test_silences_at_the_limit_and_to_the_end(spark):
    hours = {"a": [0, 6, 12.5, 20], "b": [1], None: [20, 26.5], "c": [26]}
    start = dt.datetime(2026, 1, 1, 3)
    when = lambda h: start + dt.timedelta(hours=h)
    rows = [(k, h * 3600) for k, hs in hours.items() for h in map(float, hs)]
    records = spark.createDataFrame(rows, "key string, s double").select(
        "key", (F.lit("2026-01-01 03:00:00").cast("timestamp") + F.make_dt_interval(secs=F.col("s").cast("decimal(18,6)"))).alias("timestamp")
    )
    text = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    found = topic_jobs.silences(records).select("key", text("last_seen"), text("resumed_at")).collect()
    want = {("a", 6, 12.5), ("a", 12.5, 20), ("a", 20, None), ("b", 1, None)}
    assert {tuple(r) for r in found} == {(k, str(when(a)), None if b is None else str(when(b))) for k, a, b in want}
