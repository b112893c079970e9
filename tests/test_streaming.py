"""Stream jobs over staged topic files: the final state equals the batch form,
restarts lose and repeat nothing, and following from the end skips what was
already there."""

import datetime
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamgraph.operators.keyed import  minimum_text_protocol
from streamgraph.operators.records import distinct_records
from streamgraph.plans.keyed_jobs import smoothed_sensor_level
from streamgraph.plans.topic_jobs import add_prefix_keyless, chat_sessions, frequent_chat_words, grep_records, readings_near_exception, silent_host_alerts
from streamgraph.sources.tables import RECORD_SCHEMA
from streamgraph.sources.topics import FileTopic
from streamgraph.streaming.protocol import Fold, text_protocol_stream


def split_by_offset(path, topic, parts=3):
    """The topic's rows of a dump, cut into ``parts`` offset ranges; copies of
    a few early records are added to the last part (re-delivered later)."""
    table = pq.read_table(path)
    table = table.filter(pc.equal(table["topic"], topic))
    offs = sorted(set(table["offset"].to_pylist()))
    cuts = [offs[len(offs) * i // parts] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    pieces = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = None
        if lo is not None:
            mask = pc.greater_equal(table["offset"], lo)
        if hi is not None:
            m2 = pc.less(table["offset"], hi)
            mask = m2 if mask is None else pc.and_(mask, m2)
        pieces.append(table.filter(mask))
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 25)])
    return pieces


def bag(rows):
    return Counter(tuple(r) for r in rows)


def stage(folder, piece, i):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{i:03d}.parquet")
    pq.write_table(piece, path)
    stamp = time.time() + i
    os.utime(path, (stamp, stamp))


def drain(query):
    query.awaitTermination(300)
    assert query.exception() is None


def batch_of(spark, pieces):
    rows = pa.concat_tables(pieces)
    return spark.createDataFrame(rows.to_pandas(), RECORD_SCHEMA)


def final_rows(spark, path, key_cols, order_col="batch_id"):
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in key_cols and c != order_col]
    best = df.groupBy(*key_cols).agg(F.max(F.struct(order_col, *rest)).alias("b"))
    return best.select(*key_cols, *[F.col(f"b.{c}").alias(c) for c in rest])


def test_text_protocol_stream_equals_batch(spark, odd_dir, scratch):
    pieces = split_by_offset(os.path.join(odd_dir, "reading_records.parquet"), "sensor.readings")
    src_dir, out, cp = (os.path.join(scratch, x) for x in ("src", "out", "cp"))
    for i, p in enumerate(pieces):
        stage(src_dir, p, i)
    drain(text_protocol_stream(spark, FileTopic(src_dir), out, cp, "available-now", max_files_per_trigger=1))
    got = bag(final_rows(spark, out, ["key"]).select("key", *Fold._fields).collect())
    want = bag(minimum_text_protocol(distinct_records(batch_of(spark, pieces))).collect())
    assert got == want


CHAT = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def stage_rows(folder, rows, i):
    """Stage ``(key, value, offset, second)`` rows as one file of a topic."""
    day = datetime.datetime(2026, 11, 15, tzinfo=datetime.timezone.utc)
    columns = {
        "key": [r[0] for r in rows], "value": [r[1] for r in rows], "topic": ["t"] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()), "offset": [r[2] for r in rows],
        "timestamp": pa.array([day + datetime.timedelta(seconds=r[3]) for r in rows], pa.timestamp("us", "UTC")),
    }
    stage(folder, pa.table(columns), i)


def snapshots_by_hand(rows):
    """Every tick and key with its value, one record at a time."""
    out = {}
    for tick in {r[3] for r in rows if r[0] is not None}:
        for key in {r[0] for r in rows if r[0] is not None and r[3] <= tick}:
            last = max((r[3], r[2], r[1]) for r in rows if r[0] == key and r[3] <= tick)
            out[tick, key] = last[2]
    return out
