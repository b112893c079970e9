"""Jobs keeping state per key: running word counts, running minimums of sensor
readings, and the latest value per key with its snapshots.

Each ``*(spark, data_dir)`` function is the batch form of a stream job in
:mod:`streamgraph.streaming.jobs`: the final table (or the full changelog)
that the stream produces once every record has been read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.operators.aggregates import token_counts
from streamgraph.operators.keyed import (
    latest_as_of,
    latest_by_key,
    latest_snapshots,
    minimum_by_key,
    minimum_history,
    minimum_text_history,
    minimum_text_protocol,
    rejected_readings,
    valid_readings,
)
from streamgraph.operators.records import distinct_records, explode_tokens
from streamgraph.operators.scans import running_count
from streamgraph.operators.user_logic import ordered_reduce
from streamgraph.plans.topic_jobs import CHAT, READINGS, topic_dump
from streamgraph.sinks.topics import publish_batch
from streamgraph.sources.topics import read_records

DEFAULT_AS_OF = datetime(2026, 11, 15, 12, 0, 0, tzinfo=timezone.utc)


def _chat(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    return read_records(spark, topic_dump(data_dir, "chat_records", topic))


def _readings(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    return read_records(spark, topic_dump(data_dir, "reading_records", topic))


def running_word_count(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """Final cumulative count of lower-cased, space-separated words: ``token, count``."""
    recs = distinct_records(_chat(spark, data_dir, topic), ["value"])
    return token_counts(recs, "value", " ", lower=True)


def word_occurrence_history(records: DataFrame) -> DataFrame:
    """Per word occurrence, the count of that word so far in record order
    (partition, offset, position): ``partition, offset, position, token, running_count``.

    ``records`` must hold each record once. The running count is a two-level
    scan (see :mod:`streamgraph.operators.scans`), so a very frequent word is
    counted across many tasks rather than one.
    """
    toks = explode_tokens(
        records.select("partition", "offset", "value"), "value", " ", lower=True, position_col="position"
    )
    hist = running_count(toks, "token", tiebreak=["position"])
    return hist.select("partition", "offset", "position", "token", "running_count")


def running_word_count_history(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """The changelog of the running word count, one row per word occurrence."""
    recs = distinct_records(_chat(spark, data_dir, topic), ["partition", "offset", "value"])
    return word_occurrence_history(recs)


def running_minimum_reading(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    """Per sensor key, the smallest valid reading: ``key, n, tag, partition, offset``."""
    return minimum_by_key(valid_readings(_readings(spark, data_dir, topic)))


def running_minimum_history(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    """For each valid reading, the key's minimum up to it (the running minimum's changelog)."""
    readings = valid_readings(
        distinct_records(_readings(spark, data_dir, topic), ["key", "value", "partition", "offset"])
    )
    return minimum_history(readings)


def quarantine_malformed_readings(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    """Readings the running minimum cannot use, with the reason:
    ``partition, offset, key, value, reason``."""
    rejected = rejected_readings(_readings(spark, data_dir, topic))
    return distinct_records(rejected, ["partition", "offset", "key", "value", "reason"]).select(
        "partition", "offset", "key", "value", "reason"
    )


def running_minimum_text_history(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    """Per sensor reading, the text state of the running minimum after it:
    ``partition, offset, key, value, errors, state``."""
    recs = distinct_records(_readings(spark, data_dir, topic), ["key", "value", "partition", "offset", "timestamp"])
    return minimum_text_history(recs)


def run_running_minimum_text_history(spark: SparkSession, data_dir: str, target) -> DataFrame:
    """Publish the text states to ``target``, a Kafka topic such as
    ``test_minimum2_output`` or a folder, and return them."""
    history = running_minimum_text_history(spark, data_dir)
    publish_batch(history.withColumnRenamed("value", "reading"), 0, target, ["partition", "offset", "key", "reading", "errors", "state"])
    return history


def running_minimum_text_protocol(spark: SparkSession, data_dir: str, topic: str = READINGS) -> DataFrame:
    """Per key, the final state of the running minimum in its original text
    form, stamped with record time, and its first error and their number."""
    recs = distinct_records(_readings(spark, data_dir, topic), ["key", "value", "partition", "offset", "timestamp"])
    return minimum_text_protocol(recs)


def latest_value_by_key(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """Per key, the value of its last record: ``key, value, partition, offset``."""
    return latest_by_key(_chat(spark, data_dir, topic).select("key", "value", "partition", "offset"))


def latest_value_as_of(spark: SparkSession, data_dir: str, topic: str = CHAT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per key, the latest value among records stamped at or before ``as_of``."""
    recs = _chat(spark, data_dir, topic).select("key", "value", "partition", "offset", "timestamp")
    return latest_as_of(recs, F.lit(as_of))


def latest_value_snapshots(spark: SparkSession, data_dir: str, topic: str = CHAT, tick_seconds: int = 1) -> DataFrame:
    """At every 1-second record-time tick, every key seen so far with its latest
    value: ``tick_start, key, value``."""
    recs = _chat(spark, data_dir, topic).select("key", "value", "partition", "offset", "timestamp")
    return latest_snapshots(recs, tick_seconds)


def smooth(level: float, reading: float) -> float:
    """The exponentially smoothed level after one more reading."""
    return 0.9 * level + 0.1 * reading


def smoothed_sensor_level(spark: SparkSession, data_dir: str, topic: str = READINGS, reducer=smooth) -> DataFrame:
    """Each sensor's valid readings folded in record order by ``reducer(level,
    reading)``, from the first reading on: ``key, level, readings``."""
    recs = distinct_records(_readings(spark, data_dir, topic), ["key", "value", "partition", "offset"])
    readings = valid_readings(recs).withColumn("n", F.col("n").cast("double"))
    folded = ordered_reduce(readings, "key", "n", reducer, out_type="double")
    return folded.select("key", F.col("state").alias("level"), F.col("records").alias("readings"))
