"""Jobs over topic records: bounded reads, landing, counts, greps and rewrites.

Each ``*(spark, data_dir)`` function reads a topic dump table from
``data_dir`` and returns its result as a batch DataFrame. The stream jobs of
the same names in :mod:`streamgraph.streaming.jobs` apply the same transforms
to live topics; the batch forms here are what they converge to once every
record has arrived.

A record is one ``(topic, partition, offset)``: rows repeating those are
re-delivered copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgraph.functions import concat_text, split_keep_leading
from streamgraph.operators.aggregates import sampled_match_estimate, token_counts
from streamgraph.operators.records import distinct_records, explode_tokens, filter_contains, rewrite_values, spread_rows
from streamgraph.operators.scans import running_aggregates
from streamgraph.operators.sessions import sessions
from streamgraph.operators.sketches import count_sketch, frequent_values, sliding_percentiles
from streamgraph.operators.time_joins import close_in_time, latest_before
from streamgraph.sinks.files import save_json_lines, write_quarantine
from streamgraph.sources.tables import RECORD_ID, RECORD_SCHEMA, table_path
from streamgraph.sources.topics import FileTopic, read_offset_range, read_records

METRICS = "ops.metrics"
CHAT = "chat.lines"
READINGS = "sensor.readings"


def topic_dump(data_dir: str, table: str, topic: str | None) -> FileTopic:
    """The file topic for a dump table ``<table>.parquet`` (a file or a folder of
    Parquet files) in ``data_dir``."""
    return FileTopic(folder=table_path(data_dir, table), topic=topic)


RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()


def offset_range_read(
    spark: SparkSession,
    data_dir: str,
    topic: str = METRICS,
    partition: int = 0,
    start: int = 14813580,
    end: int = 14813610,
) -> DataFrame:
    """Records of one partition with ``start <= offset < end``, one row per record."""
    src = topic_dump(data_dir, "metric_records", None)
    return distinct_records(read_offset_range(spark, src, topic, partition, start, end)).select(*RECORD_COLUMNS)


def offset_range_grep(
    spark: SparkSession,
    data_dir: str,
    topic: str = METRICS,
    partition: int = 0,
    start: int = 14813580,
    end: int = 14813610,
    term: str = "job-sm",
) -> DataFrame:
    """Records of an offset range whose value contains ``term``."""
    rng = read_offset_range(spark, topic_dump(data_dir, "metric_records", None), topic, partition, start, end)
    return distinct_records(filter_contains(rng, term)).select(*RECORD_COLUMNS)


def offset_range_grep_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset-range grep with its default parameters."""
    return offset_range_grep(spark, data_dir)


def run_offset_range_grep_dump(
    spark: SparkSession,
    src,
    output_path: str,
    topic: str = METRICS,
    partition: int = 0,
    start: int = 14813580,
    end: int = 14813610,
    term: str = "job-sm",
) -> DataFrame:
    """Read an offset range of a topic, keep records containing a term and save
    them as JSON lines to a new folder (failing if it exists)."""
    rng = read_offset_range(spark, src, topic, partition, start, end)
    matches = distinct_records(filter_contains(rng, term)).select(*RECORD_COLUMNS)
    save_json_lines(matches, output_path)
    return matches


def partition_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, first and last offsets, the next offset to
    read at the end, and the earliest and latest record timestamps."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", None))
    recs = recs.select("topic", "partition", "offset", "timestamp")
    bounds = recs.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return bounds.select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") + 1).alias("next_offset"),
        "min_timestamp",
        "max_timestamp",
    )


def land_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the dump once, all topics, values byte for byte."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", None))
    return distinct_records(recs).select(*RECORD_COLUMNS)


def sampled_match_count_estimate(
    spark: SparkSession,
    data_dir: str,
    topic: str = METRICS,
    term: str = "job-sm",
    fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Estimate the records containing ``term`` from a ``fraction`` sample."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    return sampled_match_estimate(recs, term, fraction, seed)


def comma_token_counts(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """Comma-separated tokens over every record of the topic: ``token, count``."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    recs = distinct_records(spread_rows(recs, *RECORD_ID), ["value"])
    return token_counts(recs, "value", ",")


def batch_token_counts(records: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Comma-separated token counts per tumbling record-time window:
    ``window_start, token, count``."""
    win = F.window(F.col("timestamp"), f"{int(batch_seconds)} seconds").start.alias("window_start")
    toks = records.select(win, F.explode(split_keep_leading(F.col("value"), ",")).alias("token"))
    return toks.groupBy("window_start", "token").agg(F.count(F.lit(1)).alias("count"))


def stream_batch_token_counts(
    spark: SparkSession, data_dir: str, topic: str = METRICS, batch_seconds: int = 2
) -> DataFrame:
    """Token counts restarting in every 2-second window of record time."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    recs = distinct_records(spread_rows(recs, *RECORD_ID), ["value", "timestamp"])
    return batch_token_counts(recs, batch_seconds)


def count_records_by_key(records: DataFrame) -> DataFrame:
    """Records per non-null key: ``key, records``."""
    keyed = records.where(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def record_count_by_key(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """Final running count of records per key of the metrics topic."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    recs = distinct_records(spread_rows(recs, *RECORD_ID), ["key"])
    return count_records_by_key(recs)


def grep_records(records: DataFrame, term: str) -> DataFrame:
    """Records whose value contains ``term``; NULL values never match."""
    return filter_contains(records, term).select(*RECORD_COLUMNS)


def stream_grep_preview(spark: SparkSession, data_dir: str, topic: str = METRICS, term: str = "job-sm") -> DataFrame:
    """Every record of the topic containing ``term``: what the grep stream shows
    once the whole topic has arrived."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    return distinct_records(grep_records(recs, term))


def rewrite_for_publish(
    records: DataFrame, term: str = "job-sm", old: str = "job", new: str = "WORKER", out_key: str = "my_key"
) -> DataFrame:
    """Keep records containing ``term``, replace every ``old`` with ``new`` in
    the value, and key them all with ``out_key``: ``partition, offset, key, value``."""
    kept = rewrite_values(filter_contains(records, term), old, new)
    return kept.select("partition", "offset", F.lit(out_key).alias("key"), "value")


def stream_rewrite_publish(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """The rewritten records the rewrite stream publishes."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    kept = distinct_records(filter_contains(recs, "job-sm"), ["partition", "offset", "value"])
    return rewrite_for_publish(kept)


def add_suffix(records: DataFrame, suffix: str = " TEST") -> DataFrame:
    """``partition, offset, key, value + suffix``; a NULL value renders as ``null``."""
    return records.select("partition", "offset", "key", concat_text(F.col("value"), suffix).alias("value"))


def add_prefix_keyless(records: DataFrame, prefix: str = "Do it ") -> DataFrame:
    """``partition, offset, prefix + value`` with no key; NULL renders as ``null``."""
    return records.select("partition", "offset", concat_text(prefix, F.col("value")).alias("value"))


def stream_suffix_republish(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """Every chat record with `` TEST`` appended, key kept."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "chat_records", topic)), ["key", "value"])
    return add_suffix(recs)


def stream_prefix_keyless_resumable(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """Every chat record prefixed with ``Do it `` and published without a key."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "chat_records", topic)), ["value"])
    return add_prefix_keyless(recs)


def lateness_by_partition(records: DataFrame) -> DataFrame:
    """Per topic partition, how many records arrived late and by how much.

    A record is late when its timestamp is before the latest timestamp of
    the lower offsets of its partition; its lateness is that difference.
    ``records`` must hold each record once. The running maximum is a
    two-level scan over offset chunks, since one partition is a large share
    of a topic. Columns: ``topic, partition, records, late_records,
    max_lateness_seconds``.
    """
    keyed = records.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("_tp"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
    scanned = running_aggregates(keyed, "_tp", [("_before", "max", F.col("timestamp"), False)])
    lateness = F.unix_micros(F.col("_before")) - F.unix_micros(F.col("timestamp"))
    flagged = scanned.select("topic", "partition", F.when(lateness > 0, lateness).alias("_late_us"))
    return flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_late_us").alias("late_records"),
        (F.coalesce(F.max("_late_us"), F.lit(0)) / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
    )


def late_records_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival profile of every partition of the metrics dump."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "metric_records", None)), ["timestamp"])
    return lateness_by_partition(recs)


def throughput_by_minute(records: DataFrame) -> DataFrame:
    """Records and value bytes per topic partition and minute of record time:
    ``topic, partition, minute_start, records, value_bytes``.

    ``records`` must hold each record once; a NULL value counts as a record
    of 0 bytes. Late records count in the minute of their own timestamp.
    """
    minute = F.window(F.col("timestamp"), "1 minute").start.alias("minute_start")
    size = F.coalesce(F.octet_length(F.col("value")), F.lit(0)).cast("long")
    return records.groupBy("topic", "partition", minute).agg(
        F.count(F.lit(1)).alias("records"), F.sum(size).alias("value_bytes")
    )


def topic_throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute traffic of every partition of the metrics dump."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "metric_records", None)), ["value", "timestamp"])
    return throughput_by_minute(recs)


def keys_in_several_partitions(records: DataFrame) -> DataFrame:
    """Keys of a topic seen in more than one partition: ``topic, key,
    partitions, records``.

    Per-key jobs order a key's records by (partition, offset), which is
    arrival order only while a key stays in one partition; this lists the
    keys for which that does not hold. ``records`` must hold each record
    once; null keys are not keys.
    """
    per_key = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_key.where(F.col("partitions") > 1)


def keys_spanning_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the metrics dump that appear in more than one partition."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "metric_records", None)), ["key"])
    return keys_in_several_partitions(recs)


def parse_measurements(records: DataFrame, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(measurements, rejected)`` of records ``<host>, <metric>, <job>, <number>``.

    Spaces around the four fields and commas at the end don't matter. A
    measurement has the record's columns ``keep``, ``day`` (UTC), ``job``, ``metric``
    and ``number``; a record of any other form, a NULL value included, is rejected
    as it is.
    """
    fields = F.transform(split_keep_leading(F.col("value"), ","), lambda f: F.trim(f))
    fits = (F.size("_f") == 4) & ~F.array_contains("_f", "") & F.get("_f", F.lit(3)).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    parsed = records.withColumn("_f", fields).withColumn("_fits", F.coalesce(fits, F.lit(False)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    measured = parsed.where("_fits").select(
        *keep, day.alias("day"), F.col("_f")[2].alias("job"), F.col("_f")[1].alias("metric"), F.col("_f")[3].cast("double").alias("number")
    )
    return measured, parsed.where("not _fits").drop("_f", "_fits")


def daily_summary(measured: DataFrame) -> DataFrame:
    """Per day, job and metric: ``measurements, min_value, max_value, mean_value,
    p95_value``, the last the smallest number that 95 % don't exceed.

    Equal numbers are counted before any group is put together; its distinct
    numbers are then sorted, not held in memory.
    """
    group = ["day", "job", "metric"]
    counted = measured.groupBy(*group, "number").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    up_to = F.sum("n").over(whole.orderBy("number"))
    placed = counted.withColumn("up_to", up_to).withColumn("total", F.sum("n").over(whole))
    return placed.groupBy(*group).agg(
        F.sum("n").alias("measurements"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("n") * F.col("number")) / F.sum("n")).alias("mean_value"),
        F.min(F.when(100 * F.col("up_to") >= 95 * F.col("total"), F.col("number"))).alias("p95_value"),
    )


def job_metric_daily_summary(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """Measurements of the metrics topic, summarised per day, job and metric."""
    recs = read_records(spark, topic_dump(data_dir, "metric_records", topic))
    measured, _ = parse_measurements(distinct_records(recs, ["value", "timestamp"]))
    return daily_summary(measured)


def run_job_metric_daily_summary(spark: SparkSession, src, quarantine_path: str) -> DataFrame:
    """Summarise a topic's measurements; write the records that are none to a
    new quarantine folder."""
    measured, rejected = parse_measurements(distinct_records(read_records(spark, src)))
    write_quarantine(rejected, quarantine_path)
    return daily_summary(measured)


def trending_words(records: DataFrame, top: int = 10) -> DataFrame:
    """Per hour (UTC), the words whose use rose most against the hour before:
    ``hour_start, place, word, count, previous_count, score``.

    With ``c`` uses now and ``p`` before, the score is ``(c - p)^2 / (p + 1)``;
    ties go to the larger count, then to the smaller word. ``records`` must hold
    each record once. Words are lower-cased; the empty one doesn't count.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    words = explode_tokens(records.select(hour, "value"), "value", " ", lower=True, token_col="word").where("word != ''")
    counts = words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))
    # every count is its own hour's and the next one's previous count
    later = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    pairs = counts.select("*", later).groupBy((F.col("hour") + F.col("later")).alias("hour"), "word").agg(
        F.sum(F.col("n") * (1 - F.col("later"))).alias("count"), F.sum(F.col("n") * F.col("later")).alias("previous_count")
    )
    rise = (F.col("count") - F.col("previous_count")).cast("double")
    scored = pairs.where("count > previous_count").withColumn("score", rise * rise / (F.col("previous_count") + 1))
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score"), F.desc("count"), "word"))
    listed = scored.withColumn("place", place).where(F.col("place") <= top)
    return listed.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "place", "word", "count", "previous_count", "score")


def trending_chat_words(spark: SparkSession, data_dir: str, topic: str = CHAT) -> DataFrame:
    """The ten words that rose most in each hour of the chat topic."""
    recs = read_records(spark, topic_dump(data_dir, "chat_records", topic))
    return trending_words(distinct_records(recs, ["value", "timestamp"]))


def activity(records: DataFrame, limit_seconds: int = 6 * 3600) -> DataFrame:
    """``key, stretch, first, last``: a key's first and last timestamps, in
    microseconds, in each stretch of ``limit_seconds`` in which it sent something.

    No longer silence fits inside a stretch, so this is all that is compared.
    """
    at = F.unix_micros("timestamp")
    stretch = F.floor(at / (int(limit_seconds) * 1_000_000)).alias("stretch")
    return records.groupBy("key", stretch).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def silences_between(active: DataFrame, end: int | None, limit_seconds: int = 6 * 3600) -> DataFrame:
    """The silences of :func:`silences` from the rows of :func:`activity` and the
    topic's latest timestamp in microseconds."""
    following = F.lead("first").over(Window.partitionBy("key").orderBy("stretch"))
    silent = F.coalesce("next", F.lit(end)) - F.col("last") > int(limit_seconds) * 1_000_000
    gaps = active.where("key is not null").withColumn("next", following).where(silent)
    return gaps.select("key", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("next").alias("resumed_at"))


def silences(records: DataFrame, limit_seconds: int = 6 * 3600) -> DataFrame:
    """Spans of more than ``limit_seconds`` in which a key sent nothing:
    ``key, last_seen, resumed_at``, the last NULL if it is silent to the end.

    The end is the latest timestamp of all ``records``, null keys included.
    """
    end = records.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    return silences_between(activity(records.where("key is not null"), limit_seconds), end, limit_seconds)


def silent_host_alerts(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """Hosts of the metrics topic that fell silent for more than six hours."""
    return silences(read_records(spark, topic_dump(data_dir, "metric_records", topic)).select("key", "timestamp"))


def chat_sessions(spark: SparkSession, data_dir: str, topic: str = CHAT, pause_seconds: int = 600) -> DataFrame:
    """Each room's bursts of messages: ``key, session_start, session_end, messages``."""
    recs = read_records(spark, topic_dump(data_dir, "chat_records", topic))
    return sessions(distinct_records(recs, ["key", "timestamp"]), pause_seconds)


def chat_words(records: DataFrame) -> DataFrame:
    """``word``: the lower-cased, space-separated words of all values."""
    return explode_tokens(records.select("value"), "value", " ", lower=True, token_col="word").where("word != ''")


def frequent_chat_words(spark: SparkSession, data_dir: str, topic: str = CHAT, share: float = 1e-3) -> DataFrame:
    """Words that make up ``share`` of the chat topic's words, with their
    estimated numbers: ``word, count``."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "chat_records", topic)), ["value"])
    return frequent_values(count_sketch(chat_words(recs), "word"), share, "word")


def sliding_metric_percentiles(spark: SparkSession, data_dir: str, topic: str = METRICS) -> DataFrame:
    """Per metric and 24 hours, from each full hour on: ``window_start, metric,
    measurements, p50, p95, p99``."""
    recs = distinct_records(read_records(spark, topic_dump(data_dir, "metric_records", topic)), ["value", "timestamp"])
    return sliding_percentiles(parse_measurements(recs, ["timestamp"])[0])


def temperature_at_reading(
    spark: SparkSession, data_dir: str, host: str = "gw-ingest-00", metric: str = "temp_°C"
) -> DataFrame:
    """Every sensor reading with the temperature that ``host`` measured last before
    it: the reading's columns, ``measured_at`` and ``temperature``."""
    readings = distinct_records(read_records(spark, topic_dump(data_dir, "reading_records", READINGS)))
    readings = readings.select("partition", "offset", "key", "value", "timestamp")
    recs = read_records(spark, topic_dump(data_dir, "metric_records", METRICS)).where(F.col("key") == host)
    measured, _ = parse_measurements(recs.where(F.col("value").contains(metric)), ["timestamp", "partition", "offset"])
    facts = measured.where(F.col("metric") == metric).select("timestamp", "partition", "offset", "number")
    found = latest_before(readings, facts, ["partition", "offset"])
    return found.select(*readings.columns, F.col("fact.timestamp").alias("measured_at"), F.col("fact.number").alias("temperature"))


def near_exceptions(metrics: DataFrame, readings: DataFrame, term: str = "Exception", seconds: int = 300) -> DataFrame:
    """One row per record of ``metrics`` that contains ``term`` and reading at most
    ``seconds`` from it; both hold each record once, and may be streams."""
    exceptions = filter_contains(metrics, term).select(
        F.col("partition").alias("exception_partition"), F.col("offset").alias("exception_offset"), F.col("key").alias("host"), F.col("timestamp").alias("exception_at")
    )
    read = readings.select(
        F.col("partition").alias("reading_partition"), F.col("offset").alias("reading_offset"), F.col("key").alias("sensor"), "value", F.col("timestamp").alias("reading_at")
    )
    return close_in_time(exceptions, read, seconds, "exception_at", "reading_at")


def readings_near_exception(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor readings within five minutes of an exception on any host."""
    metrics = filter_contains(read_records(spark, topic_dump(data_dir, "metric_records", METRICS)), "Exception")
    readings = read_records(spark, topic_dump(data_dir, "reading_records", READINGS))
    return near_exceptions(distinct_records(metrics), distinct_records(readings))
