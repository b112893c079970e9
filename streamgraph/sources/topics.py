"""Topic sources: bounded reads and live streams of topic records.

A topic location is either a Kafka cluster or a folder of Parquet files with
the record schema (a topic dump, or files staged one per batch). Both give a
DataFrame with :data:`RECORD_SCHEMA` columns, so every operator downstream is
the same.
"""

from __future__ import annotations

import itertools
import json
import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.sources.tables import RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. ``options`` are passed through (``kafka.*``)."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet files with the record schema.

    ``folder`` holds the files; ``glob`` selects them (for instance a single
    dump file). ``topic`` keeps only that topic's records; None keeps all.
    """

    folder: str
    topic: str | None = None
    glob: str = "*.parquet"


def _decode_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def kafka_batch_options(src: KafkaTopic, partition: int, start: int, end: int) -> dict:
    """Options for a bounded Kafka read of one partition, end exclusive."""
    opts = {
        "kafka.bootstrap.servers": src.bootstrap_servers,
        "assign": json.dumps({src.topic: [partition]}),
        "startingOffsets": json.dumps({src.topic: {str(partition): start}}),
        "endingOffsets": json.dumps({src.topic: {str(partition): end}}),
    }
    opts.update(src.options)
    return opts


def kafka_stream_options(src: KafkaTopic, starting: str) -> dict:
    """Options for following a Kafka topic from ``earliest`` or ``latest``."""
    opts = {
        "kafka.bootstrap.servers": src.bootstrap_servers,
        "subscribe": src.topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    opts.update(src.options)
    return opts


def read_records(spark: SparkSession, src) -> DataFrame:
    """All records of a topic location as a batch DataFrame (copies included)."""
    if isinstance(src, KafkaTopic):
        opts = {
            "kafka.bootstrap.servers": src.bootstrap_servers,
            "subscribe": src.topic,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
        }
        opts.update(src.options)
        return _decode_kafka(spark.read.format("kafka").options(**opts).load())
    df = spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", src.glob).parquet(src.folder)
    return df if src.topic is None else df.where(F.col("topic") == F.lit(src.topic))


def read_offset_range(
    spark: SparkSession, src, topic: str, partition: int, start: int, end: int
) -> DataFrame:
    """Records of one partition with ``start <= offset < end`` (copies included).

    On Kafka the range becomes ``assign``/``startingOffsets``/``endingOffsets``
    so only that slice is fetched; on files it is a filter the Parquet reader
    applies to row-group statistics.
    """
    if isinstance(src, KafkaTopic):
        opts = kafka_batch_options(KafkaTopic(src.bootstrap_servers, topic, src.options), partition, start, end)
        return _decode_kafka(spark.read.format("kafka").options(**opts).load())
    df = spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", src.glob).parquet(src.folder)
    return df.where(
        (F.col("topic") == F.lit(topic))
        & (F.col("partition") == F.lit(partition))
        & (F.col("offset") >= F.lit(start))
        & (F.col("offset") < F.lit(end))
    )


_MARKS_SCHEMA = "topic string, partition int, start_offset long, complete boolean"


def _start_marks(spark: SparkSession, src: FileTopic, checkpoint: str) -> DataFrame:
    """For a file topic followed from its end: the highest offset per topic
    partition present at the first start.

    The marks are written beside the checkpoint on the first start and read
    back on every restart, so the starting point never moves. The table has
    one row per topic partition and a last row that says it is complete; a
    folder without it was left by a start that failed, and the next is used.
    """
    for attempt in itertools.count():
        path = os.path.join(checkpoint, f"start_offsets_{attempt}")
        try:
            marks = spark.read.schema(_MARKS_SCHEMA).parquet(path)
            if marks.where("complete").limit(1).count():
                return marks.where("not complete").drop("complete")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            break
    end = spark.createDataFrame([(None, None, None, True)], _MARKS_SCHEMA)
    try:
        existing = read_records(spark, src)
        marks = existing.groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
        marks = marks.withColumn("complete", F.lit(False)).unionByName(end)
    except AnalysisException as exc:  # nothing staged yet: start from the beginning
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        marks = end
    marks.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(_MARKS_SCHEMA).parquet(path).where("not complete").drop("complete")


def stream_records(
    spark: SparkSession,
    src,
    starting: str = "earliest",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a topic as a streaming DataFrame of records.

    ``starting="earliest"`` replays the topic from its oldest record;
    ``"latest"`` sees only records that arrive after the first start. For file
    topics the latter needs ``checkpoint``: the per-partition end offsets at
    first start are kept there (a partition-count-sized map, not data).
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if isinstance(src, KafkaTopic):
        reader = spark.readStream.format("kafka").options(**kafka_stream_options(src, starting))
        return _decode_kafka(reader.load())
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", src.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(src.folder)
    if src.topic is not None:
        df = df.where(F.col("topic") == F.lit(src.topic))
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("following a file topic from its end needs a checkpoint location")
        marks = _start_marks(spark, src, checkpoint)
        df = (
            df.join(F.broadcast(marks), ["topic", "partition"], "left")
            .where(F.col("offset") > F.coalesce(F.col("start_offset"), F.lit(-1).cast("long")))
            .select(*RECORD_SCHEMA.fieldNames())
        )
    return df
