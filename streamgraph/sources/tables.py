"""Schemas of the inputs and a reader for Parquet tables kept one file per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Decoded columns of a topic record. Key and value are nullable; order exists
#: only within a partition, by offset.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

#: Columns that identify a record; rows equal in these are copies of one record.
RECORD_ID = ["topic", "partition", "offset"]

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

NUMBERED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("position", T.StringType(), True),
    ]
)

RELATION_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType(), True),
        T.StructField("dst", T.LongType(), True),
        T.StructField("attr", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
