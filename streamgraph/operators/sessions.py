"""Sessions: bursts of a key's records, separated by a pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(records: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """``key, session_start, session_end, messages`` of records with a key.

    Records that follow each other by at most ``pause_seconds`` are in one session.
    ``records`` must hold each record once; arrival order doesn't matter. Those in
    one stretch of that length belong together anyway. They are counted first, so
    a busy key has one row per stretch when its sessions are put together.
    """
    stretch = F.floor(F.unix_micros("timestamp") / F.lit(int(pause_seconds) * 1_000_000)).alias("stretch")
    parts = records.where("key is not null and timestamp is not null").groupBy("key", stretch).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages")
    )
    return merge_sessions(parts.drop("stretch"), pause_seconds)


def merge_sessions(parts: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """Sessions of all records from sessions of some each: those that overlap or
    lie at most ``pause_seconds`` apart become one."""
    in_order = Window.partitionBy("key").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(ended) > int(pause_seconds) * 1_000_000
    numbered = parts.withColumn("_first", apart.cast("int")).withColumn("_nth", F.sum(F.coalesce("_first", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("key", "_nth").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("messages").alias("messages")
    ).drop("_nth")
