"""Summaries of bounded size that can be merged: frequent values and percentiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a percentile sketch; its ranks are off by 0.3 % or less.
RANK_SIZE = 2000
PERCENTILES = (0.5, 0.95, 0.99)


def count_sketch(values: DataFrame, column: str, error: float = 1e-4) -> DataFrame:
    """One row ``sketch, total``: the frequent values of ``column`` and the number
    of all. A count is too high by at most ``error`` times the total."""
    size = F.lit(math.ceil(4 / error))
    return values.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k_accumulate", column, size).alias("sketch"), F.count(F.lit(1)).alias("total")
    )


def merge_count_sketches(sketches: DataFrame, error: float = 1e-4) -> DataFrame:
    """One row as of :func:`count_sketch` for the values of all ``sketches``."""
    size = F.lit(math.ceil(4 / error))
    return sketches.agg(F.call_function("approx_top_k_combine", "sketch", size).alias("sketch"), F.sum("total").alias("total"))


def frequent_values(sketch: DataFrame, share: float = 1e-3, column: str = "value") -> DataFrame:
    """``<column>, count``: the values that make up ``share`` of all or more."""
    most = F.lit(math.ceil(1.2 / share))
    items = sketch.where("total > 0").select("total", F.inline(F.call_function("approx_top_k_estimate", "sketch", most)))
    return items.where(F.col("count") >= share * F.col("total")).select(F.col("item").alias(column), "count")


def sliding_percentiles(measured: DataFrame, hours: int = 24) -> DataFrame:
    """Per metric and window of ``hours``, one starting at each full hour (UTC):
    ``window_start, metric, measurements, p50, p95, p99``.

    ``measured`` has ``metric, number, timestamp``. Every hour is summarised once,
    and its summary merged into each window that holds it. Windows without a
    measurement of the metric give no row.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    hourly = measured.where("timestamp is not null").groupBy("metric", hour).agg(
        F.kll_sketch_agg_double("number", RANK_SIZE).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    windows = hourly.select("metric", "sketch", "n", F.explode(F.sequence(F.col("hour") - (hours - 1), F.col("hour"))).alias("start"))
    merged = windows.groupBy("start", "metric").agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n").alias("measurements"))
    found = merged.select("*", F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, PERCENTILES))).alias("p"))
    return found.select(
        F.timestamp_seconds(F.col("start") * 3600).alias("window_start"), "metric", "measurements",
        *[F.col("p")[i].alias(f"p{round(100 * q)}") for i, q in enumerate(PERCENTILES)],
    )
