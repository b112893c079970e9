"""Plain-text file sources: lines, numbered lines, edge lists and user files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One row per line of the text files (``value``), plus ``file_path``.

    Files are split across tasks, so large files read in parallel.
    """
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """One row per line with its 1-based line number: ``file_path, line_no, value``.

    Line numbers need each file whole in one task, so this suits files of
    ordinary size; use :func:`read_lines` when numbers are not needed. A final
    line break ends the last line rather than starting an empty one.
    """
    df = spark.read.text(paths, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
    ).select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "value")
