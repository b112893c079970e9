"""File sinks. Each writes a new folder and fails if it exists, so a job can
never silently overwrite earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column to a new folder."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def save_text_pairs(df: DataFrame, word: str, count: str, path: str) -> None:
    """Write ``(<word>,<count>)`` lines to a new folder."""
    line = F.format_string("(%s,%d)", F.col(word), F.col(count))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def save_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (all columns, nulls included) to a new folder."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected rows, with their text, to a new quarantine folder (Parquet)."""
    rejected.write.mode("errorifexists").parquet(path)
