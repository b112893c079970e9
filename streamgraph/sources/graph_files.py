"""Parsers for graph text files: edge lists and ``id,name`` user files.

Both take a DataFrame of lines (``value``) and return the parsed rows and the
rejected lines, so a job can load what is good and quarantine the rest.
Parsing is a narrow projection; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.functions import parse_strict_long, split_keep_leading, split_whitespace_runs


def classify_edge_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``status`` (``skipped``, ``accepted`` or ``rejected``), ``src`` and ``dst``.

    Empty lines and lines starting with ``#`` are skipped. Other lines are
    split at runs of ASCII white space; a line is accepted when its first two
    fields are 64-bit integers (optional sign, ASCII digits). Extra fields are
    ignored.
    """
    v = F.col(column)
    fields = split_whitespace_runs(v)
    src = parse_strict_long(F.get(fields, 0))
    dst = parse_strict_long(F.get(fields, 1))
    skipped = (v == F.lit("")) | v.startswith("#")
    status = (
        F.when(v.isNull() | skipped, F.lit("skipped"))
        .when(src.isNotNull() & dst.isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return lines.select("*", status.alias("status"), src.alias("src"), dst.alias("dst"))


def parse_edge_lines(
    lines: DataFrame, column: str = "value", canonical: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(edges, rejected)``: one ``(src, dst)`` row per accepted line (repeats
    and self-loops kept), and the rejected lines with their text. With
    ``canonical`` every edge is oriented from its smaller to its larger id."""
    c = classify_edge_lines(lines, column)
    edges = c.where(F.col("status") == "accepted").select("src", "dst")
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    rejected = c.where(F.col("status") == "rejected").select(F.col(column).alias("line"))
    return edges, rejected


def classify_user_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``accepted``, ``user_id`` and ``name``.

    A line is split at every comma, trailing empty fields dropped, with no
    quoting. It is accepted when it has two fields or more and the first is a
    64-bit integer; the name is the second field as stored.
    """
    fields = split_keep_leading(F.col(column), ",")
    user_id = parse_strict_long(F.get(fields, 0))
    name = F.get(fields, 1)
    accepted = F.coalesce(user_id.isNotNull() & name.isNotNull(), F.lit(False))
    return lines.select("*", accepted.alias("accepted"), user_id.alias("user_id"), name.alias("name"))


def parse_user_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(users, rejected)``: ``(user_id, name)`` per accepted line, and the
    rejected lines with their text."""
    c = classify_user_lines(lines, column)
    users = c.where(F.col("accepted")).select("user_id", "name")
    rejected = c.where(~F.col("accepted")).select(F.col(column).alias("line"))
    return users, rejected
