"""Row-level operators on topic records and lines: de-duplication, filtering,
rewriting, re-keying and tokenising.

All of them are narrow (no shuffle) except :func:`distinct_records` and
:func:`spread_rows`, and all but the latter work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.functions import lower_unicode, replace_all, split_keep_leading
from streamgraph.sources.tables import RECORD_ID


#: Rows of a partition that :func:`spread_rows` makes, about.
SPREAD_ROWS = 500_000


def spread_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deal the rows of a batch by ``columns`` to as many partitions as their number
    asks for, so a task's memory doesn't grow with the table.

    Grouping by these columns and any others then needs no further shuffle, and no
    task gathers groups of its own beforehand. That suits columns of which few
    rows are equal. The rows are counted first.
    """
    rows = df.count()
    return df.repartition(max(1, min(32, rows // 10_000), -(-rows // SPREAD_ROWS)), *columns)


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: drop re-delivered copies sharing topic, partition and offset.

    ``columns`` narrows the result first (the identity columns are always
    kept), so only what later steps use is shuffled. Copies of a record are
    equal in every column, so this is a hash aggregate over the kept columns,
    combined on the map side; it is hashed on columns that include the record
    identity, so it spreads evenly however skewed the record keys are.
    """
    keep = list(dict.fromkeys(list(columns if columns is not None else df.columns) + RECORD_ID))
    return df.select(*keep).distinct()


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep the first row seen per record identity, even if copies differ.

    On a stream the seen identities are kept in the state store, so a copy
    arriving in a later micro-batch is still dropped.
    """
    return df.dropDuplicates(RECORD_ID)


def filter_contains(df: DataFrame, term: str, column: str = "value") -> DataFrame:
    """Rows whose ``column`` holds ``term`` as a literal, case-sensitive substring.

    NULL values do not match. The predicate is a plain ``contains`` so the
    Parquet reader receives it as a pushed filter.
    """
    return df.where(F.col(column).contains(F.lit(term)))


def filter_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))


def map_values(df: DataFrame, expr: Column, column: str = "value") -> DataFrame:
    """Rewrite the value column, one row out per row in; other columns kept."""
    return df.withColumn(column, expr)


def rewrite_values(df: DataFrame, old: str, new: str, column: str = "value") -> DataFrame:
    """Replace every occurrence of ``old`` by ``new`` in the value."""
    return map_values(df, replace_all(F.col(column), old, new), column)


def rekey(df: DataFrame, expr: Column, column: str = "key") -> DataFrame:
    """Make ``expr`` the record key."""
    return df.withColumn(column, expr)


def explode_tokens(
    df: DataFrame,
    column: str = "value",
    delimiter: str = " ",
    lower: bool = False,
    token_col: str = "token",
    position_col: str | None = None,
) -> DataFrame:
    """One row per token of ``column``, split on one literal character.

    NULL values give no rows. With ``lower`` the text is lower-cased first.
    With ``position_col`` the 0-based position of the token is kept too.
    """
    text = F.col(column)
    if lower:
        text = lower_unicode(text)
    parts = split_keep_leading(text, delimiter)
    rest = [c for c in df.columns if c != column]
    if position_col is None:
        return df.select(*rest, F.explode(parts).alias(token_col))
    return df.select(*rest, F.posexplode(parts).alias(position_col, token_col))
