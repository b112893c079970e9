"""Aggregations: counts, per-term line counts, token counts and a sampled estimate.

Each is one shuffle at most, with partial aggregation before it, so a hot key
(one word or host holding a large share of the rows) reaches the final
aggregate as one partial row per input task, never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.functions import contains_literal, uniform_draw
from streamgraph.operators.records import explode_tokens
from streamgraph.sources.tables import RECORD_ID


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """A one-row global count; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def sum_by_key(df: DataFrame, key: str, value: str, alias: str = "sum") -> DataFrame:
    """Sum ``value`` per ``key``, combined on the map side before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def count_by_key(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Number of rows per ``key`` (NULL keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def token_counts(
    df: DataFrame,
    column: str = "value",
    delimiter: str = " ",
    lower: bool = False,
    token_col: str = "token",
    count_col: str = "count",
) -> DataFrame:
    """Occurrences of every token of ``column`` split on ``delimiter``."""
    tokens = explode_tokens(df.select(column), column, delimiter, lower, token_col)
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias(count_col))


def count_lines_by_term(df: DataFrame, terms, column: str = "value") -> DataFrame:
    """For each term, the number of rows whose ``column`` contains it.

    One scan answers every term: the terms become conditional counts of a
    single global aggregate, then one row per term.
    """
    uniq = list(dict.fromkeys(terms))
    if not uniq:
        return df.sparkSession.createDataFrame([], "term string, lines bigint")
    counts = df.agg(
        *[F.count_if(contains_literal(F.col(column), t)).alias(f"c{i}") for i, t in enumerate(uniq)]
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(f"c{i}").alias("lines")) for i, t in enumerate(uniq)]
    )
    return counts.select(F.inline(pairs))


def sampled_match_estimate(
    records: DataFrame, term: str, fraction: float, seed: int, column: str = "value"
) -> DataFrame:
    """Estimate the records containing ``term`` from a deterministic sample.

    Each record is kept when a hash of ``seed`` and its identity falls below
    ``fraction``; copies of a record share the identity, so they are kept or
    dropped together and one de-duplication of the kept rows suffices. Only
    the sample is shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    kept = records.select(*RECORD_ID, column).where(uniform_draw(seed, *RECORD_ID) < F.lit(fraction))
    kept = kept.distinct()
    return kept.agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(contains_literal(F.col(column), term)).alias("matches"),
    ).select(
        "sampled",
        "matches",
        (F.col("matches").cast("double") / F.lit(float(fraction))).alias("estimate"),
    )
