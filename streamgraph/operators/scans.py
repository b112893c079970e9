"""Running aggregates per key in record order, computed as a two-level scan.

A running count or minimum per key is naturally a window partitioned by key,
but that sends every row of a key to one task: a key holding a third of the
topic would serialise a third of the job. Here each key's rows are cut into
chunks of consecutive positions (a partition and a block of offsets), which
are ordered the same way as the records:

1. aggregate every chunk (a map-side-combined group-by);
2. scan the chunk aggregates per key (one row per chunk, so small) to get the
   aggregate of everything before each chunk;
3. join that back and scan inside each chunk, whose size is bounded by the
   block length.

The join and the in-chunk window share one hash partitioning on
``(key, chunk)``, so step 3 adds no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per chunk. A chunk holds at most this many records of one
#: partition, which bounds the rows any single task scans for one key.
DEFAULT_CHUNK_OFFSETS = 1 << 20


def _with_chunk(df: DataFrame, offset_col: str, chunk_offsets: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(offset_col) / F.lit(int(chunk_offsets))).cast("long"))


_PRIOR = {"min": F.min, "max": F.max, "count": F.sum, "sum": F.sum}


def running_aggregates(
    df: DataFrame,
    key: str,
    specs: list[tuple],
    partition_col: str = "partition",
    offset_col: str = "offset",
    tiebreak: list[str] | None = None,
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Add several running aggregates per ``key`` in one two-level scan.

    Rows are ordered by ``partition_col``, ``offset_col`` and then ``tiebreak``
    columns, and are expected to be unique in that order within a key. Each
    spec is ``(out, kind, value, inclusive)``: ``kind`` is ``min``, ``max``,
    ``sum`` or ``count`` (``value`` ignored); ``inclusive`` says whether the
    current row counts. NULL values are ignored by ``min``/``max``/``sum``.
    """
    tiebreak = list(tiebreak or [])
    chunked = _with_chunk(df, offset_col, chunk_offsets)
    # Rows with a NULL key or position never meet their chunk in the join
    # below. Saying so up front gives the chunk aggregate and the row branch
    # the same input plan, so Spark computes (and shuffles) it once.
    chunked = chunked.where(
        F.col(key).isNotNull() & F.col(partition_col).isNotNull() & F.col("_chunk").isNotNull()
    )
    for i, (_, kind, value, _) in enumerate(specs):
        chunked = chunked.withColumn(f"_v{i}", F.lit(1) if kind == "count" else value)
    chunk_aggs = []
    for i, (_, kind, _, _) in enumerate(specs):
        fn = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}[kind]
        chunk_aggs.append(fn(f"_v{i}").alias(f"_c{i}"))
    per_chunk = chunked.groupBy(key, partition_col, "_chunk").agg(*chunk_aggs)
    before_w = Window.partitionBy(key).orderBy(partition_col, "_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_chunk.select(
        key,
        partition_col,
        "_chunk",
        *[_PRIOR[kind](f"_c{i}").over(before_w).alias(f"_p{i}") for i, (_, kind, _, _) in enumerate(specs)],
    )
    joined = chunked.join(prior, [key, partition_col, "_chunk"], "inner")
    order = Window.partitionBy(key, partition_col, "_chunk").orderBy(offset_col, *tiebreak)
    incl = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = order.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for i, (name, kind, _, inclusive) in enumerate(specs):
        frame = incl if inclusive else excl
        if kind in ("min", "max"):
            inner = (F.min if kind == "min" else F.max)(f"_v{i}").over(frame)
            both = F.least(F.col(f"_p{i}"), inner) if kind == "min" else F.greatest(F.col(f"_p{i}"), inner)
        else:
            inner = F.sum(f"_v{i}").over(frame)
            both = (F.coalesce(F.col(f"_p{i}"), F.lit(0)) + F.coalesce(inner, F.lit(0))).cast("long")
        out = out.withColumn(name, both)
    drop = ["_chunk"] + [f"_{t}{i}" for i in range(len(specs)) for t in ("v", "p")]
    return out.drop(*drop)


def running_count(
    df: DataFrame,
    key: str,
    partition_col: str = "partition",
    offset_col: str = "offset",
    tiebreak: list[str] | None = None,
    out: str = "running_count",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Add ``out``: rows of the same ``key`` at or before this one, ordered by
    ``partition_col``, ``offset_col`` and then ``tiebreak`` columns (the first is 1).

    Rows are expected to be unique in that order within a key.
    """
    spec = [(out, "count", None, True)]
    return running_aggregates(df, key, spec, partition_col, offset_col, tiebreak, chunk_offsets)


def running_min(
    df: DataFrame,
    key: str,
    value: Column,
    out: str,
    partition_col: str = "partition",
    offset_col: str = "offset",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Add ``out``: the smallest ``value`` among rows of the same key at or
    before this one, ordered by ``partition_col`` then ``offset_col``.

    ``value`` should be a struct whose later fields break ties the way the
    caller wants (for the earliest to win a tie, include the position).
    """
    return running_aggregates(df, key, [(out, "min", value, True)], partition_col, offset_col, None, chunk_offsets)


def dense_index(df: DataFrame, column: str, out: str = "idx", block: int = 3600) -> DataFrame:
    """Number the distinct values of a long column 0, 1, 2, ... in ascending order.

    ``df`` must already hold each value once. Values are grouped into blocks
    of ``block`` consecutive values; a scan over the per-block counts (one row
    per block, so small) gives each block's first index, and a window inside
    each block finishes the numbering.
    """
    b = df.withColumn("_blk", F.floor(F.col(column) / F.lit(int(block))).cast("long"))
    b = b.where(F.col("_blk").isNotNull())
    counts = b.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    start = counts.select(
        "_blk",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    within = Window.partitionBy("_blk").orderBy(column)
    return (
        b.join(start, "_blk")
        .withColumn(out, (F.col("_start") + F.row_number().over(within) - 1).cast("long"))
        .drop("_blk", "_start")
    )


def next_in_key(
    df: DataFrame, key: str, order_col: str, out: str, block: int = 4096
) -> DataFrame:
    """Add ``out``: the next larger ``order_col`` value within the same key, or NULL.

    Like ``lead`` over a window partitioned by key, but done per block of
    ``block`` consecutive values, with a scan over one row per (key, block) to
    link each block's last row to the next non-empty block's first value.
    """
    b = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(int(block))).cast("long"))
    b = b.where(F.col(key).isNotNull() & F.col("_blk").isNotNull())
    in_block = F.lead(order_col).over(Window.partitionBy(key, "_blk").orderBy(order_col))
    firsts = b.groupBy(key, "_blk").agg(F.min(order_col).alias("_first"))
    linked = firsts.select(
        key, "_blk", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")).alias("_next_blk_first")
    )
    return (
        b.withColumn("_lead", in_block)
        .join(linked, [key, "_blk"], "inner")
        .withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_blk_first")))
        .drop("_blk", "_lead", "_next_blk_first")
    )
