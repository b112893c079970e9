"""Deterministic per-row random draws.

``F.rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster would sample different rows. These draws hash the seed with
columns that identify the row instead, so the same row always gets the same
number, on any partitioning and on every retry of a lost task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgraph.functions._cols import to_col

_TWO_POW_53 = float(1 << 53)


def uniform_draw(seed: int, *identity) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the identity columns.

    The 64-bit xxHash of the seed and the columns is reduced modulo 2**53,
    which keeps it uniform and exactly representable as a double.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *[to_col(c) for c in identity])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_POW_53)
