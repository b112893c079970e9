"""Strict integer parsing and the reading comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgraph.functions._cols import to_col

# An optional sign followed by ASCII digits only, anchored at both ends.
STRICT_LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def is_strict_long(col) -> Column:
    """True when the text is a signed 64-bit integer written with ASCII digits.

    Rejects blanks, spaces, decimals, letters, non-ASCII digits and values
    beyond the 64-bit range. NULL gives False.
    """
    return parse_strict_long(col).isNotNull()


def parse_strict_long(col) -> Column:
    """Parse text as a 64-bit integer, or NULL when it is not one.

    ``+007`` gives 7; ``" 5"``, ``"12.5"`` and ``"9223372036854775808"`` give NULL.
    """
    c = to_col(col)
    return F.when(c.rlike(STRICT_LONG_PATTERN), c.try_cast("long"))


def pick_smaller(a: Column, b: Column, number_field: str = "n") -> Column:
    """Of two reading structs, the one with the smaller number; a tie keeps ``a``."""
    return F.when(a[number_field] <= b[number_field], a).otherwise(b)
