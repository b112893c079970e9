"""Time formatting for the text form of the running minimum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgraph.functions._cols import to_col

# Day-month-year with a 12-hour clock and no AM/PM marker, as the original
# text protocol stamps its winners.
STAMP_PATTERN = "dd-MM-yyyy hh:mm:ss"


def format_stamp(clock=None) -> Column:
    """Format a timestamp column with :data:`STAMP_PATTERN`.

    ``clock`` defaults to the query's current time; pass a record timestamp
    column to get reproducible output.
    """
    c = F.current_timestamp() if clock is None else to_col(clock)
    return F.date_format(c, STAMP_PATTERN)
