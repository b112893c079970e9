"""Running a function over batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Characters of text handed to a function at once, unless one text has more.
SLICE_CHARS = 4_000_000


def slices(batch: pa.RecordBatch, column: str, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``chars``."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, length in enumerate(lengths):
        if i > start and total + length > chars:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(length)
    yield batch.slice(start)


def map_texts(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``function`` over runs of rows of bounded size; its batches form a
    DataFrame of ``schema``. A lost task is simply run again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield from function(part)

    return df.mapInArrow(run, schema)
