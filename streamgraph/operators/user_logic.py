"""Extension points for user code that built-in columns cannot express.

Prefer ``Column -> Column`` functions (they stay in the JVM and in generated
code). When the logic is opaque Python, these run it Arrow-batched:

* :func:`map_values_pandas` - a vectorised function over one column;
* :func:`flat_map_records` - zero to many output rows per input row;
* :func:`ordered_reduce` - a binary reducer folded per key in record order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_values_pandas(
    df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str = "value", return_type="string"
) -> DataFrame:
    """Replace ``column`` with ``fn`` applied to Arrow batches of it."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(column, udf(F.col(column)))


def flat_map_records(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to batches of rows; it may return any number of rows with ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def ordered_reduce(
    df: DataFrame,
    key: str,
    value: str,
    reducer: Callable[[object, object], object],
    order: tuple[str, ...] = ("partition", "offset"),
    out_type: str = "string",
    num_partitions: int | None = None,
) -> DataFrame:
    """Fold ``reducer(state, value)`` over each key's values in ``order``.

    The first value of a key becomes its state as is. Output: ``key``,
    ``state``, ``records``. Rows are hash-partitioned by key and sorted within
    partitions, so each task streams through its keys one after the other,
    holding one key's state at a time rather than a whole group. A user
    reducer is sequential by nature, so a key's fold runs in one task; when
    the reducer is associative, express it as an aggregate instead.
    """
    parts = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    rows = parts.sortWithinPartitions(key, *order).select(key, value)
    schema = T.StructType(
        [
            T.StructField("key", df.schema[key].dataType, True),
            T.StructField("state", T._parse_datatype_string(out_type), True),
            T.StructField("records", T.LongType(), False),
        ]
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, count = None, None, 0
        started = False
        out_keys, out_states, out_counts = [], [], []
        for pdf in batches:
            for k, v in zip(pdf[key], pdf[value]):
                if not started or k != current:
                    if started:
                        out_keys.append(current)
                        out_states.append(state)
                        out_counts.append(count)
                    current, state, count, started = k, v, 1, True
                else:
                    state = reducer(state, v)
                    count += 1
            if len(out_keys) >= 1024:
                yield pd.DataFrame({"key": out_keys, "state": out_states, "records": out_counts})
                out_keys, out_states, out_counts = [], [], []
        if started:
            out_keys.append(current)
            out_states.append(state)
            out_counts.append(count)
        if out_keys:
            yield pd.DataFrame({"key": out_keys, "state": out_states, "records": out_counts})

    return rows.mapInPandas(fold, schema)
