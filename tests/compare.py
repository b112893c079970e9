"""Run a job in Spark and its reference SQL in DuckDB over the same tables,
and compare the results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - _EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = Counter()
    for row in df.select(*cols).collect():
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) and v is not None:
                vals.append(("ts", v))
            else:
                vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    con.close()
    return names, rows


def diff(spark_df: DataFrame, sql: str, data_dir: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    names, expected = duckdb_rows(sql, data_dir)
    if names != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    missing = list((expected - got).items())[:show]
    extra = list((got - expected).items())[:show]
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
        f"missing from spark {missing}; extra in spark {extra}"
    )
