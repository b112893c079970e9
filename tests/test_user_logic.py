import datetime as dt
import json
import os
import uuid
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamgraph.operators.user_logic import flat_map_records, map_values_pandas, ordered_reduce


def test_ordered_reduce_matches_fold(spark):
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"
        rows.append((key, f"v{i}", i % 4, i))
    rows.append((None, "orphan", 0, 9999))
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset long")
    got = {r.key: (r.state, r.records) for r in ordered_reduce(df, "key", "value", lambda s, v: s + "|" + v).collect()}
    want = defaultdict(list)
    for key, value, part, off in sorted(rows, key=lambda r: (r[2], r[3])):
        want[key].append(value)
    assert got == {k: ("|".join(vs), len(vs)) for k, vs in want.items()}


def test_vectorised_maps(spark):
    df = spark.createDataFrame([("a b",), ("c",), (None,)], "value string")
    upper = map_values_pandas(df, lambda s: s.str.upper())
    assert sorted(r.value for r in upper.collect() if r.value) == ["A B", "C"]

    def words(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf["value"].dropna().str.split(" ").explode()
        return pd.DataFrame({"word": out.astype(str)})

    assert sorted(r.word for r in flat_map_records(df, words, "word string").collect()) == ["a", "b", "c"]
