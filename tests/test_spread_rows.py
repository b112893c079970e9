"""Larger tables are worked on in more tasks, not in larger ones."""

import re

from streamgraph.operators import records
from streamgraph.operators.phrases import find_phrases, write_index
from streamgraph.plans.topic_jobs import stream_batch_token_counts


def parts_by(df, columns):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(rf"hashpartitioning\({columns}, (\d+)\), REPARTITION_BY_NUM", re.sub(r"#\d+L?", "", plan))


def test_window_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "SPREAD_ROWS", 100)
    rows = spark.range(4000).selectExpr("'k' as key", "'a,b' as value", "'ops.metrics' as topic", "0 as partition", "id as offset", "timestamp_seconds(id) as timestamp")
    rows.union(rows).write.parquet(f"{scratch}/metric_records.parquet")
    counts = stream_batch_token_counts(spark, scratch)
    assert parts_by(counts, "topic, partition, offset") == ["80"]
    assert {(r.token, r["count"]) for r in counts.collect()} == {("a", 2), ("b", 2)} and counts.count() == 4000


def test_phrase_places(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "SPREAD_ROWS", 100)
    lines = spark.range(3000).selectExpr("'f' as file_path", "id as line_no", "if(id % 2 = 0, 'the', 'dog') as value")
    write_index(lines, f"{scratch}/index")
    found = find_phrases(spark, f"{scratch}/index", ["the dog"])
    assert parts_by(found, "file_path, place") == ["30"]
    assert sorted(map(tuple, found.collect())) == [("the dog", "f", n, 1) for n in range(0, 3000, 2)]
