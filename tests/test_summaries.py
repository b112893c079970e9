"""Summaries of bounded size and time joins against exact results."""

import bisect
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from streamgraph.operators.phrases import find_phrases, write_index
from streamgraph.operators.records import distinct_records
from streamgraph.operators.sketches import count_sketch, frequent_values, merge_count_sketches
from streamgraph.plans import topic_jobs
from streamgraph.sources.topics import read_records


def chat_words(spark, folder):
    recs = read_records(spark, topic_jobs.topic_dump(folder, "chat_records", topic_jobs.CHAT))
    return topic_jobs.chat_words(distinct_records(recs, ["value"]))


def check_frequent(found, exact):
    total = exact.total()
    assert all(abs(n - exact[w]) <= 1e-4 * total and exact[w] >= 9e-4 * total for w, n in found.items())
    assert {w for w, n in exact.items() if n >= 1e-3 * total} <= set(found)


def test_frequent_words_are_close_to_their_counts(spark, sf001):
    exact = Counter({r.word: r["count"] for r in chat_words(spark, sf001).groupBy("word").count().collect()})
    check_frequent({r.word: r["count"] for r in topic_jobs.frequent_chat_words(spark, sf001).collect()}, exact)


def test_merged_count_sketches_of_many_different_words(spark):
    # rare words outnumber what a sketch can hold
    rare = spark.range(400_000).select(F.concat(F.lit("r"), "id").alias("word"))
    often = spark.range(3000).select(F.concat(F.lit("w"), F.col("id") % 5).alias("word"))
    parts = [count_sketch(df, "word") for df in (rare.unionByName(often), often, often.limit(0))]
    merged = merge_count_sketches(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    found = {r.word: r["count"] for r in frequent_values(merged, column="word").collect()}
    assert set(found) == {f"w{i}" for i in range(5)} and all(1200 <= n <= 1241 for n in found.values())
    assert frequent_values(parts[2]).count() == 0


def test_percentiles_are_within_a_hundredth(spark, sf001):
    recs = distinct_records(read_records(spark, topic_jobs.topic_dump(sf001, "metric_records", topic_jobs.METRICS)))
    windows = defaultdict(list)
    measured, _ = topic_jobs.parse_measurements(recs, ["timestamp"])
    for r in measured.select("metric", "number", F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")).collect():
        for start in range(r.hour - 23, r.hour + 1):
            windows[start, r.metric].append(r.number)
    found = topic_jobs.sliding_metric_percentiles(spark, sf001).withColumn("hour", (F.unix_seconds("window_start") / 3600).cast("long")).collect()
    assert {(r.hour, r.metric): r.measurements for r in found} == {k: len(v) for k, v in windows.items()}
    for r in found:
        numbers = sorted(windows[r.hour, r.metric])
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert bisect.bisect_left(numbers, p) <= (q + 0.01) * len(numbers)
            assert bisect.bisect_right(numbers, p) >= (q - 0.01) * len(numbers)
            assert numbers[0] <= p <= numbers[-1]


def test_an_index_answers_further_phrases(spark, scratch):
    lines = [("f", 1, "The  dog"), ("f", 2, " "), ("f", 5, "dog dog is"), ("f", 6, "GOOD dog,"), ("g", 1, "hotdog is"), ("h", 1, "good the")]
    index = os.path.join(scratch, "index")
    write_index(spark.createDataFrame(lines, "file_path string, line_no long, value string"), index)
    search = lambda *phrases: sorted(tuple(r) for r in find_phrases(spark, index, list(phrases)).collect())
    assert search("dog DOG", "dog is good", "dog DOG", "") == [("dog DOG", "f", 1, 2), ("dog DOG", "f", 5, 1), ("dog is good", "f", 5, 2)]
    assert search("is hotdog", "good") == [("good", "f", 6, 1), ("good", "h", 1, 1)]
    assert search() == []
