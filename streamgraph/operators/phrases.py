"""Phrase search in text files through an index of word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.functions import lower_unicode, split_keep_leading
from streamgraph.operators.records import explode_tokens, spread_rows
from streamgraph.operators.scans import running_aggregates

#: Folders that the words of an index are dealt to by their hash.
BUCKETS = 64

_bucket = lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_places(lines: DataFrame) -> DataFrame:
    """``word, file_path, place, line_no, word_no``: each word of each file with
    its place in the file, its line and its place there, from 1.

    Words are lower-cased and separated by spaces; empty ones don't count. A file's
    lines are numbered on from one another by their word counts alone.
    """
    words = F.filter(split_keep_leading(lower_unicode(F.col("value")), " "), lambda w: w != "")
    split = lines.select("file_path", "line_no", words.alias("words")).where("size(words) > 0").withColumn("part", F.lit(0))
    before = running_aggregates(split, "file_path", [("before", "sum", F.size("words"), False)], "part", "line_no")
    return before.select("file_path", "line_no", "before", F.posexplode("words").alias("i", "word")).select(
        "word", "file_path", (F.col("before") + F.col("i") + 1).alias("place"), "line_no", (F.col("i") + 1).cast("long").alias("word_no")
    )


def write_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` (``file_path, line_no, value``) to a new folder."""
    placed = word_places(lines).withColumn("bucket", _bucket("word"))
    placed.repartition("bucket", F.pmod(F.xxhash64("file_path"), F.lit(8))).sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(path)


def find_phrases(spark: SparkSession, index: str, phrases: list[str]) -> DataFrame:
    """``phrase, file_path, line_no, word_no``: where the words of each distinct
    phrase follow one another in a file, line ends or not.

    Only the index's folders with a word of the phrases are read. Every word found
    votes for the place where its phrase would begin, and a place with all votes
    is an occurrence, so frequent words are never compared with each other.
    """
    given = spark.createDataFrame([(p, p) for p in dict.fromkeys(phrases)], "phrase string, text string")
    words = explode_tokens(given, "text", " ", lower=True, token_col="word", position_col="i").where("word != ''")
    listed = words.select("phrase", "i", "word", _bucket("word").alias("bucket")).collect()
    wanted, sizes = [], {}
    for row in sorted(listed, key=lambda r: r.i):
        wanted.append((row.phrase, sizes.get(row.phrase, 0), row.word))
        sizes[row.phrase] = sizes.get(row.phrase, 0) + 1
    asked = spark.createDataFrame([(*w, sizes[w[0]]) for w in wanted], "phrase string, nth int, word string, words int")
    places = spark.read.parquet(index).where(F.col("bucket").isin({r.bucket for r in listed}) & F.col("word").isin({r.word for r in listed}))
    at = (F.col("place") - F.col("nth")).alias("place")
    votes = spread_rows(places.join(F.broadcast(asked), "word").select("phrase", "words", "file_path", at, "nth", "line_no", "word_no"), "file_path", "place")
    first = lambda column: F.max(F.when(F.col("nth") == 0, F.col(column))).alias(column)  # of one word, as a place has one
    found = votes.groupBy("phrase", "words", "file_path", "place").agg(F.count(F.lit(1)).alias("votes"), first("line_no"), first("word_no"))
    return found.where("votes = words").select("phrase", "file_path", "line_no", "word_no")
