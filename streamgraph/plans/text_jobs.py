"""Jobs over lines of text files: word counts, per-term line counts and grep.

Each ``*(spark, data_dir)`` function reads the ``corpus_lines`` table (one row
per line: ``file_path, line_no, value``) from ``data_dir`` and returns the
result DataFrame. The ``run_*`` functions do the same from plain text files
and write their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgraph.operators.aggregates import count_lines_by_term, token_counts
from streamgraph.operators.phrases import find_phrases, write_index
from streamgraph.operators.records import explode_tokens, filter_contains
from streamgraph.session import new_folder
from streamgraph.sinks.files import save_text_pairs
from streamgraph.sources.tables import read_table
from streamgraph.sources.text import read_lines

DEFAULT_TERMS = ("dog", "good")
DEFAULT_PHRASES = ("the dog", "ok good", "dog is good")


def word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive count of space-separated words: ``word, count``.

    Every line counts, repeated or not. Splitting keeps leading and inner
    empty tokens and drops trailing ones; an empty line is one empty word.
    """
    return token_counts(lines, "value", " ", lower=False, token_col="word", count_col="count")


def lower_word_counts(lines: DataFrame) -> DataFrame:
    """Like :func:`word_counts` after Unicode lower-casing: ``token, count``."""
    return token_counts(lines, "value", " ", lower=True, token_col="token", count_col="count")


def word_count_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the corpus lines."""
    return word_counts(read_table(spark, data_dir, "corpus_lines").select("value"))


def case_insensitive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts over the corpus lines: the running word count's
    tokenising rules as a batch job."""
    return lower_word_counts(read_table(spark, data_dir, "corpus_lines").select("value"))


def term_line_counts(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """For each term, the number of corpus lines containing it (``term, lines``)."""
    return count_lines_by_term(read_table(spark, data_dir, "corpus_lines").select("value"), terms)


def grep_lines(spark: SparkSession, data_dir: str, term: str = "dog") -> DataFrame:
    """Corpus lines containing ``term`` (literal, case-sensitive), with file and line number."""
    lines = read_table(spark, data_dir, "corpus_lines").select("file_path", "line_no", "value")
    return filter_contains(lines, term)


def characteristic_words(lines: DataFrame, top: int = 10) -> DataFrame:
    """Per file, the words that set it apart from the others: ``file_path, place,
    word, count, files, score``.

    The score (TF-IDF) is a word's count in the file times the logarithm of
    all files over those that hold the word. Ties go to the smaller word; empty
    words don't count; a file without words counts as a file only.
    """
    words = explode_tokens(lines.select("file_path", "value"), "value", " ", token_col="word").where("word != ''")
    counts = words.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file_path")).first()[0]
    score = F.round(F.col("count") * F.log(F.lit(float(total)) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    place = F.row_number().over(Window.partitionBy("file_path").orderBy(F.desc("score"), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= top).select("file_path", "place", "word", "count", "files", "score")


def characteristic_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of each file of the corpus lines."""
    return characteristic_words(read_table(spark, data_dir, "corpus_lines"))


def phrase_search(spark: SparkSession, data_dir: str, phrases=DEFAULT_PHRASES) -> DataFrame:
    """Index the corpus lines and find each phrase in them: ``phrase, file_path,
    line_no, word_no``. To search again, keep the index: see
    :func:`~streamgraph.operators.phrases.find_phrases`."""
    index = new_folder(spark, "word-index")
    write_index(read_table(spark, data_dir, "corpus_lines"), index)
    return find_phrases(spark, index, list(phrases))


def run_word_count(spark: SparkSession, input_paths, output_path: str) -> DataFrame:
    """Count the words of text files and save ``(word,count)`` lines to a new folder."""
    counts = word_counts(read_lines(spark, input_paths).select("value"))
    save_text_pairs(counts, "word", "count", output_path)
    return counts


def run_term_line_counts(spark: SparkSession, input_paths, terms=DEFAULT_TERMS) -> DataFrame:
    """Count the lines of text files containing each term, and print the counts."""
    counts = count_lines_by_term(read_lines(spark, input_paths).select("value"), terms)
    counts.show(len(list(terms)) or 1, truncate=False)
    return counts
