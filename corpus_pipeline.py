"""From raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, folder)``, the documents that the stage before
kept and the folder of the corpus tables, and returns a DataFrame. All but the
last return documents in their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm import decontamination, jaccard_join, mixing, quality_rules, secret_scan
from streamgraph.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the learned quality rules reject."""
    rules = quality_rules.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.judge(docs, rules).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = jaccard_join.similar_documents(docs)
    return docs.join(classes.where("id != component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix uses them, with pass and turn."""
    return mixing.mix(docs).select("row.*", "epoch", "turn")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``. What each
    stage returns is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
