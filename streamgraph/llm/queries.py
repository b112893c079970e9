"""The operators applied to a folder of corpus tables: ``documents``,
``pages``, ``labels`` and ``benchmark``, each ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm import decontamination, jaccard_join, language_model, mixing, pii, quality_rules, secret_scan, toxicity, url_filters, warc
from streamgraph.session import new_folder

#: Address rules: host, path and verdict.
ADDRESS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the class of documents linked by sharing 85 % of their
    four-word shingles."""
    found = jaccard_join.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a run over the whole corpus's budget of words uses, in
    which pass of their source and at which turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "row.source", "epoch", "block", "turn")


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its address is allowed, by rule or by its aliases."""
    pages = _table(spark, folder, "pages")
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    judged = url_filters.judge(pages, rules, url_filters.links_in_pages(pages))
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text statistics and whether the learned rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.train(docs, _table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).select("row.doc_id", *[f"stats.{c}" for c in quality_rules.COUNTS], "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, what its archive record says once written and read again."""
    pages = _table(spark, folder, "pages")
    archive = new_folder(spark, "archive")
    warc.write_archives(pages, archive)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archive).select(
        F.col("id").cast(id_type).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast(id_type).alias("refers_to"), "intact",
    )


def _is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic, by a grammar fitted to the labels
    of two thirds of the ids; the others are held out."""
    docs = _table(spark, folder, "documents")
    grammar = toxicity.train(docs, _table(spark, folder, "labels").where(~_is_held_out(F.col("doc_id"))))
    scored = toxicity.score(docs, grammar)
    return scored.select(F.col("id").alias("doc_id"), _is_held_out(F.col("id")).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data in its text."""
    return pii.summarize(pii.find_personal_data(_table(spark, folder, "documents")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document that holds benchmark items, which ones."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials in its text."""
    return secret_scan.summarize(secret_scan.find_secrets(_table(spark, folder, "documents")))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely its text is by a model of four fifths of the
    documents; the others are held out."""
    docs = _table(spark, folder, "documents")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1
    model = language_model.train(docs.where(~held_out(F.col("doc_id"))))
    return language_model.score(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )
