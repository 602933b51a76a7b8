"""The text operators applied to whole tables: functions of (spark, folder with the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlab.llm import (
    bpe,
    code_search,
    collocations,
    decontamination,
    language_id,
    language_model,
    line_dedup,
    secret_scan,
    set_join,
    simhash,
    toxicity,
    url_trust,
)
from weatherlab.llm.common import in_fold
from weatherlab.sources.tables import read_table


URL_RULES = [
    url_trust.Rule("block", "net"),
    url_trust.Rule("allow", "example.net", "/en/"),
    url_trust.Rule("block", "example.com", "/de/"),
    url_trust.Rule("allow", "org", "/fr/"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by the signs of their numbers, of every vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), code_search.sign_code("embedding").alias("code"))
    return code_search.top_k(codes, codes.where("id % 50 = 0"), k=10)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from the model."""
    return language_model.score_texts(documents(spark, data_dir), in_fold("doc_id", 7, 2))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.secret_report(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; every fifth of them is held out from learning."""
    return language_id.language_report(documents(spark, data_dir), in_fold("doc_id", 5, 0))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    return decontamination.contamination_report(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and its group of near duplicates."""
    return simhash.near_duplicate_report(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return set_join.similar_documents(documents(spark, data_dir))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most cohesive phrases of each language."""
    return collocations.collocations(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.tokens_with_digests(documents(spark, data_dir), bpe.read_ranks(), keep_ids=False)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to lines that ten or more documents share."""
    return line_dedup.line_report(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; a third of them is held out from learning."""
    return toxicity.toxicity_report(documents(spark, data_dir), read_table(spark, data_dir, "labels"), in_fold("doc_id", 3, 1))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and by the links between hosts."""
    return url_trust.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)
