"""Corpus jobs ``(spark, data_dir) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillcast.llm import (code_search, decontamination, hilbert_shards, html_text, language_crf, lexical_search, license_scan, line_runs,
                           source_mix, url_filter)
from quillcast.llm.jaccard_join import jaccard_components

#: Sites that are left out, and parts of them that are read nevertheless.
SITE_RULES = ("||net/", "@@||example.net/en/", "||example.com/de/", "@@||org/fr/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    docs = _table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle=4, threshold=0.85).select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's place and alignment score."""
    leaks = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "score", "first_word", "end_word")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.license_summary(license_scan.scan_licenses(_table(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(_table(spark, data_dir, "pages"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return hilbert_shards.corpus_shards(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(docs)


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and when."""
    return source_mix.source_mix(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    return language_crf.held_out_languages(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    return code_search.embedding_neighbours(_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to read, judged by their addresses."""
    return url_filter.judge_addresses(_table(spark, data_dir, "pages"), SITE_RULES + url_filter.PATTERNS).drop("url")
