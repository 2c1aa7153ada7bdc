"""Corpus jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termweave.llm import (
    decontamination,
    languages,
    lexical_search,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    passage_dedup,
    perplexity,
    personal_data,
    source_divergence,
    url_rules,
)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return languages.language_report(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that many documents share, dropped from all but the newest."""
    return line_dedup.line_dedup_report(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    return perplexity.quality_report(_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.page_text_report(_table(spark, folder, "pages"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to remove because another document has them already."""
    return passage_dedup.repeated_passages(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of sources within each language, and the terms that mark each source."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the corpus rules on every page's url."""
    rules = spark.createDataFrame(url_rules.CORPUS_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)
