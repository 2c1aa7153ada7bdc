"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: documents in a known language, without lines that many
documents share, without near-duplicates, without benchmark passages, packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.decontamination import drop_contaminated
from termweave.llm.languages import UNKNOWN, fit_languages, predict_languages
from termweave.llm.line_dedup import drop_repeated_lines
from termweave.llm.near_duplicates import drop_near_duplicates
from termweave.llm.packing import pack_documents
from termweave.llm.queries import tokenizer_file
from termweave.llm.text_batches import free_name
from termweave.session import work_dir

#: Documents of which more than this share is unlike every known language are not text to learn from.
MAX_UNEXPLAINED = 0.9


def _set_aside(docs: DataFrame, added: tuple[str, ...]) -> dict[str, str]:
    """Other names for columns of the documents that a step would replace by its own."""
    return {c: free_name(f"own_{c}", docs.columns) for c in docs.columns if c in added}


def _restored(docs: DataFrame, own: dict[str, str]) -> list[Column]:
    """The columns of the documents under their former names."""
    return [F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels teach."""
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    own = _set_aside(docs, ("lang_pred", "score", "languages", "unexplained"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("unexplained") <= MAX_UNEXPLAINED)
    return predict_languages(docs.withColumnsRenamed(own), model).where(known).select(_restored(docs, own))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents of nothing else; n_chars follows the shorter text."""
    own = _set_aside(docs, ("n_lines", "n_dropped"))
    kept = drop_repeated_lines(docs.withColumnsRenamed(own)).where("n_dropped = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(_restored(docs, own))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
