"""Jobs over the study-record dump: cleanup, current versions, duplicates and publications.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; jobs that maintain a table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import mappings as M
from termweave.operators import records as R
from termweave.operators.materialize import checkpointed
from termweave.plans.context import Inputs
from termweave.session import work_dir
from termweave.sources import sinks
from termweave.sources.dump import parse_dump
from termweave.sources.tables import read_table

DEFAULT_MIN_SCORE = 0.6
DEFAULT_REFERENCES_CUTOFF = "2026-01-01 00:00:00"


def exclude_eqtl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the dump that are not expression studies (id, trait, fetched_at)."""
    return R.without_expression_studies(Inputs(spark, folder).study_records).select("id", "trait", "fetched_at")


def clean_publication_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump row's float publication id with its string form."""
    rows = Inputs(spark, folder).study_records
    return rows.select("id", F.col("pmid").alias("pmid_raw"), R.publication_id(F.col("pmid")).alias("pmid"))


def ingest_study_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The metadata table: expression studies dropped, pmid cleaned; written as a new version."""
    db = out_dir or work_dir(spark, "records")
    path = sinks.write_table(R.ingest(Inputs(spark, folder).study_records), db, "metadata")
    return spark.read.parquet(path)


def upsert_study_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current-records table, one row per id, merged from every snapshot of the dump."""
    db = out_dir or work_dir(spark, "current-records")
    return R.upsert_snapshots(spark, Inputs(spark, folder).study_records, db, batch_name="study_records")


def duplicate_study_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one row in the dump and the columns that changed between them."""
    return R.duplicate_ids(Inputs(spark, folder).study_records)


def build_references_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Article details of every publication cited by the cleaned records; written as a table."""
    inp = Inputs(spark, folder)
    db = out_dir or work_dir(spark, "references")
    path = sinks.write_table(inp.references, db, "references")
    return spark.read.parquet(path)


def update_references_incremental(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_REFERENCES_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """References built from records fetched before ``cutoff``, then extended by the later ones.

    The first table is written from the earlier records; the update appends
    details only for pmids that are cited by later records and missing from
    the table.  Running the update again appends nothing.
    """
    inp = Inputs(spark, folder)
    db = out_dir or work_dir(spark, "references-incremental")
    at = F.to_timestamp(F.lit(cutoff))
    earlier = inp.study_records.where(F.col("fetched_at") < at)
    later = inp.study_records.where(F.col("fetched_at") >= at)
    path = sinks.write_table(R.references(R.cited_pmids(earlier), inp.publications), db, "references")
    R.append_new_references(spark, path, R.cited_pmids(later), inp.publications)
    return spark.read.parquet(path)


def records_per_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per cited publication, and whether its details are available."""
    inp = Inputs(spark, folder)
    return R.records_per_publication(inp.current_records, inp.references)


def mapping_coverage_by_batch(spark: SparkSession, folder: str, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Per record batch: current records, those with an accepted mapping, and their share."""
    inp = Inputs(spark, folder)
    best = M.best_mappings(inp.mappings, min_score).select(F.col("SourceTermID").alias("id"))
    return R.coverage_by_batch(inp.current_records, best)


def unmapped_records(spark: SparkSession, folder: str, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Current records without any accepted mapping: a curation work list (id, trait)."""
    inp = Inputs(spark, folder)
    accepted = inp.mappings.where(
        F.col("MappedTermIRI").isNotNull() & (F.col("MappingScore") >= F.lit(min_score))
    ).select(F.col("SourceTermID").alias("id"))
    return inp.current_records.join(accepted, "id", "left_anti").select("id", "trait")


def read_record_dump(spark: SparkSession, folder: str, rejects_dir: str) -> DataFrame:
    """All records of the raw dump; lines that cannot be read go to the table of rejects in ``rejects_dir``."""
    parsed = checkpointed(parse_dump(read_table(spark, folder, "record_dump")))
    sinks.write_table(parsed.where("id is null").select("line_id", "line"), rejects_dir, "rejected_lines")
    return parsed.where("id is not null").drop("line_id", "line")


def ingest_record_dump(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The metadata table read from the raw dump; lines that cannot be read go to the table of rejects."""
    db = out_dir or work_dir(spark, "dump")
    records = R.ingest(read_record_dump(spark, folder, db))
    return spark.read.parquet(sinks.write_table(records, db, "records_metadata"))
