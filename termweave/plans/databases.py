"""Builds beyond the standard one: from a raw dump, for any metadata table, and refreshes of a built database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import records as R
from termweave.operators.materialize import checkpointed
from termweave.plans import counts as C
from termweave.plans.build import (
    DEFAULT_BUILD_VERSION,
    PRIMARY_ONTOLOGY,
    build_database,
    ontology_side_tables,
    version_rows,
)
from termweave.plans.context import Inputs
from termweave.plans.records import read_record_dump
from termweave.plans.text_mapping import BUILD_MIN_SCORE, map_records
from termweave.session import work_dir
from termweave.sources import sinks

DEFAULT_REFRESH_CUTOFF = "2026-06-05 00:00:00"
ONTOLOGY_TABLES = ("onto_statements", "onto_edges", "onto_entailed_edges")


def terms_of(spark: SparkSession, folder: str, prefix: str) -> Inputs:
    """The part of the ontology tables whose subjects have ids with this prefix, as an ontology of its own."""
    return Inputs(spark, folder, {name: f"startswith(subject, '{prefix}:')" for name in ONTOLOGY_TABLES})


def write_database(
    inp: Inputs,
    db: str,
    dataset: str,
    metadata: DataFrame,
    mappings: DataFrame,
    other_ontologies: dict[str, Inputs] | None = None,
    other_tables: dict[str, DataFrame] | None = None,
) -> dict[str, str]:
    """Write a search database for one dataset; returns the path of every table written.

    ``<dataset>_metadata`` and ``<dataset>_mappings`` hold the given rows.  The primary ontology gets its
    edge, synonym and cross-reference tables and a label table with record counts; other ontologies
    get the same without cross-references and counts.  ``other_tables`` are stored unchanged under their
    names.  Every table replaces its earlier version.
    """
    inp.keep_ontology_tables()
    primary = PRIMARY_ONTOLOGY.lower()
    tables = {f"{dataset}_metadata": metadata, f"{dataset}_mappings": mappings}
    tables |= {f"{primary}_{name}": rows for name, rows in ontology_side_tables(inp).items()}
    for acronym, other in (other_ontologies or {}).items():
        sides = ontology_side_tables(other, with_xrefs=False) | {"labels": other.labels}
        tables |= {f"{acronym.lower()}_{name}": rows for name, rows in sides.items()}
    tables |= other_tables or {}
    paths = {name: sinks.write_table(rows, db, name) for name, rows in tables.items()}
    stored = inp.spark.read.parquet(paths[f"{dataset}_mappings"]).where(F.col("Ontology") == PRIMARY_ONTOLOGY)
    labels = C.label_count_table(inp.labels_with_locations, C.mapping_counts_from(inp, stored))
    return paths | {f"{primary}_labels": sinks.write_table(labels, db, f"{primary}_labels")}


def table_sizes(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, rows) of written tables."""
    sizes = [
        spark.read.parquet(path).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in sorted(paths.items())
    ]
    return reduce(DataFrame.unionByName, sizes)


def build_search_database_from_dump(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole build from the raw record dump, with anatomy terms as a second ontology; returns table sizes.

    Lines of the dump that cannot be read are kept in a table of rejects outside the database.
    """
    inp = Inputs(spark, folder)
    db = out_dir or work_dir(spark, "dump-db")
    raw = read_record_dump(spark, folder, work_dir(spark, "dump-rejects"))
    # the dump carries no time; its content names it
    content = inp.tables.record_dump.agg(F.hex(F.bit_xor(F.xxhash64("line_id", "line"))).alias("Version"))
    others = {
        "studies_references": R.references(R.cited_pmids(raw), inp.publications),
        "ontology_catalog": inp.catalog,
        "version_info": version_rows(inp, DEFAULT_BUILD_VERSION, content),
    }
    anatomy = {"UBERON": terms_of(spark, folder, "UBERON")}
    return table_sizes(spark, write_database(inp, db, "studies", R.ingest(raw), inp.mappings, anatomy, others))


def map_dataset(
    inp: Inputs, rows: DataFrame, text: str, row_id: str | None = None, min_score: float = BUILD_MIN_SCORE
) -> DataFrame:
    """Mappings of the texts in column ``text`` to ontology terms, in the mapper's columns.

    ``row_id`` names the column that identifies a row; without it, rows are identified by their text.
    """
    keyed = rows.select(F.col(f"`{row_id or text}`").cast("string").alias("id"), F.col(f"`{text}`").alias("trait"))
    return map_records(inp, keyed.distinct(), min_score).withColumn("Ontology", F.lit(PRIMARY_ONTOLOGY))


def build_dataset_search_database(
    spark: SparkSession,
    folder: str,
    table: str = "publications",
    text: str = "title",
    row_id: str | None = "pmid",
    out_dir: str | None = None,
) -> DataFrame:
    """A search database for any table of ``folder`` with a text column, by default articles by title.

    Texts are mapped to ontology terms by similarity.  Returns the term table with the number of rows per term.
    """
    inp = Inputs(spark, folder)
    db = out_dir or work_dir(spark, "dataset-db")
    rows = getattr(inp.tables, table)
    paths = write_database(inp, db, table, rows, map_dataset(inp, rows, text, row_id))
    return spark.read.parquet(paths[f"{PRIMARY_ONTOLOGY.lower()}_labels"])


def _before(column: str, cutoff: str) -> Column:
    return F.coalesce(F.col(column) < F.to_timestamp(F.lit(cutoff)), F.lit(False))


def refresh_database(inp: Inputs, db: str, cutoff: str, build_version: str = DEFAULT_BUILD_VERSION) -> DataFrame:
    """Bring a built database up to date with the rows of ``inp`` that arrived at ``cutoff`` or later.

    Stored records and mappings from before the cutoff stay as they are, and everything later is taken
    from the input, so running a refresh again changes nothing.  Article details are looked up only for
    publications that are new, newly cited or fetched again.  Rows without a time count as new.
    Returns the term table.
    """
    spark = inp.spark

    def updated(name: str, new: DataFrame, time: str) -> DataFrame:
        kept = sinks.read_current(spark, db, name).where(_before(time, cutoff))
        return spark.read.parquet(sinks.write_table(kept.unionByName(new.where(~_before(time, cutoff))), db, name))

    records = updated("records_metadata", R.ingest(inp.study_records), "fetched_at")
    mappings = updated("records_mappings", inp.mappings, "mapped_at")

    stored = sinks.read_current(spark, db, "records_references")
    cited = records.select("pmid").where(~F.col("pmid").isin(*R.UNKNOWN_PMIDS)).distinct()
    fetched = inp.publications.where(~_before("fetched_at", cutoff)).select("pmid").distinct()
    unchanged = checkpointed(stored.join(fetched, "pmid", "left_anti"))
    wanted = cited.join(unchanged, "pmid", "left_anti")
    sinks.write_table(unchanged.unionByName(R.references(wanted, inp.publications)), db, "records_references")

    counted = mappings.where(F.col("Ontology") == PRIMARY_ONTOLOGY)
    counts = spark.read.parquet(sinks.write_table(C.mapping_counts_from(inp, counted), db, "mapping_counts"))
    labels = sinks.read_current(spark, db, f"{PRIMARY_ONTOLOGY}_labels")
    terms = labels.join(counts, "IRI").select(*labels.columns, "Direct", "Inherited")
    sinks.write_table(version_rows(inp, build_version), db, "version_info")
    return spark.read.parquet(sinks.write_table(terms, db, f"{PRIMARY_ONTOLOGY}_terms"))


def refresh_search_database(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_REFRESH_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build a database from what had arrived before ``cutoff``, then refresh it with all later rows."""
    db = out_dir or work_dir(spark, "refreshed-db")
    times = {"study_records": "fetched_at", "publications": "fetched_at", "trait_mappings": "mapped_at"}
    earlier = Inputs(spark, folder, {name: f"{time} < timestamp '{cutoff}'" for name, time in times.items()})
    build_database(earlier, earlier.mappings, db)
    return refresh_database(earlier.with_all_records(), db, cutoff)
