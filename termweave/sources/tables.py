"""Declared schemas and readers for the input tables.

Every input is read with an explicit schema so a job never depends on
inference, and so that a streaming read of the same folder sees the same
types as a batch read.  Tables live as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "onto_statements": T.StructType(
        [T.StructField(c, S) for c in ("stanza", "subject", "predicate", "object", "value", "datatype", "language", "graph")]
    ),
    "onto_edges": T.StructType([T.StructField(c, S) for c in ("subject", "predicate", "object")]),
    "onto_entailed_edges": T.StructType([T.StructField(c, S) for c in ("subject", "predicate", "object")]),
    "study_records": T.StructType(
        [
            T.StructField("id", S),
            T.StructField("trait", S),
            T.StructField("pmid", T.DoubleType()),
            T.StructField("year", T.DoubleType()),
            T.StructField("author", S),
            T.StructField("consortium", S),
            T.StructField("sex", S),
            T.StructField("population", S),
            T.StructField("category", S),
            T.StructField("subcategory", S),
            T.StructField("unit", S),
            T.StructField("sample_size", T.LongType()),
            T.StructField("ncase", T.LongType()),
            T.StructField("ncontrol", T.LongType()),
            T.StructField("nsnp", T.LongType()),
            T.StructField("note", S),
            T.StructField("extra_json", S),
            T.StructField("updated_at", T.TimestampType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "trait_mappings": T.StructType(
        [
            T.StructField("SourceTermID", S),
            T.StructField("SourceTerm", S),
            T.StructField("MappedTermLabel", S),
            T.StructField("MappedTermCURIE", S),
            T.StructField("MappedTermIRI", S),
            T.StructField("MappingScore", T.DoubleType()),
            T.StructField("Ontology", S),
            T.StructField("mapped_at", T.TimestampType()),
        ]
    ),
    "publications": T.StructType(
        [
            T.StructField("pmid", S),
            T.StructField("journal", S),
            T.StructField("title", S),
            T.StructField("abstract", S),
            T.StructField("year", T.LongType()),
            T.StructField("url", S),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "search_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("term", S),
            T.StructField("include_subclasses", T.BooleanType()),
            T.StructField("direct_only", T.BooleanType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("user_ref", S),
        ]
    ),
    "onto_replacements": T.StructType([T.StructField(c, S) for c in ("subject", "predicate", "object")]),
    "record_dump": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", S)]),
    "curie_prefixes": T.StructType(
        [
            T.StructField("prefix", S),
            T.StructField("iri_prefix", S),
            T.StructField("source", S),
            T.StructField("priority", T.IntegerType()),
        ]
    ),
    "ontology_catalog": T.StructType(
        [
            T.StructField("acronym", S),
            T.StructField("url", S),
            T.StructField("is_primary", T.BooleanType()),
            T.StructField("version", S),
            T.StructField("title", S),
        ]
    ),
}
SCHEMAS["previous_trait_mappings"] = SCHEMAS["trait_mappings"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
