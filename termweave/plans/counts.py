"""Jobs over trait-to-term mappings: best candidates, instances and record counts per term.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  Counting jobs take the ontology acronym whose mapping rows
count, ``XFO`` by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import mappings as M
from termweave.plans.context import Inputs
from termweave.session import work_dir
from termweave.sources import sinks

PRIMARY_ONTOLOGY = "XFO"
DEFAULT_MIN_SCORE = 0.6


def select_best_mappings(spark: SparkSession, folder: str, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """One best mapping per record at or above ``min_score``."""
    return M.best_mappings(Inputs(spark, folder).mappings, min_score)


def split_multi_term_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (mapping row, comma-separated IRI piece) whose piece is a known class IRI."""
    inp = Inputs(spark, folder)
    return M.split_known(inp.mappings, inp.class_iris)


def mapping_instances(spark: SparkSession, folder: str, ontology: str | None = None) -> DataFrame:
    """Typed record instances; rows sharing a record URL form one instance."""
    inp = Inputs(spark, folder)
    rows = inp.mappings if ontology is None else inp.mappings_of(ontology)
    return M.instances(M.split_known(rows, inp.class_iris)).select("record_id", "term_iri", "labels", "keyed")


def record_instances_by_secondary_id(spark: SparkSession, folder: str, column: str = "Ontology") -> DataFrame:
    """Typed record instances identified by a secondary id, held by ``column`` of the mappings, and the record id."""
    inp = Inputs(spark, folder)
    keep = ["SourceTermID", "SourceTerm", "MappingScore", column]
    return M.instances_by_secondary_id(M.split_known(inp.mappings, inp.class_iris, keep), column)


def _counts(inp: Inputs, rows: DataFrame, groups: list[str]) -> DataFrame:
    """(Ontology, IRI, Direct, Inherited) for every countable IRI and every group."""
    direct = M.direct_pairs(rows, "Ontology")
    inst = M.typed_instances(M.split_known(rows, inp.class_iris, keep=["Ontology", "SourceTermID", "MappingScore"]), "Ontology")
    return M.term_counts(inp.countable, groups, direct, inst, inp.ancestors, "Ontology", inp.iri_numbers)


def direct_mapping_counts(spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """Distinct records mapped exactly to each countable term."""
    inp = Inputs(spark, folder)
    direct = M.direct_pairs(inp.mappings_of(ontology), "Ontology")
    n = direct.groupBy("IRI").agg(F.count(F.lit(1)).alias("Direct"))
    return inp.countable.select("IRI").join(n, "IRI", "left").select(
        "IRI", F.coalesce("Direct", F.lit(0)).cast("long").alias("Direct")
    )


def inherited_mapping_counts(spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """Distinct records reached only through more specific terms, per countable term."""
    inp = Inputs(spark, folder)
    return _counts(inp, inp.mappings_of(ontology), [ontology]).select("IRI", "Inherited")


def mapping_counts(inp: Inputs, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """(IRI, Direct, Inherited) of every countable term for one ontology's mapping rows."""
    return mapping_counts_from(inp, inp.mappings_of(ontology))


def mapping_counts_from(inp: Inputs, rows: DataFrame) -> DataFrame:
    """(IRI, Direct, Inherited) of every countable term over the given mapping rows."""
    tagged = rows.withColumn("Ontology", F.lit("_"))
    return _counts(inp, tagged, ["_"]).select("IRI", "Direct", "Inherited")


def compute_mapping_counts(
    spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY, out_dir: str | None = None
) -> DataFrame:
    """Direct and inherited record counts per countable class, written as a counts table."""
    inp = Inputs(spark, folder)
    db = out_dir or work_dir(spark, "mapping-counts")
    path = sinks.write_table(mapping_counts(inp, ontology), db, "mapping_counts")
    return spark.read.parquet(path)


def mapping_counts_per_ontology(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and inherited counts for every catalogued ontology, tagged with its acronym."""
    inp = Inputs(spark, folder)
    groups = inp.catalog_acronyms()
    rows = inp.mappings.where(F.col("Ontology").isin(*groups))
    return _counts(inp, rows, groups).select("Ontology", "IRI", "Direct", "Inherited")


def approx_distinct_records_per_term(spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """Estimated distinct records at or below each countable term, from one sketch of record ids per term."""
    inp = Inputs(spark, folder)
    rows = inp.mappings_of(ontology)
    direct = rows.where(F.col("MappedTermIRI").isNotNull()).select(
        F.col("MappedTermIRI").alias("IRI"), F.col("SourceTermID").alias("record_id")
    )
    inst = M.typed_instances(M.split_known(rows, inp.class_iris, keep=["SourceTermID", "MappingScore"]))
    return M.approx_term_reach(inp.countable, direct, inst, inp.closure_iris)


def unresolvable_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Mappings that point to no current class: null, unknown or deprecated terms."""
    inp = Inputs(spark, folder)
    return M.unresolvable(inp.mappings, inp.class_table)


def mapping_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rows and distinct records per ontology in 0.05-wide score bins."""
    return M.score_histogram(Inputs(spark, folder).mappings)


def approx_mapping_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 score quantiles per ontology."""
    return M.score_quantiles(Inputs(spark, folder).mappings)


def labels_with_counts(spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """The term table with inherited disease locations and record counts (inner join on IRI)."""
    inp = Inputs(spark, folder)
    return label_count_table(inp.labels_with_locations, mapping_counts(inp, ontology))


def label_count_table(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows of a label table with locations joined to (IRI, Direct, Inherited) counts."""
    return labels.join(counts, "IRI").select(
        "Subject", "Object", "IRI", "DiseaseLocation", "Direct", "Inherited"
    )



def mappings_by_branch(spark: SparkSession, folder: str, root: str = "XFO:0000001") -> DataFrame:
    """Distinct records mapped per month (of mapped_at) under each top-level branch of the ontology.

    A mapping row counts under a branch when its term id is the branch or one
    of its entailed subclasses; a record mapped under two branches counts in
    both.  Shows where the mapper's output, and so curation work, goes.
    """
    from termweave.operators import search as S

    inp = Inputs(spark, folder)
    branches = inp.parents.where(F.col("Parent") == F.lit(root)).select(F.col("Subject").alias("via")).distinct()
    under = S.subclass_terms(inp.entailed, branches)
    rows = inp.mappings.select(
        F.col("MappedTermCURIE").alias("match"), "SourceTermID", F.date_trunc("month", "mapped_at").alias("month")
    )
    counts = (
        rows.join(under, "match")
        .select("month", F.col("via").alias("branch"), "SourceTermID")
        .distinct()
        .groupBy("month", "branch")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )
    labels = inp.labels.select(F.col("Subject").alias("branch"), F.col("Object").alias("label"))
    return counts.join(labels, "branch", "left").select("month", "branch", "label", "records")
