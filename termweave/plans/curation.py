"""Reports for curators who review releases of the mapper and of the ontology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import hierarchy, terms
from termweave.operators.materialize import checkpointed
from termweave.plans.build import PRIMARY_ONTOLOGY
from termweave.plans.context import Inputs
from termweave.session import work_dir
from termweave.sources import sinks

REPLACED_BY = "IAO:0100001"


def term_mapping_drift(spark: SparkSession, folder: str, ontology: str = PRIMARY_ONTOLOGY) -> DataFrame:
    """Direct record counts of every countable term in the previous and the current mapper release."""
    inp = Inputs(spark, folder)

    def pairs(mappings: DataFrame, current: bool) -> DataFrame:
        rows = mappings.where((F.col("Ontology") == ontology) & F.col("SourceTermID").isNotNull())
        return rows.select(F.col("MappedTermIRI").alias("IRI"), "SourceTermID", F.lit(current).alias("current"))

    both = pairs(inp.mappings, True).unionByName(pairs(inp.tables.previous_trait_mappings, False))
    # one row per term and record, with the releases that map it
    seen = both.groupBy("IRI", "SourceTermID").agg(
        F.max((~F.col("current")).cast("long")).alias("before"), F.max(F.col("current").cast("long")).alias("now")
    )
    counts = seen.groupBy("IRI").agg(
        F.sum("before").alias("previous_direct"), F.sum("now").alias("current_direct"),
        F.sum(F.col("now") * (1 - F.col("before"))).alias("gained"), F.sum(F.col("before") * (1 - F.col("now"))).alias("lost"),
    )
    table = inp.countable.select("IRI").join(counts, "IRI", "left").fillna(0)
    change = (F.col("current_direct") - F.col("previous_direct")).alias("change")
    return table.select("IRI", "previous_direct", "current_direct", change, "gained", "lost")


def _deprecated(inp: Inputs) -> DataFrame:
    """Deprecated classes of the ontology, as column ``term``."""
    classes = inp.statements.where("predicate = 'rdf:type' and object = 'owl:Class'").select("subject").distinct()
    raw = terms.deprecated_subjects_raw(inp.statements).join(classes, "subject", "left_semi")
    return inp.registry.normalize_columns(raw, ["subject"]).select(F.col("subject").alias("term")).distinct()


def _replacements(inp: Inputs) -> DataFrame:
    """(subject, object): terms and those that the ontology names in their place."""
    replaced = inp.tables.onto_replacements.where(F.col("predicate") == REPLACED_BY).select("subject", "object")
    return inp.registry.normalize_columns(replaced, ["subject", "object"])


def _pieces(curies: str) -> Column:
    return F.transform(F.split(curies, ","), lambda piece: F.trim(piece))


def deprecated_term_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Mappings and search requests that point at deprecated terms, with the terms that replace them."""
    inp = Inputs(spark, folder)
    replacements = _replacements(inp).groupBy(F.col("subject").alias("term")).agg(F.array_sort(F.collect_set("object")).alias("replacements"))
    pieces = F.explode(_pieces("MappedTermCURIE"))
    mapped = inp.mappings.select(F.lit("mapping").alias("source"), F.col("SourceTermID").alias("source_id"), pieces.alias("term"))
    asked = inp.search_requests.select(F.lit("search_request").alias("source"), F.col("request_id").cast("string").alias("source_id"), "term")
    # duplicates go only after the join, when few rows are left
    found = mapped.unionByName(asked).join(_deprecated(inp), "term", "left_semi").distinct()
    none = F.array().cast("array<string>")
    return found.join(replacements, "term", "left").select("source", "source_id", "term", F.coalesce("replacements", none).alias("replacements"))


def repair_deprecated_mappings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every mapping with its deprecated terms replaced, where the ontology leaves no choice of replacement.

    Replacements are followed until terms in use are reached.  Writes two tables: ``repaired_mappings``, all
    mappings with the ids, labels and IRIs of their new terms, and ``mappings_to_review``, those with a
    deprecated term that has no replacement in use or several.
    """
    inp = Inputs(spark, folder)
    deprecated = checkpointed(_deprecated(inp))
    steps = _replacements(inp).select(F.col("subject").alias("Subject"), F.col("object").alias("Object"))
    steps = steps.join(deprecated, F.col("Subject") == F.col("term"), "left_semi")
    reached = hierarchy.transitive_closure(steps).join(deprecated, F.col("Object") == F.col("term"), "left_anti")
    reached = reached.join(inp.labels.select(F.col("Subject").alias("Object")), "Object", "left_semi")
    successors = reached.groupBy(F.col("Subject").alias("term")).agg(F.min("Object").alias("next"), F.count("*").alias("choices"))
    successors = deprecated.join(successors, "term", "left").select("term", "next", F.coalesce("choices", F.lit(0)).alias("choices"))

    # every different value is repaired once
    values = inp.mappings.where("MappedTermCURIE is not null").select(F.col("MappedTermCURIE").alias("value")).distinct()
    pieces = values.select("value", F.posexplode(_pieces("value")).alias("at", "term")).join(successors, "term", "left")
    pieces = pieces.withColumn("term", F.when(F.col("choices") == 1, F.col("next")).otherwise(F.col("term")))
    known = inp.labels.select(F.col("Subject").alias("term"), F.col("Object").alias("label"), "IRI")
    piece = F.struct("at", "term", F.coalesce("label", F.lit("")).alias("label"), F.coalesce("IRI", F.lit("")).alias("iri"))
    repaired = pieces.join(known, "term", "left").groupBy("value").agg(
        F.array_sort(F.collect_list(piece)).alias("new"), F.bool_and(F.coalesce("choices", F.lit(1)) == 1).alias("clear"), F.count("choices").alias("old")
    )
    repaired = repaired.where("old > 0").select("value", "new", F.when(F.col("clear"), "replaced").otherwise("review").alias("status"))

    rows = inp.mappings.join(repaired, F.col("MappedTermCURIE") == F.col("value"), "left")
    is_new = F.col("status") == "replaced"

    def renewed(column: str, part: str) -> Column:
        return F.when(is_new, F.array_join(f"new.{part}", ", ")).otherwise(F.col(column)).alias(column)

    rows = rows.select(
        "SourceTermID", "SourceTerm", renewed("MappedTermLabel", "label"), F.col("MappedTermCURIE").alias("previous_term"),
        renewed("MappedTermCURIE", "term"), renewed("MappedTermIRI", "iri"), "MappingScore", "Ontology",
        F.coalesce("status", F.lit("unchanged")).alias("status"),
    )
    db = out_dir or work_dir(spark, "repaired-mappings")
    written = spark.read.parquet(sinks.write_table(rows, db, "repaired_mappings"))
    sinks.write_table(written.where("status = 'review'"), db, "mappings_to_review")
    return written.select("SourceTermID", "previous_term", F.col("MappedTermCURIE").alias("term"), "status", "MappingScore", "Ontology")
