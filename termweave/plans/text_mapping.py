"""Mapping of free-text traits to ontology terms by text similarity, and the build that uses it.

Candidate texts are the labels and exact synonyms of current terms in the
allowed namespaces.  Each distinct normalised trait is scored once against
them (see :mod:`termweave.operators.similarity`); the best term at or above
the threshold becomes the record's mapping, in the mapper's column layout.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import similarity as SIM
from termweave.operators.materialize import checkpointed
from termweave.plans.build import PRIMARY_ONTOLOGY, build_database
from termweave.plans.context import Inputs
from termweave.session import work_dir

# IRI namespaces whose terms a trait may be mapped to
DEFAULT_BASE_IRIS = (
    "http://purl.example.org/xfo/",
    "http://purl.example.org/obo/MONDO",
    "http://purl.example.org/obo/HP",
    "http://www.example.net/ORDO",
    "http://purl.example.org/obo/DOID",
)
DEFAULT_MIN_SCORE = 0.7
BUILD_MIN_SCORE = 0.6


def candidate_terms(inp: Inputs, base_iris=DEFAULT_BASE_IRIS) -> DataFrame:
    """(IRI, Subject, text, kind): labels and exact synonyms of current terms in ``base_iris``."""
    # one anchored pattern, so the IRI expression is evaluated once per row
    allowed = F.col("IRI").rlike("^(" + "|".join(re.escape(b) for b in base_iris) + ")")
    terms = inp.labels.where(allowed)
    labels = terms.select("IRI", "Subject", F.col("Object").alias("text"), F.lit("label").alias("kind"))
    synonyms = (
        inp.synonyms.where(F.col("Object").isNotNull())
        .join(terms.select("Subject", "IRI"), "Subject")
        .select("IRI", "Subject", F.col("Object").alias("text"), F.lit("synonym").alias("kind"))
    )
    return labels.unionByName(synonyms).distinct()


def mapping_candidate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The texts traits may be mapped to: labels and exact synonyms of current allowed terms."""
    return candidate_terms(Inputs(spark, folder))


def map_records(inp: Inputs, records: DataFrame, min_score: float = DEFAULT_MIN_SCORE, base_iris=DEFAULT_BASE_IRIS) -> DataFrame:
    """Best term per record (id, trait) by text similarity, in the mapper's columns plus Ontology.

    Among term texts of equal rounded score the smallest term id wins, then
    labels before synonyms, then the smaller text.
    """
    cands = candidate_terms(inp, base_iris)
    docs = (
        cands.withColumn("d", SIM.normalised_text(F.col("text")))
        .where(F.length("d") > 0)
        .groupBy("d")
        .agg(F.min(F.struct("Subject", "kind", "IRI")).alias("t"))
        .select("d", F.col("d").alias("text"), F.struct("t.Subject", "t.kind").alias("rank"), "t")
    )
    docs = checkpointed(docs).hint("merge")
    traits = records.where(F.col("trait").isNotNull()).withColumn("q", SIM.normalised_text(F.col("trait")))
    queries = traits.where(F.length("q") > 0).select("q", F.col("q").alias("text")).distinct()
    best = SIM.best_matches(queries, docs.select("d", "text", "rank"), min_score)
    chosen = best.join(docs.select("d", "t"), "d").select(
        "q", "score", F.col("t.Subject").alias("Subject"), F.col("t.IRI").alias("IRI")
    )
    labels = inp.labels.select("Subject", F.col("Object").alias("MappedTermLabel"))
    # a label belongs to a term, so it is looked up once per text and not once per record
    chosen = chosen.join(labels.hint("merge"), "Subject", "left")
    return (
        traits.join(chosen.hint("merge"), "q")
        .select(
            F.col("id").alias("SourceTermID"),
            F.col("trait").alias("SourceTerm"),
            "MappedTermLabel",
            F.col("Subject").alias("MappedTermCURIE"),
            F.col("IRI").alias("MappedTermIRI"),
            F.col("score").alias("MappingScore"),
            F.substring_index(F.col("Subject"), ":", 1).alias("Ontology"),
        )
    )


def map_traits_to_terms(spark: SparkSession, folder: str, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """The most similar current term of each current record's trait, at or above ``min_score``."""
    inp = Inputs(spark, folder)
    return map_records(inp, inp.current_records.select("id", "trait"), min_score).drop("Ontology")


def build_search_database_with_text_mapping(
    spark: SparkSession, folder: str, min_score: float = BUILD_MIN_SCORE, out_dir: str | None = None
) -> DataFrame:
    """The whole build with mappings computed from the records' traits instead of read from the mapper."""
    inp = Inputs(spark, folder)
    mapped = map_records(inp, inp.current_records.select("id", "trait"), min_score).drop("Ontology")
    mapped = mapped.withColumn("Ontology", F.lit(PRIMARY_ONTOLOGY))
    return build_database(inp, mapped, out_dir or work_dir(spark, "search-db-text"))


def text_mapping_agreement(spark: SparkSession, folder: str, min_score: float = BUILD_MIN_SCORE) -> DataFrame:
    """How often the text mapper's term equals the external mapper's best candidate, per score bin.

    Over current records that both mappers map (external best at or above
    ``min_score``): per 0.05-wide bin of the text mapper's score, the
    records, those where both chose the same term, and their share; and the
    same for the terms' labels compared in normal form, since several terms
    can carry one label text and text alone cannot tell them apart.
    """
    from termweave.operators import mappings as M

    inp = Inputs(spark, folder)
    ours = map_records(inp, inp.current_records.select("id", "trait"), min_score).select(
        "SourceTermID",
        F.col("MappedTermCURIE").alias("ours"),
        SIM.normalised_text(F.col("MappedTermLabel")).alias("our_text"),
        "MappingScore",
    )
    theirs = M.best_mappings(inp.mappings, min_score).select(
        "SourceTermID",
        F.col("MappedTermCURIE").alias("theirs"),
        SIM.normalised_text(F.col("MappedTermLabel")).alias("their_text"),
    )
    both = ours.join(theirs, "SourceTermID")
    bins = F.round(F.least(F.floor(F.col("MappingScore") * 20), F.lit(19)) / 20.0, 2)
    agg = both.groupBy(bins.alias("bin_low")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum(F.when(F.col("ours") == F.col("theirs"), 1).otherwise(0)).cast("long").alias("agreeing"),
        F.sum(F.when(F.col("our_text") == F.col("their_text"), 1).otherwise(0)).cast("long").alias("agreeing_text"),
    )
    return agg.select(
        "bin_low",
        "records",
        "agreeing",
        (F.col("agreeing") / F.col("records")).alias("agreement"),
        "agreeing_text",
        (F.col("agreeing_text") / F.col("records")).alias("text_agreement"),
    )
