"""Jobs over one ontology: identifier tables, term tables, hierarchy and locations.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import normal_form
from termweave.operators import hierarchy, terms
from termweave.plans.context import Inputs

DEFAULT_ROOT = "XFO:0000001"


# ---- identifiers --------------------------------------------------------------
def iri_to_curie(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct IRI of the edge tables and statement subjects, compacted to a CURIE."""
    from termweave.functions.text import strip_ws

    inp = Inputs(spark, folder)
    raw = (
        inp.edges.select(F.col("subject").alias("v"))
        .union(inp.edges.select("object"))
        .union(inp.statements.select("subject"))
        .where(F.col("v").contains("<") | F.col("v").contains("http"))
        .distinct()
    )
    pieces = raw.select(F.explode(F.split(F.regexp_replace("v", "[<>]", ""), ",")).alias("p")).select(
        strip_ws(F.col("p")).alias("iri")
    )
    return inp.registry.compact_table(pieces, "iri").select("iri", "curie")


def normalize_identifier_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw object of the edge table with its normalised form."""
    inp = Inputs(spark, folder)
    return inp.registry.normalized_values(inp.edges.select("object"), "object").select("raw", "normalized")


def curie_to_iri(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared class CURIE with its IRI (null when the prefix is unknown)."""
    return Inputs(spark, folder).class_iris.select("curie", "iri")


def countable_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Classes eligible for mapping counts: known IRI, outside the blocklisted namespaces."""
    return Inputs(spark, folder).countable.select("IRI", "Subject")


# ---- term tables ----------------------------------------------------------------
def extract_term_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One trimmed label and an IRI per current, labelled class."""
    return Inputs(spark, folder).labels


def extract_exact_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact synonyms per named subject."""
    return Inputs(spark, folder).synonyms


def extract_cross_references(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct database cross-references per named subject."""
    inp = Inputs(spark, folder)
    return terms.cross_references(inp.statements, inp.registry)


def ontology_version(spark: SparkSession, folder: str) -> DataFrame:
    """The ontology release version stated in its header."""
    return terms.ontology_version(Inputs(spark, folder).statements)


def shared_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Exact synonyms (normal form) used by two or more terms."""
    syn = Inputs(spark, folder).synonyms.where(F.col("Object").isNotNull())
    pairs = syn.select(normal_form(F.col("Object")).alias("synonym"), "Subject").distinct()
    return (
        pairs.groupBy("synonym")
        .agg(F.array_sort(F.collect_list("Subject")).alias("terms"))
        .withColumn("term_count", F.size("terms").cast("long"))
        .where(F.col("term_count") >= 2)
    )


# ---- hierarchy -------------------------------------------------------------------
def extract_asserted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Asserted (child, parent) subclass pairs, normalised and deduplicated."""
    return Inputs(spark, folder).asserted


def extract_entailed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Entailed (term, ancestor) pairs as the reasoner states them, normalised."""
    return Inputs(spark, folder).entailed


def compute_subclass_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All (descendant, ancestor, min_distance) pairs of the asserted hierarchy."""
    return Inputs(spark, folder).closure


def closure_vs_entailment(spark: SparkSession, folder: str) -> DataFrame:
    """Subclass pairs on which the computed asserted closure and the reasoner's table disagree.

    status 'asserted_only': the asserted hierarchy implies the pair but the
    entailed table lacks it (a stale or partial entailment table);
    'entailed_only': the reasoner entails a pair the asserted edges do not
    imply (expected for defined classes, suspicious in bulk).  Pairs into
    owl:Thing are left out, since the closure treats it as an ordinary node
    that few terms assert.
    """
    inp = Inputs(spark, folder)
    computed = inp.closure.select("Subject", "Object").where(F.col("Object") != hierarchy.OWL_THING)
    stated = inp.entailed.select("Subject", "Object").where(F.col("Object") != hierarchy.OWL_THING)
    only_asserted = computed.join(stated, ["Subject", "Object"], "left_anti").withColumn("status", F.lit("asserted_only"))
    only_entailed = stated.join(computed, ["Subject", "Object"], "left_anti").withColumn("status", F.lit("entailed_only"))
    return only_asserted.unionByName(only_entailed)


def direct_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Named direct parents of every term, with the parent count."""
    return Inputs(spark, folder).parents


def multi_parent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms with two or more named parents."""
    return hierarchy.multi_parent_terms(Inputs(spark, folder).parents)


def term_depth(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Shortest distance of every hierarchy node to the root."""
    closure = Inputs(spark, folder).closure
    terms = closure.select(F.col("Subject").alias("term")).distinct()
    depth = closure.where(F.col("Object") == F.lit(root)).select(
        F.col("Subject").alias("term"), F.col("min_distance").alias("depth")
    )
    return terms.join(depth, "term", "left").select("term", "depth")


def term_descendant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Direct children and all descendants of every hierarchy node."""
    inp = Inputs(spark, folder)
    return hierarchy.descendant_counts(inp.closure, inp.parents)


def subclass_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Terms on subclass cycles, with the size and smallest member of their component."""
    inp = Inputs(spark, folder)
    return hierarchy.cyclic_components(hierarchy.closure_input(inp.asserted), inp.closure)


def orphan_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Current terms without a parent, or with only unknown parents."""
    inp = Inputs(spark, folder)
    return hierarchy.orphan_terms(inp.labels, inp.parents)


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Asserted edges whose child or parent is not a declared class."""
    inp = Inputs(spark, folder)
    return hierarchy.dangling_edges(inp.asserted, inp.classes)


# ---- restrictions and locations ----------------------------------------------------
def universal_restriction_fillers(spark: SparkSession, folder: str) -> DataFrame:
    """Each universal restriction node with its property and filler."""
    return terms.universal_restriction_fillers(Inputs(spark, folder).statements)


def subclass_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, the property restrictions it is declared a subclass of."""
    return terms.subclass_restrictions(Inputs(spark, folder).statements)


def asserted_disease_locations(spark: SparkSession, folder: str, prop: str = terms.HAS_DISEASE_LOCATION) -> DataFrame:
    """The anatomical locations each term states for itself."""
    inp = Inputs(spark, folder)
    return terms.asserted_locations(inp.statements, inp.registry, prop)


def inherited_disease_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations of each term or of its nearest ancestor that has any."""
    return Inputs(spark, folder).inherited_locations
