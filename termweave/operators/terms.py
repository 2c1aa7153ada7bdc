"""Term tables extracted from an ontology's triple table.

A triple table holds one statement per row (stanza, subject, predicate,
object, value, ...): node references sit in ``object`` and literals in
``value``.  Every function here is a lazy DataFrame transformation; the
``predicate`` filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.identifiers import PrefixRegistry
from termweave.functions.text import strip_ws

RDF_TYPE = "rdf:type"
OWL_CLASS = "owl:Class"
RDFS_LABEL = "rdfs:label"
RDFS_SUBCLASS = "rdfs:subClassOf"
OWL_DEPRECATED = "owl:deprecated"
OWL_ON_PROPERTY = "owl:onProperty"
OWL_SOME = "owl:someValuesFrom"
OWL_ALL = "owl:allValuesFrom"
EXACT_SYNONYM = "oboInOwl:hasExactSynonym"
DB_XREF = "oboInOwl:hasDbXref"
VERSION_INFO = "owl:versionInfo"
HAS_DISEASE_LOCATION = "XFO:0000700"

# IRI substrings of foreign namespaces whose classes get no mapping counts
TERM_BLOCKLIST = (
    "BFO_", "CHEBI_", "PATO_", "NCBITaxon_", "dbpedia.org", "CL_", "CLO_", "UO_", "GO_", "BAO_",
    "BTO_", "IAO_", "EO_", "FBbt_", "FMA_", "UBERON_", "IDO_", "MA_", "FBdv_",
)


def _named(col: str = "subject"):
    return ~F.col(col).startswith("_:")


def class_subjects_raw(statements: DataFrame) -> DataFrame:
    """Raw subjects typed owl:Class."""
    return (
        statements.where((F.col("predicate") == RDF_TYPE) & (F.col("object") == OWL_CLASS))
        .select("subject")
        .distinct()
    )


def deprecated_subjects_raw(statements: DataFrame) -> DataFrame:
    """Raw subjects flagged owl:deprecated 'true'."""
    return (
        statements.where((F.col("predicate") == OWL_DEPRECATED) & (F.col("value") == "true"))
        .select("subject")
        .distinct()
    )


def declared_classes(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """Normalised, named class ids (deprecated ones included): column Subject."""
    raw = class_subjects_raw(statements).where(_named())
    return reg.normalize_columns(raw, ["subject"]).select(F.col("subject").alias("Subject")).distinct()


def class_iris(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(curie, iri) for every declared class; iri is null when the prefix is unknown."""
    classes = declared_classes(statements, reg)
    return reg.with_iri(classes, "Subject", "iri").select(F.col("Subject").alias("curie"), "iri")


def class_table(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(Subject, IRI, deprecated) for every declared class."""
    classes = declared_classes(statements, reg)
    deprecated = reg.normalize_columns(deprecated_subjects_raw(statements).where(_named()), ["subject"])
    deprecated = deprecated.select(F.col("subject").alias("Subject"), F.lit(True).alias("deprecated")).distinct()
    return (
        reg.with_iri(classes, "Subject", "IRI")
        .join(deprecated, "Subject", "left")
        .select("Subject", "IRI", F.coalesce("deprecated", F.lit(False)).alias("deprecated"))
    )


def countable_terms(iris: DataFrame, blocklist=TERM_BLOCKLIST) -> DataFrame:
    """(IRI, Subject): classes of :func:`class_iris` with a known IRI outside the blocklisted namespaces."""
    iris = iris.where(F.col("iri").isNotNull())
    blocked = None
    for bit in blocklist:
        cond = F.col("iri").contains(bit)
        blocked = cond if blocked is None else (blocked | cond)
    kept = iris.where(~blocked) if blocked is not None else iris
    return kept.groupBy(F.col("iri").alias("IRI")).agg(F.min("curie").alias("Subject"))


def term_labels(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(Subject, Object, IRI): one trimmed label per current, labelled class."""
    predicate, value = F.col("predicate"), F.col("value")
    is_class = (predicate == RDF_TYPE) & (F.col("object") == OWL_CLASS)
    deprecated = (predicate == OWL_DEPRECATED) & (value == "true")
    # one pass over the statements instead of joins between parts of them
    facts = statements.where(_named() & ((predicate == RDFS_LABEL) | is_class | deprecated)).groupBy("subject").agg(
        F.min(F.when(predicate == RDFS_LABEL, value)).alias("value"),
        F.count_if(is_class).alias("classes"),
        F.count_if(deprecated).alias("deprecations"),
    )
    current = facts.where("value is not null and classes > 0 and deprecations = 0").select("subject", "value")
    current = reg.normalize_columns(current, ["subject"])
    one = current.groupBy(F.col("subject").alias("Subject")).agg(strip_ws(F.min("value")).alias("Object"))
    return reg.with_iri(one, "Subject", "IRI").select("Subject", "Object", "IRI")


def exact_synonyms(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(Subject, Object): distinct exact synonyms of named subjects, values unchanged."""
    rows = statements.where((F.col("predicate") == EXACT_SYNONYM) & _named()).select("subject", "value")
    rows = reg.normalize_columns(rows, ["subject"])
    return rows.select(F.col("subject").alias("Subject"), F.col("value").alias("Object")).distinct()


def cross_references(statements: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(Subject, Object, graph): distinct database cross-references of named subjects."""
    rows = statements.where((F.col("predicate") == DB_XREF) & _named()).select("subject", "value", "graph")
    rows = reg.normalize_columns(rows, ["subject"])
    return rows.select(F.col("subject").alias("Subject"), F.col("value").alias("Object"), "graph").distinct()


def ontology_version(statements: DataFrame) -> DataFrame:
    """One row: the greatest stated owl:versionInfo value, or ''."""
    return statements.where((F.col("predicate") == VERSION_INFO) & F.col("value").isNotNull()).agg(
        F.coalesce(F.max("value"), F.lit("")).alias("version")
    )


# ---- restrictions -----------------------------------------------------------
def universal_restriction_fillers(statements: DataFrame) -> DataFrame:
    """(id, on_property, filler) for every onProperty x allValuesFrom pair of a node (bag)."""
    prop = statements.where(F.col("predicate") == OWL_ON_PROPERTY).select(
        F.col("subject").alias("id"), F.col("object").alias("on_property")
    )
    filler = statements.where(F.col("predicate") == OWL_ALL).select(
        F.col("subject").alias("id"), F.col("object").alias("filler")
    )
    return prop.join(filler, "id").select("id", "on_property", "filler")


def subclass_restrictions(statements: DataFrame) -> DataFrame:
    """(stanza, subject, predicate, object, quantifier) of classes declared subclasses of restrictions."""
    sub = statements.where(F.col("predicate") == RDFS_SUBCLASS).select(
        "stanza", "subject", F.col("object").alias("node")
    )
    prop = statements.where(F.col("predicate") == OWL_ON_PROPERTY).select(
        F.col("subject").alias("node"), F.col("object").alias("property")
    )
    filler = statements.where(F.col("predicate").isin(OWL_SOME, OWL_ALL)).select(
        F.col("subject").alias("node"),
        F.col("object").alias("filler"),
        F.when(F.col("predicate") == OWL_SOME, F.lit("some")).otherwise(F.lit("only")).alias("quantifier"),
    )
    return sub.join(prop, "node").join(filler, "node").select(
        "stanza",
        "subject",
        F.col("property").alias("predicate"),
        F.col("filler").alias("object"),
        "quantifier",
    )


def asserted_locations(statements: DataFrame, reg: PrefixRegistry, prop: str = HAS_DISEASE_LOCATION) -> DataFrame:
    """(term, location, quantifier): a term's own locations, existential ones preferred."""
    rows = subclass_restrictions(statements).where(
        (F.col("predicate") == prop) & ~F.col("object").startswith("_")
    )
    rows = reg.normalize_columns(rows.select("subject", "object", "quantifier"), ["subject"])
    rows = rows.select(F.col("subject").alias("term"), F.col("object").alias("location"), "quantifier").distinct()
    some = rows.where(F.col("quantifier") == "some")
    only = rows.where(F.col("quantifier") == "only").join(some.select("term"), "term", "left_anti")
    return some.unionByName(only)
