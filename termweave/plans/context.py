"""Shared inputs of the jobs: tables of one folder and the tables derived from them.

Derived tables are built lazily and at most once per context.  The closure
and other iterative results are checkpointed when computed; everything else
stays a lazy plan that Catalyst optimises together with the job using it.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.identifiers import PrefixRegistry
from termweave.operators import hierarchy, records, terms
from termweave.operators.materialize import checkpointed
from termweave.sources.tables import Tables


class Inputs:
    """The input tables of ``folder`` plus derived ontology and record tables.

    ``only`` maps table names to SQL conditions; of these tables only the rows that meet them are read.
    """

    def __init__(self, spark: SparkSession, folder: str, only: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.only = only or {}
        self.tables = Tables(spark, folder)

    def _table(self, name: str) -> DataFrame:
        rows = getattr(self.tables, name)
        return rows.where(self.only[name]) if name in self.only else rows

    # raw tables
    @property
    def statements(self) -> DataFrame:
        return self._table("onto_statements")

    @property
    def edges(self) -> DataFrame:
        return self._table("onto_edges")

    @property
    def entailed_edges(self) -> DataFrame:
        return self._table("onto_entailed_edges")

    @property
    def mappings(self) -> DataFrame:
        return self._table("trait_mappings")

    @property
    def study_records(self) -> DataFrame:
        return self._table("study_records")

    @property
    def publications(self) -> DataFrame:
        return self._table("publications")

    @property
    def search_requests(self) -> DataFrame:
        return self._table("search_requests")

    @property
    def catalog(self) -> DataFrame:
        return self._table("ontology_catalog")

    def mappings_of(self, ontology: str) -> DataFrame:
        """Mapping rows pointing into one ontology (acronym compared exactly)."""
        return self.mappings.where(F.col("Ontology") == F.lit(ontology))

    def catalog_acronyms(self) -> list[str]:
        """Acronyms of the ontology catalog, a fixed table with one row per ontology in use."""
        rows = self.catalog.select("acronym").collect()
        return sorted(r["acronym"] for r in rows)

    def keep_ontology_tables(self) -> "Inputs":
        """Persist the derived ontology tables a multi-step job reads many times.

        They are dimension tables (one row per term or edge), small next to
        the record and mapping tables, and each is otherwise recomputed from
        the triples by every step that reads it.
        """
        for df in (self.asserted, self.entailed, self.labels, self.synonyms):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def with_all_records(self) -> "Inputs":
        """These inputs with every row of all other tables than those of the ontology, whose derived tables both share."""
        other = copy(self)
        other.only = {name: rows for name, rows in self.only.items() if name.startswith("onto_")}
        for derived in ("current_records", "references"):
            other.__dict__.pop(derived, None)
        return other

    # identifiers
    @cached_property
    def registry(self) -> PrefixRegistry:
        return PrefixRegistry(self.tables.curie_prefixes)

    # ontology tables
    @cached_property
    def asserted(self) -> DataFrame:
        return hierarchy.subclass_edges(self.edges, self.registry)

    @cached_property
    def entailed(self) -> DataFrame:
        return hierarchy.subclass_edges(self.entailed_edges, self.registry)

    @cached_property
    def labels(self) -> DataFrame:
        return terms.term_labels(self.statements, self.registry)

    @cached_property
    def classes(self) -> DataFrame:
        return terms.declared_classes(self.statements, self.registry)

    @cached_property
    def class_iris(self) -> DataFrame:
        # written once: conditions on the IRI would otherwise repeat the whole expression that makes it
        return checkpointed(terms.class_iris(self.statements, self.registry))

    @cached_property
    def class_table(self) -> DataFrame:
        return terms.class_table(self.statements, self.registry)

    @cached_property
    def countable(self) -> DataFrame:
        return terms.countable_terms(self.class_iris)

    @cached_property
    def synonyms(self) -> DataFrame:
        return terms.exact_synonyms(self.statements, self.registry)

    @cached_property
    def cross_references(self) -> DataFrame:
        return terms.cross_references(self.statements, self.registry)

    @cached_property
    def parents(self) -> DataFrame:
        return hierarchy.direct_parents(self.asserted)

    @cached_property
    def closure_nodes(self) -> DataFrame:
        return hierarchy.numbered_nodes(hierarchy.closure_input(self.asserted))

    @cached_property
    def closure_numbers(self) -> DataFrame:
        """(s, o, d): the closure with the numbers of :attr:`closure_nodes`."""
        return hierarchy.numbered_closure(hierarchy.closure_input(self.asserted), self.closure_nodes)

    @cached_property
    def closure(self) -> DataFrame:
        return checkpointed(hierarchy.named_closure(self.closure_numbers, self.closure_nodes))

    @cached_property
    def _node_iris(self) -> DataFrame:
        # each node is expanded once and not once per pair
        nodes = self.registry.with_iri(self.closure_nodes.select("id", "no"), "id", "IRI")
        return checkpointed(nodes.where(F.col("IRI").isNotNull()).select("id", "no", "IRI")).hint("merge")

    @cached_property
    def iri_numbers(self) -> DataFrame:
        """(IRI, number): the IRIs of all classes and closure nodes, each with one number."""
        classes = self.class_iris.where(F.col("iri").isNotNull())
        # classes without edges have no number in the closure; theirs are negative
        others = classes.join(self._node_iris.select(F.col("id").alias("curie")), "curie", "left_anti")
        others = others.select(F.col("iri").alias("IRI"), (-1 - F.monotonically_increasing_id()).alias("no"))
        numbers = self._node_iris.select("IRI", "no").unionByName(others).groupBy("IRI").agg(F.min("no").alias("number"))
        return checkpointed(numbers).hint("merge")

    @cached_property
    def ancestors(self) -> DataFrame:
        """(desc_iri, IRI): distinct closure pairs as :attr:`iri_numbers`, plus reflexive pairs of all classes."""
        pairs = self.closure_numbers.select("s", "o")
        numbers = self._node_iris.join(self.iri_numbers, "IRI").select("no", "number")
        # pairs can coincide only if different ids have one IRI
        if not numbers.where("no != number").isEmpty():
            pairs = pairs.join(numbers.select(F.col("no").alias("s"), F.col("number").alias("desc")), "s")
            pairs = pairs.join(numbers.select(F.col("no").alias("o"), F.col("number").alias("anc")), "o")
            pairs = pairs.select(F.col("desc").alias("s"), F.col("anc").alias("o")).distinct()
        pairs = pairs.where("s != o").select(F.col("s").alias("desc_iri"), F.col("o").alias("IRI"))
        return pairs.unionByName(self.iri_numbers.select(F.col("number").alias("desc_iri"), F.col("number").alias("IRI")))

    @cached_property
    def closure_iris(self) -> DataFrame:
        """(desc_iri, IRI) of closure pairs with both ends expanded, plus reflexive pairs of all classes."""
        iri = self.class_iris.where(F.col("iri").isNotNull())
        pairs = (
            self.closure.join(self._node_iris.select(F.col("id").alias("Subject"), F.col("IRI").alias("desc_iri")), "Subject")
            .join(self._node_iris.select(F.col("id").alias("Object"), "IRI"), "Object")
            .select("desc_iri", "IRI")
        )
        own = iri.select(F.col("iri").alias("desc_iri"), F.col("iri").alias("IRI"))
        return pairs.unionByName(own).distinct()

    @cached_property
    def locations(self) -> DataFrame:
        return terms.asserted_locations(self.statements, self.registry)

    @cached_property
    def inherited_locations(self) -> DataFrame:
        """(Subject, DiseaseLocation, source_term, distance) for every labelled term."""
        holders = self.locations.select(F.col("term").alias("node"))
        if hierarchy.closure_serves_walk(self.asserted):
            # only pairs that lead to a term with locations get their ids back
            held = self.closure_nodes.join(holders.distinct(), F.col("id") == F.col("node")).select(F.col("no").alias("o"))
            pairs = self.closure_numbers.join(held.hint("merge"), "o", "left_semi")
            walk = hierarchy.named_closure(pairs, self.closure_nodes)
            walk = walk.where(~F.col("Object").startswith("_") & (F.col("Object") != hierarchy.OWL_THING))
        else:
            walk = hierarchy.transitive_closure(hierarchy.walk_edges(self.asserted))
        nearest = hierarchy.nearest_with_attribute(self.labels.select("Subject"), walk, holders)
        joined_locations = self.locations.groupBy(F.col("term").alias("source_term")).agg(
            F.array_join(F.array_sort(F.collect_set("location")), ",").alias("DiseaseLocation")
        )
        found = nearest.join(joined_locations, "source_term")
        return (
            self.labels.select("Subject")
            .join(found, "Subject", "left")
            .select("Subject", "DiseaseLocation", "source_term", "distance")
        )

    @cached_property
    def labels_with_locations(self) -> DataFrame:
        return self.labels.join(
            self.inherited_locations.select("Subject", "DiseaseLocation"), "Subject", "left"
        ).select("Subject", "Object", "IRI", "DiseaseLocation")

    # records
    @cached_property
    def current_records(self) -> DataFrame:
        return records.current_records(self.study_records)

    @cached_property
    def references(self) -> DataFrame:
        return records.references(records.cited_pmids(self.study_records), self.publications)
