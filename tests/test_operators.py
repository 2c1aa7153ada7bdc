"""Operators on small hand-made tables, checked against brute-force Python."""

from __future__ import annotations

import math
from collections import deque

import pytest
from pyspark.sql import functions as F

from termweave.functions.identifiers import PrefixRegistry
from termweave.functions.text import publication_id, strip_ws
from termweave.operators import hierarchy, mappings

# a diamond (b, c under a; d under both), a two-node cycle (e <-> f) below d,
# a self-loop on g, and an isolated edge h -> i
EDGES = [("b", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("e", "d"), ("f", "e"), ("e", "f"), ("g", "g"), ("h", "i")]


def brute_closure(edges):
    up = {}
    for s, o in edges:
        up.setdefault(s, set()).add(o)
    nodes = {x for e in edges for x in e}
    out = {}
    for start in nodes:
        out[(start, start)] = 0
        seen = {}
        q = deque((p, 1) for p in up.get(start, ()))
        while q:
            n, d = q.popleft()
            if n in seen:
                continue
            seen[n] = d
            q.extend((p, d + 1) for p in up.get(n, ()))
        for n, d in seen.items():
            if n != start:
                out[(start, n)] = d
            else:
                out[(start, start)] = 0
    return out


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "Subject string, Object string")


def test_closure_matches_breadth_first_search(edges):
    got = {(r.Subject, r.Object): r.min_distance for r in hierarchy.transitive_closure(edges).collect()}
    assert got == brute_closure(EDGES)


def test_closure_has_one_row_per_pair(edges):
    df = hierarchy.transitive_closure(edges)
    assert df.count() == df.select("Subject", "Object").distinct().count()


def test_cyclic_components(edges):
    closure = hierarchy.transitive_closure(edges)
    got = {r.term: (r.cycle_size, r.component) for r in hierarchy.cyclic_components(edges, closure).collect()}
    assert got == {"e": (2, "e"), "f": (2, "e"), "g": (1, "g")}


def test_descendant_counts_count_distinct_descendants(edges):
    closure = hierarchy.transitive_closure(edges)
    parents = hierarchy.direct_parents(edges)
    got = {r.term: (r.direct_children, r.descendants) for r in hierarchy.descendant_counts(closure, parents).collect()}
    # d is reached from e and f; a through b and c counts d, e, f once each
    assert got["a"] == (2, 5)
    assert got["d"] == (1, 2)
    assert got["e"] == (1, 1)
    assert got["g"] == (1, 0)


@pytest.mark.parametrize(
    "value, text",
    [
        (20001234.0, "20001234"),
        (0.0, "0"),
        (10000001.0, "10000001"),
        (None, "nan"),
        (float("nan"), "nan"),
        (1.5, "1.5"),
        (100.05, "1005"),
    ],
)
def test_publication_id(spark, value, text):
    df = spark.createDataFrame([(value,)], "pmid double")
    assert df.select(publication_id(F.col("pmid")).alias("p")).first().p == text


def test_strip_removes_unicode_white_space(spark):
    df = spark.createDataFrame([(" \t pancreas disease  \n",)], "s string")
    assert df.select(strip_ws(F.col("s")).alias("s")).first().s == "pancreas disease"


@pytest.fixture(scope="module")
def registry(spark):
    rows = [
        ("xfo", "http://x.org/xfo/XFO_", 1),
        ("xfo", "http://y.org/xfo/XFO_", 2),
        ("obo", "http://x.org/obo/", 2),
        ("uberon", "http://x.org/obo/UBERON_", 1),
        ("ncbitaxon", "http://x.org/obo/NCBITaxon_", 1),
    ]
    return PrefixRegistry(spark.createDataFrame(rows, "prefix string, iri_prefix string, priority int"))


@pytest.mark.parametrize(
    "iri, curie",
    [
        ("http://x.org/xfo/XFO_0001", "XFO:0001"),
        ("http://y.org/xfo/XFO_0001", "XFO:0001"),
        ("http://x.org/obo/UBERON_0002", "UBERON:0002"),
        ("http://x.org/obo/NCBITaxon_9606", "NCBITaxon:9606"),
        ("http://x.org/obo/PATO_1", "obo:PATO_1"),
        ("http://dbpedia.org/resource/Some_Thing", "DBR:Some_Thing"),
        ("http://unknown.org/T_1", "http://unknown.org/T_1"),
    ],
)
def test_compaction_takes_longest_prefix(spark, registry, iri, curie):
    df = spark.createDataFrame([(iri,)], "iri string")
    assert df.select(registry.compact(F.col("iri")).alias("c")).first().c == curie


def test_normalising_lists_keeps_order_and_other_values(spark, registry):
    raw = ["<http://x.org/xfo/XFO_2>, <http://x.org/obo/UBERON_1>", "_:b1", "XFO:7", "owl:Thing"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.n for r in df.select(registry.normalize(F.col("raw")).alias("n")).collect()]
    assert got == ["XFO:2,UBERON:1", "_:b1", "XFO:7", "owl:Thing"]


def test_expansion_uses_best_priority_and_case_insensitive_prefix(spark, registry):
    df = spark.createDataFrame([("XFO:1",), ("xfo:2",), ("NOPE:3",), ("nocolon",), ("DBR:Thing",)], "c string")
    got = [r.i for r in df.select(registry.expand(F.col("c")).alias("i")).collect()]
    assert got == ["http://x.org/xfo/XFO_1", "http://x.org/xfo/XFO_2", None, None, "http://dbpedia.org/resource/Thing"]


def test_large_registry_uses_joins_with_same_results(spark):
    rows = [(f"p{i}", f"http://r.org/{i}/P_", 1) for i in range(30)] + [("p3", "http://r.org/3/", 2)]
    df = spark.createDataFrame(rows, "prefix string, iri_prefix string, priority int")
    inline, joined = PrefixRegistry(df), PrefixRegistry(df, max_inline=5)
    assert inline.inline and not joined.inline
    iris = spark.createDataFrame([("http://r.org/3/P_1",), ("http://r.org/3/Q",), ("http://z/1",)], "iri string")
    a = sorted(tuple(r) for r in inline.compact_table(iris).collect())
    b = sorted(tuple(r) for r in joined.compact_table(iris).collect())
    assert a == b == [("http://r.org/3/P_1", "P3:1"), ("http://r.org/3/Q", "P3:Q"), ("http://z/1", "http://z/1")]


def test_instances_merge_rows_of_a_record_url(spark):
    # made-up mapping rows: one URL-keyed record with two rows, one plain record with a null text
    rows = [
        ("http://rec.example/1", "text a", "http://t/2", 0.8, 1),
        ("http://rec.example/1", "text b", "http://t/1", 0.9, 1),
        ("r-2", None, "http://t/3", 0.7, 1),
    ]
    df = spark.createDataFrame(rows, "SourceTermID string, SourceTerm string, MappedTermIRI string, MappingScore double, piece_index int")
    got = sorted(tuple(r) for r in mappings.instances(df).collect())
    assert got == [("http://rec.example/1", "http://t/1", ["text a", "text b"], True), ("r-2", "http://t/3", [], False)]


def test_inherited_counts_are_not_sums_of_children(spark):
    # made-up records: x is mapped under both children of the root and counts once for it, y under one;
    # z has the term c1 from a row of two terms, so it is no direct record of c1; w has no id; u is direct on an unknown term
    terms = spark.createDataFrame([("root",), ("c1",), ("c2",)], "IRI string")
    direct = spark.createDataFrame(
        [("g", "c1", "x"), ("g", "c2", "x"), ("g", "c2", "y"), ("g", "c2", "y"), ("g", "gone", "u"), ("h", "root", "x")],
        "Ontology string, IRI string, record_id string",
    )
    typed = spark.createDataFrame(
        [("g", "c1", "x"), ("g", "c2", "x"), ("g", "c2", "y"), ("g", "c2", "y"), ("g", "c1", "z"), ("g", "c2", None), ("h", "root", "x")],
        "Ontology string, term_iri string, record_id string",
    )
    ancestors = spark.createDataFrame(
        [("c1", "c1"), ("c2", "c2"), ("root", "root"), ("c1", "root"), ("c2", "root")], "desc_iri string, IRI string"
    )
    counted = mappings.term_counts(terms, ["g", "h"], direct, typed, ancestors).collect()
    got = {(r.Ontology, r.IRI): (r.Direct, r.Inherited) for r in counted}
    assert got == {
        ("g", "root"): (0, 4), ("g", "c1"): (1, 1), ("g", "c2"): (2, 1),
        ("h", "root"): (1, 0), ("h", "c1"): (0, 0), ("h", "c2"): (0, 0),
    }


def test_best_mapping_ties(spark):
    rows = [
        ("r", "t", "L1", "C:2", "http://t/2", 0.9),
        ("r", "t", "L0", "C:1", "http://t/1", 0.9),
        ("r", "t", "L9", "C:0", "http://t/0", 0.5),
        ("s", "t", "L", "C:1", None, 0.99),
    ]
    df = spark.createDataFrame(rows, "SourceTermID string, SourceTerm string, MappedTermLabel string, MappedTermCURIE string, MappedTermIRI string, MappingScore double")
    got = [tuple(r) for r in mappings.best_mappings(df, 0.6).collect()]
    assert got == [("r", "t", "L0", "C:1", "http://t/1", 0.9)]


def test_score_histogram_puts_one_in_the_last_bin(spark):
    df = spark.createDataFrame([("X", "a", 1.0), ("X", "b", 0.95), ("X", "b", 0.3)], "Ontology string, SourceTermID string, MappingScore double")
    got = sorted(tuple(r) for r in mappings.score_histogram(df).collect())
    assert got == [("X", 0.3, 1, 1), ("X", 0.95, 2, 2)]
    assert not any(math.isnan(r[1]) for r in got)


def test_typed_instances_match_full_instances(spark):
    # made-up mapping pieces: a URL-keyed record with three rows and two plain records
    rows = [
        ("http://rec.example/9", "a", "http://t/5", 0.7, 2),
        ("http://rec.example/9", "b", "http://t/4", 0.7, 1),
        ("http://rec.example/9", None, "http://t/1", 0.6, 1),
        ("p-1", "c", "http://t/2", 0.9, 1),
        ("p-1", "c", "http://t/3", 0.9, 2),
    ]
    df = spark.createDataFrame(rows, "SourceTermID string, SourceTerm string, MappedTermIRI string, MappingScore double, piece_index int")
    full = sorted((r.record_id, r.term_iri) for r in mappings.instances(df).collect())
    typed = sorted(tuple(r) for r in mappings.typed_instances(df).collect())
    assert typed == full == [("http://rec.example/9", "http://t/4"), ("p-1", "http://t/2"), ("p-1", "http://t/3")]


def test_join_path_equals_inline_path_on_real_tables(spark, small_dir):
    from termweave.sources.tables import read_table

    prefixes = read_table(spark, small_dir, "curie_prefixes")
    inline, joined = PrefixRegistry(prefixes), PrefixRegistry(prefixes, max_inline=0)
    assert inline.inline and not joined.inline
    edges = read_table(spark, small_dir, "onto_edges")
    values = edges.select(F.col("subject").alias("raw")).union(edges.select("object"))
    a = sorted(tuple(r) for r in inline.normalized_values(values).collect())
    b = sorted(tuple(r) for r in joined.normalized_values(values).collect())
    assert a == b and len(a) > 0
    curies = spark.createDataFrame([(x[1],) for x in a], "curie string")
    c = sorted(tuple(r) for r in inline.expand_table(curies).collect())
    d = sorted(tuple(r) for r in joined.expand_table(curies).collect())
    assert c == d


def test_closure_rounds_write_every_pair_once(spark, monkeypatch):
    written = []

    def counted(df, inner=hierarchy.round_result):
        out, n = inner(df)
        written.append(n)
        return out, n

    monkeypatch.setattr(hierarchy, "round_result", counted)
    edges = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(12)] + [("t12", "t9")], "Subject string, Object string")
    assert sum(written) == 0 and hierarchy.transitive_closure(edges).count() == sum(written)
