"""Reports on releases, compared with counts made in plain Python."""

from __future__ import annotations

from collections import defaultdict

from termweave.plans import counts, curation, search
from termweave.sources.tables import read_table


def test_drift_agrees_with_both_releases(spark, odd_dir):
    pairs = {}
    for name in ("previous_trait_mappings", "trait_mappings"):
        pairs[name] = defaultdict(set)
        for r in read_table(spark, odd_dir, name).where("Ontology = 'XFO'").collect():
            if r.SourceTermID is not None:
                pairs[name][r.MappedTermIRI].add(r.SourceTermID)
    before, now = pairs.values()
    rows = curation.term_mapping_drift(spark, odd_dir).collect()
    expected = {
        r.IRI: (len(before[r.IRI]), len(now[r.IRI]), len(now[r.IRI] - before[r.IRI]), len(before[r.IRI] - now[r.IRI])) for r in rows
    }
    assert {r.IRI: (r.previous_direct, r.current_direct, r.gained, r.lost) for r in rows} == expected
    assert all(r.change == r.gained - r.lost for r in rows)
    direct = {r.IRI: r.Direct for r in counts.direct_mapping_counts(spark, odd_dir).collect()}
    assert {r.IRI: r.current_direct for r in rows} == direct


def test_deprecated_terms_are_found_with_their_replacements(spark, odd_dir):
    found = curation.deprecated_term_mappings(spark, odd_dir).collect()
    assert len(found) == len({(r.source, r.source_id, r.term) for r in found})
    statements = read_table(spark, odd_dir, "onto_statements").collect()
    classes = {r.subject for r in statements if (r.predicate, r.object) == ("rdf:type", "owl:Class")}
    deprecated = {r.subject for r in statements if (r.predicate, r.value) == ("owl:deprecated", "true")} & classes
    mapped = {
        ("mapping", r.SourceTermID, piece.strip(" "))
        for r in read_table(spark, odd_dir, "trait_mappings").collect()
        for piece in (r.MappedTermCURIE or "").split(",")
        if piece.strip(" ") in deprecated
    }
    assert {tuple(r)[:3] for r in found if r.source == "mapping"} == mapped


def test_built_database_answers_like_its_inputs(spark, small_dir):
    rows = [tuple(r) for r in search.search_built_database(spark, small_dir).collect()]
    inputs = [tuple(r) for r in search.run_example_queries(spark, small_dir).collect()]
    assert rows and sorted(map(str, rows)) == sorted(map(str, inputs))


def test_instances_by_secondary_id(spark):
    from termweave.operators import mappings as M

    # made-up mapping pieces: a repeated row, two secondary ids for one record, and rows without one
    rows = [
        ("r1", "b", "i/1", 0.5, 0, "X"), ("r1", "a", "i/2", 0.9, 1, "X"), ("r1", "a", "i/2", 0.9, 1, "X"),
        ("r1", None, "i/3", 0.4, 0, "Y"), ("r1", "c", "i/4", 0.4, 0, ""), ("r1", "c", "i/4", 0.4, 0, None),
    ]
    pieces = spark.createDataFrame(
        rows, "SourceTermID string, SourceTerm string, MappedTermIRI string, MappingScore double, piece_index int, second string"
    )
    got = sorted(map(tuple, M.instances_by_secondary_id(pieces, "second").collect()), key=str)
    assert got == sorted([("X", "r1", "i/2", ["a", "b"]), ("Y", "r1", "i/3", []), *[(None, "r1", "i/4", ["c"])] * 2], key=str)


def test_records_are_found_by_a_cross_reference(spark, small_dir):
    from termweave.plans.context import Inputs

    inp = Inputs(spark, small_dir)
    mapped = inp.mappings.selectExpr("MappedTermCURIE AS Subject")
    xref = inp.cross_references.join(mapped, "Subject", "left_semi").orderBy("Object").first()
    found = search.records_by_cross_reference(spark, small_dir, xref=xref.Object).collect()
    assert xref.Subject in {r.OntologyTermID for r in found}
