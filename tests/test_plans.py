"""Plan shapes the jobs rely on at scale: pushdown, pruning, map-side combining, short lineage."""

from __future__ import annotations

import contextlib
import io

from termweave.operators import hierarchy, mappings
from termweave.plans import counts, records, search
from termweave.plans.context import Inputs
from termweave.sources.tables import SCHEMAS


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_search_filter_reaches_the_scan_and_reads_few_columns(spark, small_dir):
    plan = formatted(search.search_exact_term(spark, small_dir, "XFO:0000022"))
    assert "EqualTo(MappedTermCURIE,XFO:0000022)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("mapped_at" not in line and "Ontology" not in line for line in read)


def test_hot_publication_is_combined_before_the_shuffle(spark, small_dir):
    plan = formatted(records.records_per_publication(spark, small_dir))
    # every shuffle of the pmid count is fed by a partial aggregate
    assert "partial_count" in plan
    assert "HashAggregate" in plan


def test_closure_result_has_no_lineage_back_through_the_rounds(spark):
    edges = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(12)], "Subject string, Object string")
    closure = hierarchy.transitive_closure(edges)
    analyzed = closure._jdf.queryExecution().analyzed().toString()
    assert "Join" not in analyzed
    assert closure.count() == 12 * 13 // 2 + 13


def test_estimates_read_records_once_per_term_before_they_meet_ancestors(spark):
    rows = spark.createDataFrame([("t", "r")], "term_iri string, record_id string")
    pairs = spark.createDataFrame([("t", "t")], "desc_iri string, IRI string")
    terms = pairs.select("IRI")
    direct = rows.withColumnRenamed("term_iri", "IRI")
    plan = mappings.approx_term_reach(terms, direct, rows, pairs)._jdf.queryExecution().optimizedPlan().toString()
    for part in plan.split("Join ")[1:]:
        before_records = part.split("record_id")[0]
        assert "hll_sketch_agg" in part.split("record_id")[0] or "record_id" not in part, before_records


def test_identifiers_are_expanded_once_per_term_not_per_closure_pair(spark, small_dir):
    for df in (Inputs(spark, small_dir).closure_iris, counts.inherited_mapping_counts(spark, small_dir)):
        # the expansion names this address; conditions on its result would repeat it many times
        assert "dbpedia.org/resource" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_closure_rounds_move_numbers_in_place_of_ids(spark, monkeypatch):
    moved = []

    def seen(df, inner=hierarchy.round_result):
        moved.append({kind for _, kind in df.dtypes})
        return inner(df)

    monkeypatch.setattr(hierarchy, "round_result", seen)
    closure = hierarchy.transitive_closure(spark.createDataFrame([("a", "b"), ("b", "c")], "Subject string, Object string"))
    assert closure.count() == 6
    assert moved and all(kinds <= {"bigint", "int"} for kinds in moved)


def test_counts_of_ids_that_share_an_iri_and_of_terms_without_edges(spark, tmp_path):
    # made-up terms: T:x and t:x have one IRI, and both lie below the root
    tables = {
        "curie_prefixes": [("T", "http://t/", "own", 1)],
        "onto_edges": [(s, "rdfs:subClassOf", o) for s, o in (("T:x", "T:root"), ("t:x", "T:root"), ("t:x", "T:y"))],
        "onto_statements": [(c, c, "rdf:type", "owl:Class", None, None, None, None) for c in ("T:root", "T:x", "t:x", "T:y", "T:alone")],
        "trait_mappings": [
            (r, "text", None, None, f"http://t/{t}", 0.9, "XFO", None) for r, t in (("r1", "x"), ("r2", "alone"), ("r3", "x"), ("r3", "y"), ("r4", "alone, http://t/x"))
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.IRI: r.Inherited for r in counts.inherited_mapping_counts(spark, str(tmp_path)).collect()}
    # r4 has both of its terms from one row, so it is no direct record of either
    assert got == {"http://t/root": 3, "http://t/x": 1, "http://t/y": 2, "http://t/alone": 1}
