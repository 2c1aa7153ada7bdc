"""Approximate jobs against exact DuckDB values and their stated error bounds."""

from __future__ import annotations

import math

from compare import duckdb_rows

from termweave.plans import counts
from termweave.plans import duckdb_sql as Q


def test_distinct_records_estimate_within_bounds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        _, exact_rows = duckdb_rows(folder, Q.MAPPING_COUNTS_SQL)
        exact = {iri: d + i for iri, d, i in exact_rows}
        got = {r.IRI: r.estimate for r in counts.approx_distinct_records_per_term(spark, folder).collect()}
        assert set(got) == set(exact)
        for iri, value in exact.items():
            if value == 0:
                assert got[iri] == 0
            elif value >= 1000:
                assert abs(got[iri] - value) <= 0.10 * value
        close = sum(1 for iri, v in exact.items() if abs(got[iri] - v) <= 0.05 * v)
        assert close >= 0.95 * len(exact)


def test_score_quantiles_within_rank_error(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, "SELECT Ontology, MappingScore FROM trait_mappings")
    by_onto: dict[str, list[float]] = {}
    for onto, score in rows:
        by_onto.setdefault(onto, []).append(score)
    got = counts.approx_mapping_score_quantiles(spark, odd_dir).collect()
    assert {(r.Ontology, r.q) for r in got} == {(o, q) for o in by_onto for q in (0.5, 0.9, 0.99)}
    for r in got:
        scores = sorted(by_onto[r.Ontology])
        n = len(scores)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert ranks, "the estimate must be one of the scores"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n
