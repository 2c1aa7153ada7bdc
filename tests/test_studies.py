"""Largest studies, enriched terms and repaired mappings against plain Python over the odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from termweave.operators.records import CURRENT_COLUMNS, current_records
from termweave.operators.studies import largest_records_per_term, overlap_probability
from termweave.plans import curation, studies
from termweave.plans.context import Inputs


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    """Current records by id, and the ids under every labelled term."""
    inp = Inputs(spark, odd_dir)
    columns = (*CURRENT_COLUMNS, "population", "consortium")
    records = {r.id: r for r in current_records(inp.study_records, columns).collect()}
    mapped = defaultdict(set)
    for r in inp.mappings.where("MappedTermCURIE is not null").collect():
        if r.SourceTermID in records:
            mapped[r.MappedTermCURIE].add(r.SourceTermID)
    under = {r.Subject: set(mapped[r.Subject]) for r in inp.labels.collect()}
    for r in inp.entailed.collect():
        if r.Object in under:
            under[r.Object] |= mapped[r.Subject]
    return records, set().union(*mapped.values()), under


@pytest.mark.parametrize("k", [1, 3])
def test_largest_studies(spark, odd_dir, tables, k):
    records, _, under = tables
    expected = set()
    for term, ids in under.items():
        groups = defaultdict(list)
        for r in (records[i] for i in ids):
            if r.sample_size is not None:
                groups[r.population].append((-r.sample_size, r.id, r.trait))
        for population, rows in groups.items():
            ranked = enumerate(sorted(rows, key=lambda x: x[:2])[:k], 1)
            expected |= {(term, population, rank, i, trait, -size) for rank, (size, i, trait) in ranked}
    found = studies.largest_studies_per_term(spark, odd_dir, k).collect()
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected


def exact_probability(total, marked, drawn, hits):
    ways = sum(math.comb(marked, i) * math.comb(total - marked, drawn - i) for i in range(hits, min(marked, drawn) + 1))
    return ways / math.comb(total, drawn)


def test_enriched_terms(spark, odd_dir, tables):
    records, everyone, under = tables
    groups = Counter(records[i].consortium for i in everyone)
    found = studies.enriched_terms(spark, odd_dir).collect()
    expected = {}
    for term, ids in under.items():
        for group, hits in Counter(records[i].consortium for i in ids).items():
            if group is not None:
                expected[group, term] = (groups[group], len(ids), hits)
    assert len(found) == len(expected) > 0
    assert {(r.group_value, r.Subject): (r.group_records, r.term_records, r.hits) for r in found} == expected
    for r in found:
        assert r.fold == pytest.approx(r.hits / r.group_records / (r.term_records / len(everyone)))
        assert r.p_value == pytest.approx(exact_probability(len(everyone), r.term_records, r.group_records, r.hits), rel=1e-8)


def test_overlap_probability_equals_exact_sums():
    for total, marked, drawn in ((1, 1, 1), (10, 4, 7), (60, 30, 30), (5000, 1500, 3000), (5000, 4999, 2)):
        for hits in {0, 1, 2, marked * drawn // total, marked * drawn // total + 9, min(marked, drawn)}:
            exact = exact_probability(total, marked, drawn, hits)
            assert overlap_probability(total, marked, drawn, hits) == pytest.approx(exact, rel=1e-8, abs=1e-300)


def test_repaired_mappings(spark, odd_dir, tmp_path):
    inp = Inputs(spark, odd_dir)
    deprecated = {r.term for r in curation._deprecated(inp).collect()}
    steps = defaultdict(set)
    for r in curation._replacements(inp).collect():
        steps[r.subject].add(r.object)
    in_use = {r.Subject for r in inp.labels.collect()}

    def successors(term):
        seen, todo = set(), [term]
        while todo:
            for other in steps[todo.pop()] - seen:
                seen.add(other)
                todo += [other] if other in deprecated else []
        return sorted((seen - deprecated) & in_use)

    def repaired(value):
        pieces = [p.strip(" ") for p in (value or "").split(",")]
        old = [p for p in pieces if p in deprecated]
        if not old:
            return value, "unchanged"
        if any(len(successors(p)) != 1 for p in old):
            return value, "review"
        return ", ".join(successors(p)[0] if p in deprecated else p for p in pieces), "replaced"

    rows = inp.mappings.collect()
    expected = Counter((r.SourceTermID, r.MappedTermCURIE, *repaired(r.MappedTermCURIE), r.MappingScore, r.Ontology) for r in rows)
    found = curation.repair_deprecated_mappings(spark, odd_dir, str(tmp_path)).collect()
    assert Counter(map(str, map(tuple, found))) == Counter(str(k) for k in expected.elements())


def test_repeats_are_left_out_without_moving_all_rows_first(spark):
    records = spark.createDataFrame([("a", "x", "p", 5), ("b", None, "p", 9), ("c", "z", None, 1)], "id string, trait string, population string, sample_size long")
    mappings = spark.createDataFrame([("a", "t1"), ("a", "t2"), ("a", "t1"), ("b", "t2"), ("c", "t1")], "SourceTermID string, MappedTermCURIE string")
    below = spark.createDataFrame([("top", "t1"), ("top", "t2"), ("t1", "t1")], "via string, match string")
    largest = largest_records_per_term(records, mappings, below, 2)
    plan = largest._jdf.queryExecution().optimizedPlan().toString()
    # the rows of each task are cut to the largest before anything else needs them together
    assert "Aggregate" not in plan.split("WindowGroupLimit")[1].split("Join")[0]
    assert {tuple(r) for r in largest.collect()} == {
        ("top", "p", 1, "b", None, 9), ("top", "p", 2, "a", "x", 5), ("top", None, 1, "c", "z", 1),
        ("t1", "p", 1, "a", "x", 5), ("t1", None, 1, "c", "z", 1),
    }
