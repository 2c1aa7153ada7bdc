"""Searches through number ranges of terms against the plain subclass search, on made-up hierarchies."""

from __future__ import annotations

import random
import tempfile

from termweave.operators import search as S
from termweave.operators import term_ranges as T


def test_ranges_cover_exactly_the_matching_terms(spark, monkeypatch):
    rng = random.Random(4)
    parents = {i: {(i - 1) // 3} | ({rng.randrange(i)} if rng.random() < 0.2 else set()) for i in range(1, 120)}
    parents[0] = {7}  # a cycle
    above = {}
    for i in parents:
        found, todo = set(), [i]
        while todo:
            new = parents[todo.pop()] - found
            found |= new
            todo += new
        above[i] = found
    asserted = spark.createDataFrame([(f"t{i}", f"t{p}") for i, ps in parents.items() for p in ps], "Subject string, Object string")
    entailed = spark.createDataFrame([(f"t{i}", f"t{p}") for i, ps in above.items() for p in ps], "Subject string, Object string")
    ids = spark.createDataFrame([(f"t{i}",) for i in range(120)] + [("a, b",), (None,), ("t3",)], "id string")
    numbers = T.term_numbers(entailed, ids).cache()
    number = {r.id: r.number for r in numbers.collect()}
    assert sorted(number.values()) == list(range(121))

    ranges = T.term_ranges(T.search_matches(ids, asserted, entailed), numbers).cache()
    got = {}
    for r in ranges.collect():
        got.setdefault((r.term, r.mode), []).append((r.first, r.last))
    by_number = {n: t for t, n in number.items()}
    for i, wanted in {i: {f"t{j}" for j in above if i in above[j]} | {f"t{i}"} for i in range(120)}.items():
        found = [by_number[n] for first, last in got[f"t{i}", S.INFERRED] for n in range(first, last + 1)]
        assert len(found) == len(set(found)) and set(found) == wanted
    assert got["a, b", S.INFERRED] == got["a, b", S.EXACT] == [(number["a, b"],) * 2]
    below = sum(len(r) for (_, mode), r in got.items() if mode == S.INFERRED)
    assert below < (entailed.count() + len(number)) / 2  # far fewer ranges than pairs

    columns = "SourceTermID string, SourceTerm string, MappedTermLabel string, MappedTermCURIE string, MappingScore double, term_number long"
    rows = [(f"r{i}", None, "x", t, 0.5, number[t]) for i, t in enumerate(sorted(number) * 2)] + [("r", "x", None, None, 0.5, None)]
    mappings = spark.createDataFrame(rows, columns)
    plain = S.result_rows(mappings.where(mappings.MappedTermCURIE.isin([f"t{j}" for j in above if 1 in above[j]] + ["t1"])))
    for most in (100, 0):  # as conditions, and as a join of the numbers
        monkeypatch.setattr(T, "MAX_RANGES", most)
        assert set(T.search_ranges(mappings, ranges, "t1", S.INFERRED).collect()) == set(plain.collect())
        assert T.search_ranges(mappings, ranges, "unknown", S.EXACT).count() == 0
