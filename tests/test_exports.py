"""Exports of the search tools: result files per term and mode, and summaries that always name the mode."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from termweave.plans import search
from termweave.sources import sinks


def test_example_queries_export_results_and_a_summary_for_every_mode(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-export-") + "/examples"
    # one term that exists and one that does not: the second gets summaries with count 0
    rows = search.run_example_queries(spark, small_dir, terms=("XFO:0000022", "XFO:9999999"), out_dir=out)
    summary = sinks.read_tsv(spark, f"{out}/summary")
    got = {(r.term, r.mode): int(r.row_count) for r in summary.collect()}
    assert set(got) == {(t, m) for t in ("XFO:0000022", "XFO:9999999") for m in ("exact", "direct_subclasses", "inferred_subclasses")}
    counted = {(r.term, r.mode): r.n for r in rows.groupBy("term", "mode").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: counted.get(k, 0) for k in got}
    flags = {r.mode: (r.include_subclasses, r.direct_subclasses_only) for r in summary.collect()}
    assert flags == {"exact": ("false", "false"), "direct_subclasses": ("true", "true"), "inferred_subclasses": ("true", "false")}
    exported = sinks.read_tsv(spark, f"{out}/results")
    assert exported.count() == rows.count()
    # partition folders escape ':' in the term; one folder per term with results, one per mode inside
    term_dirs = [d for d in os.listdir(f"{out}/results") if d.startswith("term=")]
    assert len(term_dirs) == len({t for t, _ in counted})
    for d in term_dirs:
        assert {m for m in os.listdir(f"{out}/results/{d}") if m.startswith("mode=")}


def test_batch_search_exports_one_summary_row_per_request(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-export-") + "/batch"
    answered = search.search_records_batch(spark, small_dir, out_dir=out)
    summary = sinks.read_tsv(spark, f"{out}/summary")
    assert summary.count() == answered.count() == answered.select("request_id").distinct().count()
    modes = {r.mode for r in summary.select("mode").distinct().collect()}
    assert modes <= {"exact", "direct_subclasses", "inferred_subclasses"}
    results = sinks.read_tsv(spark, f"{out}/results")
    total = sum(r.result_count for r in answered.select("term", "mode", "result_count").distinct().collect())
    assert results.count() == total
    assert {p for p in os.listdir(f"{out}/results") if p.startswith("mode=")} <= {f"mode={m}" for m in modes}


def test_example_summary_is_one_sorted_file(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-export-") + "/examples"
    search.run_example_queries(spark, small_dir, terms=("XFO:0000030", "XFO:0000020"), out_dir=out)
    files = [f for f in os.listdir(f"{out}/summary") if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{out}/summary/{files[0]}") as fh:
        lines = fh.read().splitlines()
    keys = [tuple(line.split("\t")[:2]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == 6


def test_batch_search_compresses_its_results(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-export-") + "/batch"
    search.search_records_batch(spark, small_dir, out_dir=out)
    files = [f for _, _, names in os.walk(f"{out}/results") for f in names if f.startswith("part-")]
    assert files and all(f.endswith(".gz") for f in files)
