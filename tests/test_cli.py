"""The command-line runner: job discovery, typed parameters and output."""

from __future__ import annotations

import tempfile

from termweave import cli


def test_run_writes_rows_with_parameters(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-cli-") + "/rows"
    cli.main(["select_best_mappings", small_dir, "--out", out, "--param", "min_score=0.9"], spark=spark)
    rows = spark.read.parquet(out)
    assert rows.count() > 0
    assert rows.where("MappingScore < 0.9").count() == 0


def test_tuple_parameters_and_tsv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tw-cli-") + "/counts"
    cli.main(["search_mode_counts", small_dir, "--out", out, "--format", "tsv", "--param", "terms=XFO:0000022, XFO:0000010"], spark=spark)
    back = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert sorted({r.term for r in back.collect()}) == ["XFO:0000010", "XFO:0000022"]
    assert back.count() == 6
