"""Sources and sinks: the record dump reader, versioned tables and TSV exports."""

from __future__ import annotations

import json
import tempfile

from termweave.sources import dump, sinks


def test_dump_lines_are_read_in_full_or_rejected(spark):
    # made-up dump lines: repeated ids, unknown and nested fields, a wrong type, and lines that are not records
    good = ['{"a-1": {"id": "a-1", "trait": " pad ", "pmid": 20001234, "build": "HG19", "more": {"x": [1.5, null]}}, "a-1": {}}', '{}']
    bad = ['{"b-2": {"trait": "cut', "no json", "[1]", '{"c-3": 5}', '{"d-4": {}} tail', "", None, '{"e": {"x": NaN}}']
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, line string")
    rows = dump.parse_dump(lines).collect()
    assert [r.line for r in rows if r.id is None and r.line_id > 1] == bad
    records = [(r.id, r.trait, r.pmid, json.loads(r.extra_json)) for r in rows if r.id]
    assert records == [("a-1", " pad ", 20001234.0, {"build": "HG19", "more": {"x": [1.5, None]}}), ("a-1", None, None, {})]
    wrong = dump.parse_line('{"a": {"sample_size": "NA", "year": 2001}}')
    assert wrong == [{"id": "a", "year": 2001.0, "extra_json": '{"sample_size": "NA"}'}]


def test_dump_lines_that_cannot_be_kept_are_rejected(spark):
    # made-up lines: half a character, a number beyond any column, lists too deep to write out
    bad = ['{"a": {"trait": "x \\ud83d"}}', '{"\\ud83d": {}}', '{"a": {"sample_size": 1e999}}', '{"a": {"x": ' + "[" * 3000 + "]" * 3000 + "}}"]
    long_id = '{"a": {"pmid": ' + "7" * 400 + "}}"
    lines = spark.createDataFrame(list(enumerate([*bad, long_id])), "line_id long, line string")
    rows = dump.parse_dump(lines).collect()
    assert [r.line for r in rows if r.id is None] == bad
    assert [(r.pmid, r.extra_json) for r in rows if r.id] == [(None, '{"pmid": ' + "7" * 400 + "}")]


def test_tsv_gives_back_spaces_line_ends_and_quotes(spark):
    values = ["  outer  ", "two\nlines", 'a "quoted" word\tand tab', None, "back\\slash"]
    path = f"{tempfile.mkdtemp(prefix='tw-tsv-')}/out"
    sinks.export_tsv(spark.createDataFrame(list(enumerate(values)), "n int, v string"), path)
    assert {int(r.n): r.v for r in sinks.read_tsv(spark, path).collect()} == dict(enumerate(values))


def test_publication_ids_keep_every_digit(spark):
    from pyspark.sql import functions as F
    from termweave.functions.text import publication_id

    numbers = [20001234.0, 0.0, 0.123456789012345, 1e29, 12345678.5, 1e-5, float("nan"), None, 5.0]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in numbers], "n double").select(publication_id(F.col("n"))).collect()]
    assert got == ["20001234", "0", "0.123456789012345", "1" + "0" * 29, "12345678.5", "00001", "nan", "nan", "5"]


def test_tables_are_replaced_as_a_whole_and_names_cleaned(spark):
    db = tempfile.mkdtemp(prefix="tw-db-")
    first = spark.createDataFrame([(1, "a")], "`Mapped Term` int, `x:y` string")
    sinks.write_table(first, db, "t")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "`Mapped Term` int, `x:y` string")
    sinks.write_table(second, db, "t")
    current = sinks.read_current(spark, db, "t")
    assert current.columns == ["MappedTerm", "x_y"]
    assert sorted(r.MappedTerm for r in current.collect()) == [2, 3]


def test_tsv_export_has_header_and_tabs(spark):
    out = tempfile.mkdtemp(prefix="tw-tsv-") + "/export"
    sinks.export_tsv(spark.createDataFrame([("a b", 1.5)], "RecordTrait string, MappingConfidence double").coalesce(1), out)
    back = sinks.read_tsv(spark, out)
    assert back.columns == ["RecordTrait", "MappingConfidence"]
    assert [tuple(r) for r in back.collect()] == [("a b", "1.5")]
