"""Record merging and incremental references: idempotent reruns and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from termweave.operators import records as R
from termweave.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
H = dt.timedelta(hours=1)


def _rows(spark, rows):
    fields = [f.name for f in SCHEMAS["study_records"].fields]
    full = [tuple({**dict.fromkeys(fields), **r}[c] for c in fields) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["study_records"])


def _snapshots(spark):
    # made-up snapshots: a repeated row, a newer version of a-1, pmid 0 and an expression study
    first = _rows(spark, [
        {"id": "a-1", "trait": "old", "pmid": 1.0, "updated_at": T0, "fetched_at": T0},
        {"id": "a-1", "trait": "old", "pmid": 1.0, "updated_at": T0, "fetched_at": T0},
        {"id": "b-2", "trait": "b", "pmid": 0.0, "updated_at": T0, "fetched_at": T0},
    ])
    second = _rows(spark, [
        {"id": "a-1", "trait": "new", "pmid": 2.0, "updated_at": T0 + H, "fetched_at": T0 + 2 * H},
        {"id": "eqtl-a-3", "trait": "e", "updated_at": T0, "fetched_at": T0 + 2 * H},
    ])
    return first, second


def _table(df):
    return sorted((r.id, r.trait, r.pmid, r.version_count) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark):
    first, second = _snapshots(spark)
    expected = [("a-1", "new", "2", 3), ("b-2", "b", "0", 1)]
    db = tempfile.mkdtemp(prefix="tw-upsert-")
    R.upsert_snapshots(spark, first, db, "one")
    R.upsert_snapshots(spark, second, db, "two")
    assert _table(R.upsert_snapshots(spark, first, db, "one")) == expected  # a replayed batch changes nothing
    other = tempfile.mkdtemp(prefix="tw-upsert-")
    R.upsert_snapshots(spark, second, other, "two")
    assert _table(R.upsert_snapshots(spark, first, other, "one")) == expected
    assert _table(R.current_records(first.unionByName(second))) == expected


def test_a_snapshot_may_arrive_in_two_batches(spark):
    # made-up rows of one snapshot; the newer version of the record comes in the second batch
    old = _rows(spark, [{"id": "a-1", "trait": "old", "pmid": 1.0, "updated_at": T0, "fetched_at": T0}])
    new = _rows(spark, [{"id": "a-1", "trait": "new", "pmid": 1.0, "updated_at": T0 + H, "fetched_at": T0}])
    db = tempfile.mkdtemp(prefix="tw-upsert-")
    R.upsert_snapshots(spark, old, db, "part 1")
    assert _table(R.upsert_snapshots(spark, new, db, "part 2")) == [("a-1", "new", "1", 2)]


def test_incremental_references_append_only_new_pmids(spark):
    first, second = _snapshots(spark)
    pubs = spark.createDataFrame(
        [("1", "J", "T1", None, 2020, "u1", T0), ("2", "J", "T2 old", None, 2021, "u2", T0),
         ("2", "J", "T2", None, 2021, "u2", T0 + H)],
        SCHEMAS["publications"],
    )
    db = tempfile.mkdtemp(prefix="tw-refs-")
    from termweave.sources import sinks

    path = sinks.write_table(R.references(R.cited_pmids(first), pubs), db, "references")
    assert R.append_new_references(spark, path, R.cited_pmids(second), pubs) == 1
    assert R.append_new_references(spark, path, R.cited_pmids(second), pubs) == 0
    got = sorted((r.pmid, r.Title) for r in spark.read.parquet(path).collect())
    full = sorted((r.pmid, r.Title) for r in R.references(R.cited_pmids(first.unionByName(second)), pubs).collect())
    assert got == full == [("1", "T1"), ("2", "T2")]


def test_clean_pmids_in_ingest(spark):
    first, _ = _snapshots(spark)
    got = sorted(r.pmid for r in R.ingest(first).select(F.col("pmid")).collect())
    assert got == ["0", "1", "1"]
