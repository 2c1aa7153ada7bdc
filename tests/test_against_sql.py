"""Every job returns the same rows as its DuckDB statement, on plain and on odd tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows, spark_rows
from oracle_cases import CASES


def check(spark, folder: str, name: str) -> None:
    job, sql, order = CASES[name]
    expected_cols, expected = duckdb_rows(folder, sql)
    cols, rows = spark_rows(job(spark, folder))
    assert cols == expected_cols
    assert sorted(map(repr, rows)) == sorted(map(repr, expected)), diff(expected, rows)
    if order:
        i = cols.index(order)
        values = [r[i] for r in rows]
        assert values == sorted(values, key=lambda v: (v is None, v))


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    check(spark, odd_dir, name)
