"""Jobs that pick studies for an analysis and compare groups of studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import records, studies
from termweave.operators.search import subclass_terms
from termweave.plans.context import Inputs


def _below(inp: Inputs) -> DataFrame:
    """(via, match): every labelled term with itself and its entailed subclasses."""
    return subclass_terms(inp.entailed, inp.labels.select(F.col("Subject").alias("via")))


def _current(inp: Inputs, column: str) -> DataFrame:
    """Current records with one more of their columns."""
    return records.current_records(inp.study_records, tuple(dict.fromkeys((*records.CURRENT_COLUMNS, column))))


def largest_studies_per_term(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k largest current records of every term, subclasses included, in each population."""
    inp = Inputs(spark, folder)
    return studies.largest_records_per_term(_current(inp, "population"), inp.mappings, _below(inp), k)


def enriched_terms(spark: SparkSession, folder: str, group: str = "consortium") -> DataFrame:
    """Terms over-represented among the records of each group, compared with all mapped records."""
    inp = Inputs(spark, folder)
    return studies.enriched_terms(_current(inp, group), inp.mappings, _below(inp), group)
