"""Searches in a built database through its term numbers, reading only the mappings that can match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import search as S
from termweave.operators import term_ranges as T
from termweave.operators.materialize import checkpointed
from termweave.plans.build import PRIMARY_ONTOLOGY, build_search_database
from termweave.plans.search import DEFAULT_TERMS
from termweave.session import work_dir
from termweave.sources import sinks

MAPPINGS, RANGES = "records_mappings_by_term", "term_ranges"


def index_database(spark: SparkSession, db_dir: str) -> None:
    """Add the ranges of every search and the mappings in the order of term numbers to a built database.

    Run it again after a change of the stored mappings or edges; both tables are replaced.
    """
    names = ("records_mappings", f"{PRIMARY_ONTOLOGY}_edges", f"{PRIMARY_ONTOLOGY}_entailed_edges")
    mappings, asserted, entailed = (sinks.read_current(spark, db_dir, name) for name in names)
    columns = [mappings.MappedTermCURIE, asserted.Subject, asserted.Object, entailed.Subject, entailed.Object]
    tables = [mappings, asserted, asserted, entailed, entailed]
    ids = reduce(DataFrame.union, (t.select(c.alias("id")).distinct() for t, c in zip(tables, columns)))
    numbers = checkpointed(T.term_numbers(entailed, ids))
    ranges = T.term_ranges(T.search_matches(ids, asserted, entailed), numbers)
    sinks.write_table(ranges.repartitionByRange("term", "mode").sortWithinPartitions("term", "mode"), db_dir, RANGES)
    numbered = mappings.join(numbers.select(F.col("id").alias("MappedTermCURIE"), F.col("number").alias("term_number")), "MappedTermCURIE", "left")
    # the record id divides the rows of a term that many records have
    order = ("term_number", "SourceTermID")
    sinks.write_table(numbered.repartitionByRange(*order).sortWithinPartitions(*order), db_dir, MAPPINGS)


def search_indexed_database(
    spark: SparkSession, folder: str, db_dir: str | None = None, terms: tuple[str, ...] = DEFAULT_TERMS
) -> DataFrame:
    """All three searches for each term, each as a filter on the number ranges of an indexed database.

    Without ``db_dir`` a database is built from ``folder`` and indexed first; with it, ``folder`` is not read.
    """
    if db_dir is None:
        db_dir = work_dir(spark, "search-db")
        build_search_database(spark, folder, db_dir)
        index_database(spark, db_dir)
    mappings, ranges = (sinks.read_current(spark, db_dir, name) for name in (MAPPINGS, RANGES))
    searches = [
        T.search_ranges(mappings, ranges, term, mode).select(F.lit(term).alias("term"), F.lit(mode).alias("mode"), *S.RESULT_COLUMNS)
        for term in dict.fromkeys(terms)
        for mode in S.MODES
    ]
    return reduce(DataFrame.unionByName, searches)
