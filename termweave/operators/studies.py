"""Which studies and terms stand out: the largest records under each term, terms over-represented in a group of records.

Both jobs look at records under a term and all terms below it, without joining every record with all
terms above it: only records that can still be among the largest, and only different sets of terms, go up
the hierarchy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termweave.operators.materialize import checkpointed

#: Terms of the tail sum that are added at once, and the share of the sum below which the rest does not count.
TAIL_BLOCK = 1024
TAIL_END = 1e-17


def _largest(records: DataFrame, term: str, k: int) -> DataFrame:
    """The k largest records per term and population, each once, ranked from 1; of equal ones the smaller id comes first.

    Repeats of a record share its rank, so they need not be removed before the shuffle, and every task
    passes on only the rows that can still be among the k largest.
    """
    order = Window.partitionBy(term, "population").orderBy(F.desc("sample_size"), "id")
    return records.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()


def largest_records_per_term(records: DataFrame, mappings: DataFrame, below: DataFrame, k: int) -> DataFrame:
    """(Subject, population, rank, id, trait, sample_size) of the k largest records under every term.

    ``records`` holds one row per id, ``below`` (via, match): each term with itself and the terms below it.
    A record among the largest of a term is among the largest of those it is mapped to, so only these are
    looked at further up.  Traits are added to the records found at the end.
    """
    sized = records.where("sample_size is not null").select("id", "trait", "population", "sample_size")
    mapped = mappings.where("MappedTermCURIE is not null").select(F.col("SourceTermID").alias("id"), F.col("MappedTermCURIE").alias("match"))
    own = checkpointed(_largest(sized.join(mapped, "id"), "match", k).drop("rank"))
    under = own.drop("trait").join(below, "match").withColumnRenamed("via", "Subject").drop("match")
    traits = own.select("id", "trait").distinct()
    return _largest(under, "Subject", k).join(traits, "id").select("Subject", "population", "rank", "id", "trait", "sample_size")


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def overlap_probability(total: int, marked: int, drawn: int, hits: int) -> float:
    """Probability that ``drawn`` of ``total`` things, taken without replacement, hold ``hits`` or more of the ``marked``.

    The smaller side of the distribution is summed, starting next to ``hits`` and moving away from its peak.
    """
    least, most = max(0, drawn + marked - total), min(drawn, marked)
    if hits <= least:
        return 1.0
    if hits > most:
        return 0.0
    upper = hits * (total + 2) > (drawn + 1) * (marked + 1)
    start = hits if upper else hits - 1
    log_first = _log_choose(marked, start) + _log_choose(total - marked, drawn - start) - _log_choose(total, drawn)
    summed, last, at, end = 1.0, 1.0, start, most if upper else least
    while at != end and last > TAIL_END * summed:
        if upper:
            i = np.arange(at, min(at + TAIL_BLOCK, end), dtype=float)
            ratios = (marked - i) * (drawn - i) / ((i + 1) * (total - marked - drawn + i + 1))
            at += len(i)
        else:
            i = np.arange(at, max(at - TAIL_BLOCK, end), -1, dtype=float)
            ratios = i * (total - marked - drawn + i) / ((marked - i + 1) * (drawn - i + 1))
            at -= len(i)
        steps = last * np.cumprod(ratios)
        summed, last = summed + float(steps.sum()), float(steps[-1])
    tail = math.exp(log_first + math.log(summed))
    return min(1.0, tail) if upper else max(0.0, 1.0 - tail)


@F.pandas_udf(DoubleType())
def _overlap_probabilities(total: pd.Series, marked: pd.Series, drawn: pd.Series, hits: pd.Series) -> pd.Series:
    return pd.Series([overlap_probability(*map(int, row)) for row in zip(total, marked, drawn, hits)], dtype=float)


def enriched_terms(records: DataFrame, mappings: DataFrame, below: DataFrame, group: str) -> DataFrame:
    """How much more often each group's records are under a term than all mapped records are, with the p-value.

    Records of the same group and the same mapped terms are handled as one row with a count.  Records
    without a group count among all records only.
    """
    mapped = mappings.where("MappedTermCURIE is not null").groupBy(F.col("SourceTermID").alias("id"))
    mapped = mapped.agg(F.array_sort(F.collect_set("MappedTermCURIE")).alias("terms"))
    alike = records.select("id", F.col(f"`{group}`").alias("group_value")).join(mapped, "id").groupBy("group_value", "terms")
    # the numbers are fixed once written
    alike = checkpointed(alike.agg(F.count("*").alias("n")).withColumn("number", F.monotonically_increasing_id()))
    total = alike.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    under = alike.select("number", F.explode("terms").alias("match")).join(below, "match").select(F.col("via").alias("Subject"), "number").distinct()
    hits = under.join(alike.drop("terms"), "number").groupBy("group_value", "Subject").agg(F.sum("n").alias("hits"))
    hits = checkpointed(hits)
    sizes = alike.where("group_value is not null").groupBy("group_value").agg(F.sum("n").alias("group_records"))
    rows = hits.join(sizes, "group_value").join(hits.groupBy("Subject").agg(F.sum("hits").alias("term_records")), "Subject")
    fold = (F.col("hits") / F.col("group_records")) / (F.col("term_records") / F.lit(total))
    return rows.select(
        "group_value", "Subject", "group_records", "term_records", "hits", fold.alias("fold"),
        _overlap_probabilities(F.lit(total), "term_records", "group_records", "hits").alias("p_value"),
    )
