"""Numbers for terms that turn a search with subclasses into a filter on number ranges.

Terms are numbered in the order of their ancestors, widest ancestor first, so the terms below a common
ancestor stand next to each other.  Where a term has several parents, the terms below one of them
fall into more than one range.  Mappings stored by number let a search skip all files and row groups
outside its ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.materialize import broadcast_if_small, checkpointed
from termweave.operators.search import DIRECT, EXACT, INFERRED, result_rows

#: A search with more ranges than this filters by their outer bounds and joins the numbers.
MAX_RANGES = 100


def term_numbers(entailed: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, number): all ids, numbered without gaps from 0 so that subclasses of a term stand together.

    ``entailed`` holds (Subject, Object) pairs, ``ids`` all ids to number; repeats and nulls in it do not count.
    """
    ids = ids.where("id is not null").distinct()
    width = entailed.groupBy("Object").agg(F.count("*").alias("width"))
    above = entailed.join(width, "Object").groupBy(F.col("Subject").alias("id"))
    above = above.agg(F.array_sort(F.collect_set(F.struct((-F.col("width")).alias("w"), "Object"))).alias("above"))
    # ids without ancestors come first
    ordered = ids.join(above, "id", "left").repartitionByRange("above", "id").sortWithinPartitions("above", "id")
    placed = checkpointed(
        ordered.select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    )
    # one row per partition
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("part", (before - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(sizes), "part").select("id", (F.col("place") + F.col("shift")).alias("number"))


def term_ranges(matches: DataFrame, numbers: DataFrame) -> DataFrame:
    """(term, mode, first, last): the ranges of numbers that answer each search.

    ``matches`` holds distinct (term, mode, match) rows.  A number opens a range and the one after it closes
    it; where two neighbours both match, the two cancel out, so a wide term is never gathered in one task.
    """
    found = matches.join(numbers.withColumnRenamed("id", "match"), "match")
    steps = [F.struct((F.col("number") + later).alias("at"), F.lit(step).alias("step")) for later, step in ((0, 1), (1, -1))]
    ends = found.select("term", "mode", F.inline(F.array(*steps)))
    ends = ends.groupBy("term", "mode", "at").agg(F.sum("step").alias("step")).where("step != 0")
    following = F.lead("at").over(Window.partitionBy("term", "mode").orderBy("at"))
    return ends.withColumn("last", following - 1).where("step > 0").select("term", "mode", F.col("at").alias("first"), "last")


def search_matches(ids: DataFrame, asserted: DataFrame, entailed: DataFrame) -> DataFrame:
    """(term, mode, match) of every possible search: each id itself, its direct and its entailed subclasses."""
    itself = ids.where("id is not null").distinct().select(F.col("id").alias("term"), F.col("id").alias("match"))
    parts = [itself.withColumn("mode", F.lit(EXACT))]
    for mode, edges in ((DIRECT, asserted), (INFERRED, entailed)):
        below = edges.select(F.col("Object").alias("term"), F.col("Subject").alias("match"))
        parts.append(itself.unionByName(below).distinct().withColumn("mode", F.lit(mode)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def search_ranges(mappings: DataFrame, ranges: DataFrame, term: str, mode: str) -> DataFrame:
    """Distinct result rows of one search; ``mappings`` carry the number of their term in ``term_number``."""
    wanted = ranges.where((F.col("term") == term) & (F.col("mode") == mode))
    some = wanted.select("first", "last").limit(MAX_RANGES + 1).collect()
    number = F.col("term_number")
    if len(some) <= MAX_RANGES:
        inside = F.lit(False)
        for first, last in some:
            inside = inside | number.between(first, last)
        return result_rows(mappings.where(inside)).distinct()
    first, last = wanted.agg(F.min("first"), F.max("last")).first()
    each = wanted.select(F.explode(F.sequence("first", "last")).alias("term_number"))
    return result_rows(mappings.where(number.between(first, last)).join(broadcast_if_small(each), "term_number", "left_semi")).distinct()
