"""Upkeep of a stored subclass closure when edges are added and removed.

Pairs of which a shortest path may have run over a removed edge are deleted and derived again; new
edges bring new and shorter paths.  From there on each round joins only what the round before changed
with the paths before and after it, until nothing changes.  Paths double in length from round to round,
and distances only shrink, so cycles end as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.materialize import checkpointed, round_result

PAIR = ["Subject", "Object"]


def _joined(first: DataFrame, rest: DataFrame) -> DataFrame:
    """The shortest path of each (Subject, Object) made of one path of ``first`` and one of ``rest``."""
    first = first.select("Subject", F.col("Object").alias("via"), F.col("min_distance").alias("before"))
    rest = rest.select(F.col("Subject").alias("via"), "Object", F.col("min_distance").alias("after"))
    paths = first.join(rest, "via").select(*PAIR, (F.col("before") + F.col("after")).alias("min_distance"))
    return _shortest(paths)


def _shortest(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*PAIR).agg(F.min("min_distance").alias("min_distance"))


def doubtful_pairs(closure: DataFrame, removed: DataFrame) -> DataFrame:
    """Pairs with a shortest path over a removed edge."""
    over = _joined(_joined(closure, removed), closure).withColumnRenamed("min_distance", "over")
    return closure.join(over, PAIR).where("min_distance = over").select(*PAIR)


def updated_closure(closure: DataFrame, edges: DataFrame) -> DataFrame:
    """The closure of ``edges``, derived from the closure of an earlier version of them.

    Both closures hold (Subject, Object, min_distance) as :func:`termweave.operators.hierarchy.transitive_closure`
    gives them, with every node at distance 0 from itself.  Work grows with the pairs that change.
    """
    edges = checkpointed(edges.select(*PAIR).distinct())
    nodes = edges.select("Subject").union(edges.select("Object")).distinct()
    steps = edges.where("Subject != Object")
    # pairs at distance 1 are the earlier edges
    earlier = closure.where("min_distance = 1")
    removed = earlier.join(steps, PAIR, "left_anti")
    added = steps.join(earlier, PAIR, "left_anti")

    doubtful = checkpointed(doubtful_pairs(closure, removed))
    kept = closure.where("min_distance > 0").join(doubtful, PAIR, "left_anti")
    itself = nodes.select("Subject", F.col("Subject").alias("Object"), F.lit(0).alias("min_distance"))
    kept = checkpointed(kept.unionByName(itself))

    # a deleted pair may still have a path of two kept parts; longer ones follow from these and the new edges
    open_ends = doubtful.select("Subject").distinct()
    again = _joined(kept.where("min_distance > 0").join(open_ends, "Subject", "left_semi"), kept).join(doubtful, PAIR, "left_semi")
    candidates = again.unionByName(added.select(*PAIR, F.lit(1).alias("min_distance")))
    current = kept
    while True:
        best = _shortest(candidates)
        known = current.join(best.select(*PAIR), PAIR, "left_semi").withColumnRenamed("min_distance", "known")
        better = best.join(known, PAIR, "left").where("known is null or min_distance < known").select(*PAIR, "min_distance")
        better, n = round_result(better)
        if not n:
            return current
        current = checkpointed(_shortest(current.unionByName(better)))
        candidates = _joined(better, current).unionByName(_joined(current, better))


def closure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(Subject, Object, previous_distance, distance) of pairs in one closure only or at another distance."""
    old = before.select(*PAIR, F.col("min_distance").alias("previous_distance"))
    both = old.join(after.select(*PAIR, F.col("min_distance").alias("distance")), PAIR, "full")
    return both.where(~F.col("previous_distance").eqNullSafe(F.col("distance")))
