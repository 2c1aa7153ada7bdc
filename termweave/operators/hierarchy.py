"""Subclass hierarchy: edge tables, transitive closure and graph measures.

The closure is computed by path doubling over checkpointed rounds (see
:func:`numbered_closure`); a single-source search by levels gives
distances to one node.  Both loops end when a round adds nothing, which also
makes cycles terminate.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.identifiers import PrefixRegistry
from termweave.operators.terms import RDFS_SUBCLASS
from termweave.operators.materialize import checkpointed, round_result

OWL_THING = "owl:Thing"


def subclass_edges(edges: DataFrame, reg: PrefixRegistry) -> DataFrame:
    """(Subject, Object): distinct normalised rdfs:subClassOf pairs of an edge table."""
    rows = edges.where(F.col("predicate") == RDFS_SUBCLASS).select("subject", "object")
    rows = reg.normalize_columns(rows, ["subject", "object"])
    return rows.select(F.col("subject").alias("Subject"), F.col("object").alias("Object")).distinct()


def closure_input(asserted: DataFrame) -> DataFrame:
    """Named-node edges the closure walks: no blank or comma-joined parents."""
    return asserted.where(~F.col("Object").startswith("_:") & ~F.col("Object").contains(","))


def direct_parents(asserted: DataFrame) -> DataFrame:
    """(Subject, Parent, parent_count): named parents of every term, owl:Thing kept."""
    pairs = asserted.where(~F.col("Object").startswith("_")).select("Subject", F.col("Object").alias("Parent"))
    counts = pairs.groupBy("Subject").agg(F.count(F.lit(1)).alias("parent_count"))
    return pairs.join(counts, "Subject")


def numbered_nodes(edges: DataFrame) -> DataFrame:
    """(id, no): every node of the (Subject, Object) pairs with a number of its own."""
    ids = edges.select(F.col("Subject").alias("id")).union(edges.select("Object")).distinct()
    return checkpointed(ids.withColumn("no", F.monotonically_increasing_id())).hint("merge")


def numbered_closure(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(s, o, d): the pairs of :func:`transitive_closure` with the numbers of ``nodes`` in place of the ids.

    Path doubling: the pairs at the greatest distance looked for so far are joined with all
    known pairs, so round k finds every pair whose shortest path has more than
    2^(k-1) and at most 2^k edges.  The loop stops when no pair is at that distance
    (a longer shortest path would have a prefix that is), after about log2(depth)
    rounds.  Each round writes only the pairs it found, so every pair is stored once,
    plans stay small and a lost executor recomputes only the current round.
    """
    starts, ends = nodes.select(F.col("id").alias("a"), F.col("no").alias("s")), nodes.select(F.col("id").alias("b"), F.col("no").alias("o"))
    steps = edges.join(starts, F.col("Subject").eqNullSafe(F.col("a"))).join(ends, F.col("Object").eqNullSafe(F.col("b")))
    steps = steps.select("s", "o", F.lit(1).alias("d")).unionByName(nodes.select(F.col("no").alias("s"), F.col("no").alias("o"), F.lit(0).alias("d")))
    found, _ = round_result(steps.groupBy("s", "o").agg(F.min("d").alias("d")))
    reach, distance = found, 1
    while not found.where(F.col("d") == distance).isEmpty():
        # a longer path splits into a first part of exactly the greatest known distance and a rest
        left = found.where(F.col("d") == distance).select("s", F.col("o").alias("via"))
        right = reach.where("d > 0").select(F.col("s").alias("via"), "o", (F.col("d") + distance).alias("d")).hint("merge")
        longer = reach.unionByName(left.join(right, "via").select("s", "o", "d"))
        found, _ = round_result(longer.groupBy("s", "o").agg(F.min("d").alias("d")).where(F.col("d") > distance))
        reach, distance = reach.unionByName(found), 2 * distance
    return reach


def named_closure(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(Subject, Object, min_distance) of the rows of :func:`numbered_closure`."""
    named = pairs.join(nodes.select(F.col("no").alias("s"), F.col("id").alias("Subject")), "s")
    named = named.join(nodes.select(F.col("no").alias("o"), F.col("id").alias("Object")), "o")
    return named.select("Subject", "Object", F.col("d").cast("int").alias("min_distance"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(Subject, Object, min_distance) for every path of one or more edges, plus (T, T, 0).

    ``edges`` holds (Subject, Object) child -> parent pairs.  The rounds move numbers, and each pair gets its ids once.
    """
    nodes = numbered_nodes(edges)
    return checkpointed(named_closure(numbered_closure(edges, nodes), nodes))


def cyclic_components(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(term, cycle_size, component) for every term on a cycle of ``edges``.

    A term is cyclic when one of its edges leads to a node that reaches it
    back; its strongly connected component is the set of nodes it reaches
    and that reach it.
    """
    pairs = closure.select("Subject", "Object")
    cyclic = (
        edges.select(F.col("Subject").alias("term"), F.col("Object").alias("up"))
        .join(pairs.select(F.col("Subject").alias("up"), F.col("Object").alias("term")), ["up", "term"])
        .select("term")
        .distinct()
    )
    on_cycle = pairs.join(cyclic.withColumnRenamed("term", "Subject"), "Subject", "left_semi").join(
        cyclic.withColumnRenamed("term", "Object"), "Object", "left_semi"
    )
    mutual = on_cycle.alias("a").join(
        on_cycle.alias("b"),
        (F.col("a.Subject") == F.col("b.Object")) & (F.col("a.Object") == F.col("b.Subject")),
    )
    return mutual.groupBy(F.col("a.Subject").alias("term")).agg(
        F.count(F.lit(1)).alias("cycle_size"), F.min(F.col("a.Object")).alias("component")
    )


def descendant_counts(closure: DataFrame, parents: DataFrame) -> DataFrame:
    """(term, direct_children, descendants) for every node of the closure."""
    terms = closure.select(F.col("Subject").alias("term")).union(closure.select("Object")).distinct()
    below = (
        closure.where(F.col("Subject") != F.col("Object"))
        .groupBy(F.col("Object").alias("term"))
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    children = parents.groupBy(F.col("Parent").alias("term")).agg(F.countDistinct("Subject").alias("direct_children"))
    return (
        terms.join(children, "term", "left")
        .join(below, "term", "left")
        .select(
            "term",
            F.coalesce("direct_children", F.lit(0)).cast("long").alias("direct_children"),
            F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"),
        )
    )


def multi_parent_terms(parents: DataFrame) -> DataFrame:
    """(Subject, parents, parent_count) of terms with two or more named parents besides owl:Thing."""
    named = parents.where(F.col("Parent") != OWL_THING).select("Subject", "Parent").distinct()
    return (
        named.groupBy("Subject")
        .agg(F.array_sort(F.collect_list("Parent")).alias("parents"))
        .withColumn("parent_count", F.size("parents").cast("long"))
        .where(F.col("parent_count") >= 2)
    )


def orphan_terms(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """(Subject, reason): current terms without a parent, or whose parents are all unknown."""
    current = labels.select("Subject")
    has_parent = parents.select("Subject").distinct()
    good_parent = (
        parents.join(current.withColumnRenamed("Subject", "Parent"), "Parent", "left_semi")
        .select("Subject")
        .union(parents.where(F.col("Parent") == OWL_THING).select("Subject"))
        .distinct()
    )
    none = current.join(has_parent, "Subject", "left_anti").withColumn("reason", F.lit("no_parent"))
    unknown = (
        current.join(has_parent, "Subject", "left_semi")
        .join(good_parent, "Subject", "left_anti")
        .withColumn("reason", F.lit("unknown_parent"))
    )
    return none.unionByName(unknown)


def dangling_edges(asserted: DataFrame, classes: DataFrame) -> DataFrame:
    """(Subject, Object, side) of asserted edges whose child or parent is not a declared class."""
    declared = classes.select(F.col("Subject").alias("c"), F.lit(True).alias("ok"))
    flagged = (
        asserted.join(declared.withColumnRenamed("ok", "s_ok"), asserted.Subject == F.col("c"), "left")
        .drop("c")
        .join(declared.withColumnRenamed("ok", "o_ok"), asserted.Object == F.col("c"), "left")
        .drop("c")
    )
    s_bad = F.col("s_ok").isNull()
    o_bad = F.col("o_ok").isNull() & (F.col("Object") != OWL_THING)
    return flagged.where(s_bad | o_bad).select(
        "Subject",
        "Object",
        F.when(s_bad & o_bad, "both").when(s_bad, "subject").otherwise("object").alias("side"),
    )


def nearest_with_attribute(terms: DataFrame, closure: DataFrame, holders: DataFrame) -> DataFrame:
    """(Subject, source_term, distance): nearest node at or above each term holding an attribute.

    ``closure`` holds (Subject, Object, min_distance) over the upward edges
    the walk may use, ``holders`` a column ``node``.  Among the holders at
    the smallest distance the smallest id wins; the term itself is at
    distance 0 whether or not it has edges.
    """
    holder = holders.select(F.col("node").alias("Object")).distinct()
    own = terms.select("Subject", F.col("Subject").alias("Object"), F.lit(0).alias("min_distance"))
    reach = closure.select("Subject", "Object", "min_distance").unionByName(own)
    reach = reach.join(terms.select("Subject"), "Subject", "left_semi").join(holder, "Object", "left_semi")
    best = reach.groupBy("Subject").agg(F.min(F.struct("min_distance", "Object")).alias("b"))
    return best.select(
        "Subject", F.col("b.Object").alias("source_term"), F.col("b.min_distance").cast("int").alias("distance")
    )


def walk_edges(asserted: DataFrame) -> DataFrame:
    """Upward edges for attribute inheritance: named parents, never entering owl:Thing."""
    return asserted.where(~F.col("Object").startswith("_") & (F.col("Object") != OWL_THING))


def closure_serves_walk(asserted: DataFrame) -> bool:
    """Whether the subclass closure can stand in for a closure of :func:`walk_edges`.

    The closure input differs from the walk edges only by edges into
    owl:Thing or '_' nodes (kept) and into comma-joined nodes (dropped).
    Those nodes are dead ends in both graphs unless one of them also occurs
    as a child, which this check rules out.
    """
    inp = closure_input(asserted)
    odd = (F.col("Subject") == OWL_THING) | F.col("Subject").startswith("_") | F.col("Subject").contains(",")
    return inp.where(odd).isEmpty()
