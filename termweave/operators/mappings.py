"""Trait-to-term mappings: best candidates, multi-term rows, instances and counts.

Counting follows set semantics: Direct counts distinct record ids mapped to
a term's IRI exactly; Inherited counts the distinct record ids of instances
typed by the term or by any subclass, minus the Direct ones.  Records with
one term are counted per term and the counts are added up through the
hierarchy; only records with several terms are expanded to pairs with all
their terms' ancestors.

Every counting function takes a ``group`` column (an ontology acronym) so
that per-ontology counts are one job over all groups rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.materialize import checkpointed

SCORE_BIN_WIDTH = 0.05
#: A sketch has 2**SKETCH_BITS registers; its standard error is about 1.6 %.
SKETCH_BITS = 12
PIECE_COLUMNS = ("SourceTermID", "SourceTerm", "MappedTermIRI", "piece_index", "MappingScore")


def best_mappings(mappings: DataFrame, min_score: float = 0.6) -> DataFrame:
    """One mapping per SourceTermID: highest score at or above ``min_score``.

    Ties go to the smallest MappedTermIRI, then MappedTermCURIE, then
    SourceTerm, then MappedTermLabel, nulls last.  The choice is a ``min`` over an ordering struct,
    a partial aggregate, so a record with many candidates is combined
    map-side.
    """
    ok = mappings.where((F.col("MappingScore") >= F.lit(min_score)) & F.col("MappedTermIRI").isNotNull())
    key = F.struct(
        (-F.col("MappingScore")).alias("s"),
        F.col("MappedTermIRI").alias("iri"),
        F.col("MappedTermCURIE").isNull().alias("c_null"),
        F.col("MappedTermCURIE").alias("curie"),
        F.col("SourceTerm").isNull().alias("t_null"),
        F.col("SourceTerm").alias("term"),
        F.col("MappedTermLabel").isNull().alias("l_null"),
        F.col("MappedTermLabel").alias("label"),
    )
    best = ok.groupBy("SourceTermID").agg(F.min(key).alias("b"))
    return best.select(
        "SourceTermID",
        F.col("b.term").alias("SourceTerm"),
        F.col("b.label").alias("MappedTermLabel"),
        F.col("b.curie").alias("MappedTermCURIE"),
        F.col("b.iri").alias("MappedTermIRI"),
        (-F.col("b.s")).alias("MappingScore"),
    )


def best_iris(mappings: DataFrame, min_score: float = 0.6) -> DataFrame:
    """(SourceTermID, MappedTermIRI) of :func:`best_mappings`, without moving the columns that only break its later ties."""
    ok = mappings.where((F.col("MappingScore") >= F.lit(min_score)) & F.col("MappedTermIRI").isNotNull())
    best = ok.groupBy("SourceTermID").agg(F.min(F.struct((-F.col("MappingScore")).alias("s"), F.col("MappedTermIRI").alias("iri"))).alias("b"))
    return best.select("SourceTermID", F.col("b.iri").alias("MappedTermIRI"))


def split_pieces(mappings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per comma-separated piece of MappedTermIRI (stripped), with piece_index from 1."""
    from termweave.functions.text import strip_ws

    keep = keep or ["SourceTermID", "SourceTerm", "MappingScore"]
    rows = mappings.where(F.col("MappedTermIRI").isNotNull())
    exploded = rows.select(*keep, F.posexplode(F.split("MappedTermIRI", ",")).alias("pos", "piece"))
    out = exploded.select(
        *keep, strip_ws(F.col("piece")).alias("MappedTermIRI"), (F.col("pos") + 1).cast("int").alias("piece_index")
    )
    order = [c for c in PIECE_COLUMNS if c in out.columns]
    return out.select(*order, *[c for c in out.columns if c not in order])


def split_known(mappings: DataFrame, known_iris: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pieces of multi-term mappings that are IRIs of known terms (bag semantics)."""
    pieces = split_pieces(mappings, keep)
    known = known_iris.select(F.col("iri").alias("MappedTermIRI")).where(F.col("MappedTermIRI").isNotNull()).distinct()
    return pieces.join(known, "MappedTermIRI", "left_semi").select(*pieces.columns)


def is_url_id(col: str = "SourceTermID"):
    return F.col(col).contains("http://") | F.col(col).contains("https://")


def instances(pieces: DataFrame, group: str | None = None) -> DataFrame:
    """Typed record instances from known mapping pieces.

    A URL record id is an instance key: all its rows form one instance typed
    by the first row in (score desc, piece_index, IRI) order, labelled with
    the sorted distinct source texts.  Any other row is an instance of its
    own.  Output: [group,] record_id, term_iri, labels, keyed.
    """
    g = [group] if group else []
    keyed_rows = pieces.where(is_url_id())
    plain = pieces.where(~is_url_id() | F.col("SourceTermID").isNull()).select(
        *g,
        F.col("SourceTermID").alias("record_id"),
        F.col("MappedTermIRI").alias("term_iri"),
        F.when(F.col("SourceTerm").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array("SourceTerm"))
        .alias("labels"),
        F.lit(False).alias("keyed"),
    )
    typed = keyed_rows.groupBy(*g, "SourceTermID").agg(
        F.min(F.struct((-F.col("MappingScore")).alias("s"), "piece_index", "MappedTermIRI")).alias("first")
    )
    labels = (
        keyed_rows.where(F.col("SourceTerm").isNotNull())
        .select(*g, "SourceTermID", "SourceTerm")
        .distinct()
        .groupBy(*g, "SourceTermID")
        .agg(F.array_sort(F.collect_list("SourceTerm")).alias("labels"))
    )
    keyed = typed.join(labels, [*g, "SourceTermID"], "left").select(
        *g,
        F.col("SourceTermID").alias("record_id"),
        F.col("first.MappedTermIRI").alias("term_iri"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        F.lit(True).alias("keyed"),
    )
    return plain.unionByName(keyed)


def instances_by_secondary_id(pieces: DataFrame, column: str) -> DataFrame:
    """(secondary_id, record_id, term_iri, labels): one instance per secondary id and record id.

    ``column`` of the mapping rows holds the secondary id.  Rows where it is null or empty form
    instances as in :func:`instances`.
    """
    has_id = F.coalesce(F.col(column) != "", F.lit(False))
    best = F.min(F.struct((-F.col("MappingScore")).alias("s"), "piece_index", "MappedTermIRI"))
    named = (
        pieces.where(has_id)
        .groupBy(F.col(column).alias("secondary_id"), F.col("SourceTermID").alias("record_id"))
        .agg(best.alias("first"), F.array_sort(F.collect_set("SourceTerm")).alias("labels"))
        .select("secondary_id", "record_id", F.col("first.MappedTermIRI").alias("term_iri"), "labels")
    )
    others = instances(pieces.where(~has_id))
    return named.unionByName(others.select(F.lit(None).cast("string").alias("secondary_id"), "record_id", "term_iri", "labels"))


def typed_instances(pieces: DataFrame, group: str | None = None) -> DataFrame:
    """([group,] record_id, term_iri) of the instances of :func:`instances`, without their labels.

    Counting needs only which term types each instance, so the labels of
    URL-keyed records are not collected.
    """
    g = [group] if group else []
    plain = pieces.where(~is_url_id() | F.col("SourceTermID").isNull()).select(
        *g, F.col("SourceTermID").alias("record_id"), F.col("MappedTermIRI").alias("term_iri")
    )
    keyed = (
        pieces.where(is_url_id())
        .groupBy(*g, "SourceTermID")
        .agg(F.min(F.struct((-F.col("MappingScore")).alias("s"), "piece_index", "MappedTermIRI")).alias("first"))
        .select(*g, F.col("SourceTermID").alias("record_id"), F.col("first.MappedTermIRI").alias("term_iri"))
    )
    return plain.unionByName(keyed)


def direct_pairs(mappings: DataFrame, group: str) -> DataFrame:
    """Distinct ([group], IRI, record) pairs of mapping rows, IRI compared as a whole string."""
    return (
        mappings.where(F.col("MappedTermIRI").isNotNull() & F.col("SourceTermID").isNotNull())
        .select(group, F.col("MappedTermIRI").alias("IRI"), F.col("SourceTermID").alias("record_id"))
        .distinct()
    )


def record_terms(direct: DataFrame, typed: DataFrame, group: str) -> DataFrame:
    """([group], record_id, IRI, direct, typed, single): the terms of each record, each once.

    ``single`` tells that the record has no other term, neither mapped directly nor as an instance.
    """
    rows = direct.select(group, "record_id", "IRI", F.lit(True).alias("direct"), F.lit(False).alias("typed")).unionByName(
        typed.select(group, "record_id", F.col("term_iri").alias("IRI"), F.lit(False).alias("direct"), F.lit(True).alias("typed"))
    )
    once = rows.groupBy(group, "record_id", "IRI").agg(F.max("direct").alias("direct"), F.max("typed").alias("typed"))
    record = Window.partitionBy(group, "record_id")
    return once.withColumn("single", F.min("IRI").over(record) == F.max("IRI").over(record))


def inherited_counts(pairs: DataFrame, ancestors: DataFrame, group: str, numbers: DataFrame | None = None) -> DataFrame:
    """([group], IRI, Inherited) from the rows of :func:`record_terms` and (desc_iri, IRI) pairs, reflexive ones included.

    With ``numbers`` (IRI, number), the ancestors hold numbers in place of IRIs.
    """

    def replaced(rows: DataFrame, column: str, known: str, wanted: str) -> DataFrame:
        if numbers is None:
            return rows
        names = numbers.select(F.col(known).alias(column), F.col(wanted).alias("wanted"))
        return rows.join(names, column).drop(column).withColumnRenamed("wanted", column)

    per_term = (
        pairs.where("single and typed")
        .groupBy(group, F.col("IRI").alias("desc_iri"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("direct").alias("own"))
    )
    added = F.col("n") - F.when(F.col("desc_iri") == F.col("IRI"), F.col("own")).otherwise(0)
    from_single = replaced(per_term, "desc_iri", "IRI", "number").join(ancestors, "desc_iri").select(group, "IRI", added.alias("n"))

    several = replaced(pairs.where("not single"), "IRI", "IRI", "number")
    reached = several.where("typed").select(group, F.col("IRI").alias("desc_iri"), "record_id").join(ancestors, "desc_iri")
    reached = reached.select(group, "IRI", "record_id", F.lit(False).alias("direct"))
    both = reached.unionByName(several.where("direct").select(group, "IRI", "record_id", "direct"))
    not_direct = both.groupBy(group, "IRI", "record_id").agg(F.max("direct").alias("direct")).where("not direct")
    from_several = not_direct.select(group, "IRI", F.lit(1).cast("long").alias("n"))
    summed = from_single.unionByName(from_several).groupBy(group, "IRI").agg(F.sum("n").alias("Inherited"))
    return replaced(summed, "IRI", "number", "IRI")


def term_counts(
    terms: DataFrame,
    groups: list[str],
    direct: DataFrame,
    typed: DataFrame,
    ancestors: DataFrame,
    group: str = "Ontology",
    numbers: DataFrame | None = None,
) -> DataFrame:
    """(group, IRI, Direct, Inherited) for every term IRI and every group value, zeros included.

    ``direct`` holds (group, IRI, record_id) of mapping rows, ``typed`` (group, term_iri, record_id) of
    instances, and ``ancestors`` distinct (desc_iri, IRI) pairs, reflexive ones included; these are numbers
    of ``numbers`` (IRI, number) if it is given.
    """
    pairs = checkpointed(record_terms(direct, typed, group))
    direct_n = pairs.where("direct").groupBy(group, "IRI").agg(F.count(F.lit(1)).alias("Direct"))
    inherited_n = inherited_counts(pairs, ancestors, group, numbers)
    grid = terms.select("IRI").distinct().withColumn(group, F.explode(F.array(*[F.lit(g) for g in groups])))
    return (
        grid.join(direct_n, [group, "IRI"], "left")
        .join(inherited_n, [group, "IRI"], "left")
        .select(
            group,
            "IRI",
            F.coalesce("Direct", F.lit(0)).cast("long").alias("Direct"),
            F.coalesce("Inherited", F.lit(0)).cast("long").alias("Inherited"),
        )
    )


def approx_term_reach(terms: DataFrame, direct: DataFrame, typed: DataFrame, ancestors: DataFrame) -> DataFrame:
    """(IRI, estimate): approximate distinct records at or below each term.

    ``direct`` holds (IRI, record_id) of mapping rows, ``typed`` (term_iri, record_id) of instances, repeats
    allowed.  Records are read once, into one sketch per term; what a term reaches is the union of
    the sketches below it, so records never meet ancestors.
    """

    def sketches(rows: DataFrame, iri: str, name: str) -> DataFrame:
        known = rows.where("record_id is not null").groupBy(F.col(iri).alias(name))
        return known.agg(F.hll_sketch_agg("record_id", SKETCH_BITS).alias("sketch"))

    below = sketches(typed, "term_iri", "desc_iri").join(ancestors, "desc_iri").select("IRI", "sketch")
    united = sketches(direct, "IRI", "IRI").unionByName(below).groupBy("IRI").agg(F.hll_union_agg("sketch").alias("sketch"))
    estimates = united.select("IRI", F.hll_sketch_estimate("sketch").alias("estimate"))
    found = terms.select("IRI").distinct().join(estimates, "IRI", "left")
    return found.select("IRI", F.coalesce("estimate", F.lit(0)).cast("long").alias("estimate"))


def score_histogram(mappings: DataFrame) -> DataFrame:
    """(Ontology, bin_low, rows, records) over fixed 0.05-wide score bins; 1.0 falls in 0.95."""
    n_bins = int(round(1 / SCORE_BIN_WIDTH))
    b = F.least(F.floor(F.col("MappingScore") * n_bins), F.lit(n_bins - 1))
    return (
        mappings.withColumn("bin_low", F.round(b / F.lit(float(n_bins)), 2))
        .groupBy("Ontology", "bin_low")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("SourceTermID").alias("records"))
        .select("Ontology", "bin_low", F.col("rows").cast("long"), F.col("records").cast("long"))
    )


def score_quantiles(mappings: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(Ontology, q, score): approximate score quantiles per ontology, values taken from the data."""
    agg = mappings.groupBy("Ontology").agg(
        F.percentile_approx("MappingScore", list(qs), accuracy).alias("scores")
    )
    return agg.select(
        "Ontology",
        F.posexplode("scores").alias("i", "score"),
    ).select("Ontology", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "score")


def unresolvable(mappings: DataFrame, classes: DataFrame) -> DataFrame:
    """(SourceTermID, MappedTermIRI, reason, row_count) of mappings to no current term.

    ``classes`` has (IRI, deprecated).  Each distinct IRI value is resolved
    once; the resolution is joined back to the (record, value) pairs.
    """
    pairs = mappings.groupBy("SourceTermID", "MappedTermIRI").agg(F.count(F.lit(1)).alias("row_count"))
    values = mappings.select("MappedTermIRI").where(F.col("MappedTermIRI").isNotNull()).distinct()
    pieces = split_pieces(values.withColumn("SourceTermID", F.col("MappedTermIRI")), keep=["SourceTermID"])
    known = classes.where(F.col("IRI").isNotNull()).groupBy("IRI").agg(F.max("deprecated").alias("deprecated"))
    resolution = (
        pieces.join(known, pieces.MappedTermIRI == known.IRI, "left")
        .groupBy(F.col("SourceTermID").alias("value"))
        .agg(
            F.max(F.col("IRI").isNull()).alias("unknown"),
            F.max(F.coalesce(F.col("deprecated"), F.lit(False))).alias("dep"),
        )
    )
    joined = pairs.join(resolution, pairs.MappedTermIRI == resolution.value, "left")
    reason = (
        F.when(F.col("MappedTermIRI").isNull(), "null_term")
        .when(F.col("unknown"), "unknown_term")
        .when(F.col("dep"), "deprecated_term")
    )
    return joined.select("SourceTermID", "MappedTermIRI", reason.alias("reason"), F.col("row_count").cast("long")).where(
        F.col("reason").isNotNull()
    )
