"""Search jobs: records by term in three modes, by text, location or cross-reference.

A search resolves its term(s) to the set of matching term ids and semi-joins
the mappings with that set.  Many searches run as one job: the (term, mode)
requests are expanded into (term, mode, matching id) rows and joined with the
mappings once, and exports are written partitioned by term and mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import normal_form
from termweave.operators import mappings as M
from termweave.operators import search as S
from termweave.plans.build import PRIMARY_ONTOLOGY, build_search_database
from termweave.plans.context import Inputs
from termweave.session import work_dir
from termweave.sources import sinks

DEFAULT_TERM = "XFO:0000022"
DEFAULT_TERMS = ("XFO:0000022", "XFO:0000020", "XFO:0000030")
DEFAULT_TEXT = "pancreas disease"
DEFAULT_LOCATION = "UBERON:0000010"
DEFAULT_XREF = "MESH:D012345"
DEFAULT_ROOT = "XFO:0000001"
DEFAULT_MIN_SCORE = 0.6


def _terms_frame(spark: SparkSession, terms: list[str] | tuple[str, ...], col: str = "via") -> DataFrame:
    return spark.createDataFrame([(t,) for t in terms], f"{col} string")


def search_exact_term(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Records mapped exactly to ``term`` (used verbatim), sorted by record id."""
    return S.search_exact(Inputs(spark, folder).mappings, term)


def search_with_direct_subclasses(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Records mapped to ``term`` or to one of its asserted children."""
    inp = Inputs(spark, folder)
    return S.search_with_subclasses(inp.mappings, inp.asserted, term)


def search_with_all_subclasses(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Records mapped to ``term`` or to any entailed subclass (the default search mode)."""
    inp = Inputs(spark, folder)
    return S.search_with_subclasses(inp.mappings, inp.entailed, term)


def _requests(spark: SparkSession, terms) -> DataFrame:
    rows = [(t, m) for t in terms for m in S.MODES]
    return spark.createDataFrame(rows, "term string, mode string")


def search_mode_counts(spark: SparkSession, folder: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Result counts of every listed term in each of the three search modes."""
    inp = Inputs(spark, folder)
    return S.search_counts_from(S.rows_per_term(inp.mappings), _requests(spark, terms), inp.asserted, inp.entailed)


def export_searches(rows: DataFrame, summary: DataFrame, out_dir: str) -> None:
    """Write result rows per (term, mode) and the summary table under ``out_dir``.

    Rows are range-partitioned by (term, mode, RecordID) before the
    partitioned write, so a large result is split over many tasks and its
    part files, read in name order, are sorted by record id.
    """
    ordered = rows.orderBy("term", "mode", "RecordID")
    sinks.export_tsv(ordered, f"{out_dir}/results", partition_by=["term", "mode"])
    # the summary is one row per (term, mode): sorted, then written as a single file
    sinks.export_tsv(summary.orderBy(*summary.columns[:2]).coalesce(1), f"{out_dir}/summary")


def run_example_queries(
    spark: SparkSession, folder: str, terms=DEFAULT_TERMS, out_dir: str | None = None
) -> DataFrame:
    """All three search modes for each listed term, exported with a summary per (term, mode).

    Returns the union of the results with term and mode added.  The summary
    names the mode and states the row count for every (term, mode), also when
    the result is empty.
    """
    inp = Inputs(spark, folder)
    requests = _requests(spark, terms)
    rows = S.search_many(inp.mappings, requests, inp.asserted, inp.entailed).persist()
    counts = rows.groupBy("term", "mode").agg(F.count(F.lit(1)).alias("n"))
    summary = requests.join(counts, ["term", "mode"], "left").select(
        "term",
        "mode",
        (F.col("mode") != S.EXACT).alias("include_subclasses"),
        (F.col("mode") == S.DIRECT).alias("direct_subclasses_only"),
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
    )
    export_searches(rows, summary, out_dir or work_dir(spark, "example-queries"))
    return rows.select("term", "mode", *S.RESULT_COLUMNS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy received first, with its search mode.

    ``min`` over a struct led by received_at is a partial aggregate, so
    retried requests are combined before the shuffle.
    """
    first = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "term", "include_subclasses", "direct_only", "requested_at", "user_ref")).alias("r")
    )
    return first.select(
        "request_id",
        F.col("r.term").alias("term"),
        S.mode_of(F.col("r.include_subclasses"), F.col("r.direct_only")).alias("mode"),
        F.col("r.requested_at").alias("requested_at"),
        F.col("r.received_at").alias("received_at"),
    )


def answer_requests(inp: Inputs, requests: DataFrame, per_term: DataFrame | None = None) -> DataFrame:
    """(request_id, term, mode, result_count) for deduplicated requests.

    ``per_term`` (from :func:`termweave.operators.search.rows_per_term`) can
    be computed once and reused for many batches of requests.
    """
    per_term = S.rows_per_term(inp.mappings) if per_term is None else per_term
    counts = S.search_counts_from(per_term, requests.select("term", "mode"), inp.asserted, inp.entailed)
    return requests.join(counts, ["term", "mode"], "left").select(
        "request_id", "term", "mode", F.coalesce("result_count", F.lit(0)).cast("long").alias("result_count")
    )


def search_records_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every logged search request answered once, with result rows and per-request summaries exported.

    Result rows are computed and exported once per distinct (term, mode),
    however many requests ask for it, with term and mode in every row; the
    summary holds one row per request, naming its mode even when it found
    nothing.
    """
    inp = Inputs(spark, folder)
    requests = distinct_requests(inp.search_requests).persist()
    rows = S.search_many(inp.mappings, requests.select("term", "mode").distinct(), inp.asserted, inp.entailed)
    rows = rows.persist()
    counts = rows.groupBy("term", "mode").agg(F.count(F.lit(1)).alias("n"))
    answered = requests.join(counts, ["term", "mode"], "left").select(
        "request_id", "term", "mode", F.coalesce("n", F.lit(0)).cast("long").alias("result_count")
    )
    out = out_dir or work_dir(spark, "search-batch")
    summary = answered.select(
        "request_id",
        "term",
        "mode",
        (F.col("mode") != S.EXACT).alias("include_subclasses"),
        (F.col("mode") == S.DIRECT).alias("direct_subclasses_only"),
        "result_count",
    )
    # one folder per mode; within it the rows of each term form one run sorted by record id;
    # a record is written for every searched term above its own, and such repeats compress well
    sinks.export_tsv(rows.orderBy("mode", "term", "RecordID"), f"{out}/results", partition_by=["mode"], compression="gzip")
    sinks.export_tsv(summary.orderBy("request_id"), f"{out}/summary")
    return answered


def lookup_terms(inp: Inputs, text: str) -> DataFrame:
    """(Subject, Object, matched_text, kind): current terms whose label or exact synonym matches ``text``."""
    q = normal_form(F.lit(text))
    labels = inp.labels.select("Subject", "Object")
    by_label = labels.where(normal_form(F.col("Object")) == q).select(
        "Subject", "Object", F.col("Object").alias("matched_text"), F.lit("label").alias("kind")
    )
    syn = inp.synonyms.where(F.col("Object").isNotNull() & (normal_form(F.col("Object")) == q))
    by_synonym = syn.select("Subject", F.col("Object").alias("matched_text")).join(labels, "Subject").select(
        "Subject", "Object", "matched_text", F.lit("synonym").alias("kind")
    )
    return by_label.unionByName(by_synonym).distinct()


def term_lookup_by_text(spark: SparkSession, folder: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Current terms whose label or exact synonym equals ``text`` up to case and outer spaces."""
    return lookup_terms(Inputs(spark, folder), text)


def _search_below(inp: Inputs, terms: DataFrame) -> DataFrame:
    """(via, five result columns) of searches with all subclasses for each term of ``terms`` (column via)."""
    matches = S.subclass_terms(inp.entailed, terms)
    rows = inp.mappings
    hits = rows.join(matches, rows.MappedTermCURIE == matches.match)
    return S.result_rows_with(hits, ["via"])


def search_records_by_label(spark: SparkSession, folder: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Records found by a term name: the text resolves to terms, each searched with all subclasses."""
    inp = Inputs(spark, folder)
    terms = lookup_terms(inp, text).select(F.col("Subject").alias("via")).distinct()
    return _search_below(inp, terms).drop("via").distinct().orderBy("RecordID")


def records_by_cross_reference(spark: SparkSession, folder: str, xref: str = DEFAULT_XREF) -> DataFrame:
    """Records found through an external id that terms cross-reference, with the term used."""
    inp = Inputs(spark, folder)
    xrefs = inp.cross_references.where(F.col("Object") == F.lit(xref))
    terms = xrefs.select(F.col("Subject").alias("via")).distinct()
    rows = _search_below(inp, terms)
    return rows.groupBy(*S.RESULT_COLUMNS).agg(F.min("via").alias("via")).orderBy("RecordID")


def records_by_disease_location(spark: SparkSession, folder: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Records mapped to terms whose (inherited) disease locations include ``location``."""
    inp = Inputs(spark, folder)
    located = inp.inherited_locations.where(
        F.array_contains(F.split(F.col("DiseaseLocation"), ","), F.lit(location))
    ).select(F.col("Subject").alias("match"), "DiseaseLocation")
    rows = inp.mappings
    hits = rows.join(located, rows.MappedTermCURIE == located.match)
    return S.result_rows_with(hits, ["DiseaseLocation"]).select(*S.RESULT_COLUMNS, "DiseaseLocation").distinct().orderBy(
        "RecordID"
    )


def search_results_with_publications(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Records found for ``term`` (all subclasses) with the publication details of each record."""
    inp = Inputs(spark, folder)
    found = S.search_with_subclasses(inp.mappings, inp.entailed, term).select("RecordID", "OntologyTermID").distinct()
    pmids = inp.current_records.select(F.col("id").alias("RecordID"), "pmid")
    refs = inp.references.select("pmid", "Title", "Journal", "Year")
    return (
        found.join(pmids, "RecordID", "left")
        .join(refs, "pmid", "left")
        .select("RecordID", "OntologyTermID", "pmid", "Title", "Journal", "Year")
    )


def records_per_top_level_branch(
    spark: SparkSession, folder: str, root: str = DEFAULT_ROOT, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Distinct records with an accepted mapping under each direct child of ``root``."""
    inp = Inputs(spark, folder)
    branches = inp.parents.where(F.col("Parent") == F.lit(root)).select(F.col("Subject").alias("via")).distinct()
    matches = S.subclass_terms(inp.entailed, branches)
    best = M.best_mappings(inp.mappings, min_score).select("SourceTermID", "MappedTermCURIE")
    pairs = best.join(matches, best.MappedTermCURIE == matches.match).select("via", "SourceTermID").distinct()
    counts = pairs.groupBy("via").agg(F.count(F.lit(1)).alias("records"))
    labels = inp.labels.select(F.col("Subject").alias("via"), F.col("Object").alias("label"))
    return (
        branches.join(labels, "via", "left")
        .join(counts, "via", "left")
        .select(
            F.col("via").alias("branch"), "label", F.coalesce("records", F.lit(0)).cast("long").alias("records")
        )
    )


def search_requests_by_branch(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Distinct search requests per month and top-level branch of the ontology.

    A request (retries counted once, the copy received first) counts under a
    branch when its term is the branch or one of its entailed subclasses;
    requests for unknown terms count nowhere.  Months are those of
    requested_at (UTC).
    """
    inp = Inputs(spark, folder)
    branches = inp.parents.where(F.col("Parent") == F.lit(root)).select(F.col("Subject").alias("via")).distinct()
    under = S.subclass_terms(inp.entailed, branches)
    requests = distinct_requests(inp.search_requests).select(
        "request_id", F.col("term").alias("match"), F.date_trunc("month", "requested_at").alias("month")
    )
    counts = (
        requests.join(under, "match")
        .groupBy("month", F.col("via").alias("branch"))
        .agg(F.count_distinct("request_id").cast("long").alias("requests"))
    )
    labels = inp.labels.select(F.col("Subject").alias("branch"), F.col("Object").alias("label"))
    return counts.join(labels, "branch", "left").select("month", "branch", "label", "requests")


def search_built_database(
    spark: SparkSession, folder: str, db_dir: str | None = None, terms: tuple[str, ...] = DEFAULT_TERMS
) -> DataFrame:
    """All three searches for each term, answered from the tables of a built database only.

    Without ``db_dir`` a database is built from ``folder`` first; with it, ``folder`` is not read.
    """
    if db_dir is None:
        db_dir = work_dir(spark, "search-db")
        build_search_database(spark, folder, db_dir)
    mappings, edges, entailed = (
        sinks.read_current(spark, db_dir, name)
        for name in ("records_mappings", f"{PRIMARY_ONTOLOGY}_edges", f"{PRIMARY_ONTOLOGY}_entailed_edges")
    )
    return S.search_many(mappings, _requests(spark, terms), edges, entailed)


def search_gain_over_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, how many current records the ontology search finds that a keyword search for its label misses."""
    inp = Inputs(spark, folder)
    return S.gain_over_keywords(inp.labels, inp.current_records, inp.mappings, inp.entailed)
