"""Record search by ontology term, in three modes.

* exact: records mapped to the term itself;
* direct_subclasses: the term or one of its asserted children;
* inferred_subclasses: the term or any entailed descendant (the default).

A search is a semi join of the mappings with the set of matching term ids,
never a LEFT JOIN plus OR.  Many searches are answered by one job: the
(term, mode) requests are expanded into (term, mode, matching id) rows and
joined with the mappings once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.materialize import broadcast_if_small, checkpointed

EXACT = "exact"
DIRECT = "direct_subclasses"
INFERRED = "inferred_subclasses"
MODES = (EXACT, DIRECT, INFERRED)

RESULT_COLUMNS = ("RecordID", "RecordTrait", "OntologyTerm", "OntologyTermID", "MappingConfidence")


def result_rows(mappings: DataFrame) -> DataFrame:
    """The five result columns of mapping rows."""
    return result_rows_with(mappings, [])


def mode_of(include_subclasses, direct_only):
    """Search mode of request flags; a null direct_only counts as false."""
    return (
        F.when(~include_subclasses, F.lit(EXACT))
        .when(F.coalesce(direct_only, F.lit(False)), F.lit(DIRECT))
        .otherwise(F.lit(INFERRED))
    )


def matching_terms(requests: DataFrame, asserted: DataFrame, entailed: DataFrame) -> DataFrame:
    """(term, mode, match): the ids whose mappings answer each (term, mode) request."""
    req = requests.select("term", "mode").distinct()
    itself = req.select("term", "mode", F.col("term").alias("match"))
    children = req.where(F.col("mode") == DIRECT).join(
        asserted.select(F.col("Object").alias("term"), F.col("Subject").alias("match")), "term"
    )
    below = req.where(F.col("mode") == INFERRED).join(
        entailed.select(F.col("Object").alias("term"), F.col("Subject").alias("match")), "term"
    )
    return itself.unionByName(children.select("term", "mode", "match")).unionByName(
        below.select("term", "mode", "match")
    ).distinct()


def search_many(mappings: DataFrame, requests: DataFrame, asserted: DataFrame, entailed: DataFrame) -> DataFrame:
    """(term, mode, five result columns): distinct result rows of every requested search."""
    matches = matching_terms(requests, asserted, entailed)
    # each row carries its term id, so distinct mapping rows stay distinct per search
    rows = result_rows(mappings).distinct()
    found = rows.join(matches, rows.OntologyTermID == matches.match)
    return found.select("term", "mode", *RESULT_COLUMNS)


def result_rows_with(df: DataFrame, extra: list[str]) -> DataFrame:
    """The five result columns of mapping rows, after the ``extra`` columns."""
    return df.select(
        *extra,
        F.col("SourceTermID").alias("RecordID"),
        F.col("SourceTerm").alias("RecordTrait"),
        F.col("MappedTermLabel").alias("OntologyTerm"),
        F.col("MappedTermCURIE").alias("OntologyTermID"),
        F.col("MappingScore").alias("MappingConfidence"),
    )


def search_counts(mappings: DataFrame, requests: DataFrame, asserted: DataFrame, entailed: DataFrame) -> DataFrame:
    """(term, mode, result_count) for every distinct requested search, zeros included."""
    rows = search_many(mappings, requests, asserted, entailed)
    counts = rows.groupBy("term", "mode").agg(F.count(F.lit(1)).alias("result_count"))
    return (
        requests.select("term", "mode")
        .distinct()
        .join(counts, ["term", "mode"], "left")
        .select("term", "mode", F.coalesce("result_count", F.lit(0)).cast("long").alias("result_count"))
    )


def rows_per_term(mappings: DataFrame) -> DataFrame:
    """(match, n): distinct result rows of the mappings of each term id.

    Result rows carry the term id, so the rows found through different terms
    never coincide: a search's count is the sum of ``n`` over its matching
    terms.  One aggregation over the mappings serves any number of searches.
    """
    return (
        result_rows(mappings.where(F.col("MappedTermCURIE").isNotNull()))
        .distinct()
        .groupBy(F.col("OntologyTermID").alias("match"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def search_counts_from(per_term: DataFrame, requests: DataFrame, asserted: DataFrame, entailed: DataFrame) -> DataFrame:
    """(term, mode, result_count) of every distinct requested search, from :func:`rows_per_term`."""
    matches = matching_terms(requests, asserted, entailed)
    counts = (
        matches.join(per_term, "match", "left")
        .groupBy("term", "mode")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("result_count"))
    )
    return requests.select("term", "mode").distinct().join(counts, ["term", "mode"], "left").select(
        "term", "mode", F.coalesce("result_count", F.lit(0)).cast("long").alias("result_count")
    )


def search_terms(mappings: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct result rows of mappings whose CURIE is in ``terms`` (column ``match``), sorted."""
    wanted = broadcast_if_small(terms.select("match").distinct())
    hits = mappings.join(wanted, mappings.MappedTermCURIE == F.col("match"), "left_semi")
    return result_rows(hits).distinct().orderBy("RecordID")


def search_exact(mappings: DataFrame, term: str) -> DataFrame:
    """Records mapped exactly to ``term`` (used verbatim)."""
    return result_rows(mappings.where(F.col("MappedTermCURIE") == F.lit(term))).distinct().orderBy("RecordID")


def subclass_terms(edges: DataFrame, terms: DataFrame) -> DataFrame:
    """(via, match): every term of ``terms`` (column ``via``) and the Subjects of edges pointing at it."""
    below = edges.join(terms.select(F.col("via").alias("Object")), "Object").select(
        F.col("Object").alias("via"), F.col("Subject").alias("match")
    )
    return terms.select("via", F.col("via").alias("match")).unionByName(below).distinct()


def search_with_subclasses(mappings: DataFrame, edges: DataFrame, term: str) -> DataFrame:
    """Records mapped to ``term`` or to a Subject of ``edges`` whose Object is ``term``."""
    spark = mappings.sparkSession
    terms = spark.createDataFrame([(term,)], "via string")
    return search_terms(mappings, subclass_terms(edges.where(F.col("Object") == F.lit(term)), terms))


WORD = r"[\p{L}\p{M}\p{Nd}]+"


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case, sorted; none for a null text."""
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))))
    return F.coalesce(words, F.array().cast("array<string>"))


def word_pairs(words: Column) -> Column:
    """All pairs of a sorted array of words, each as one text."""
    return F.flatten(F.transform(words, lambda w, i: F.transform(F.slice(words, i + 2, F.size(words)), lambda v: F.concat_ws(" ", w, v))))


def texts_with_words(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """(Subject, text) pairs where the text holds every word of the label, from (Subject, wanted) and (text, words).

    A label is compared only with the texts that hold its rarest pair of words, or its only word.
    """
    # pairs and sets of words travel as numbers; whether a text holds all words is tested on the words themselves
    keys = F.concat("words", word_pairs(F.col("words")))
    keyed = texts.select("text", F.explode(F.transform(keys, lambda k: F.xxhash64(k))).alias("key"))
    spread = keyed.groupBy("key").agg(F.count("*").alias("spread"))
    # labels with the same words find the same texts
    sets = labels.select("wanted").distinct()
    keys = F.when(F.size("wanted") > 1, word_pairs(F.col("wanted"))).otherwise(F.col("wanted"))
    each = sets.select("wanted", F.explode(F.transform(keys, lambda k: F.xxhash64(k))).alias("key")).join(spread, "key")
    # a pair that no text holds leaves its label without texts
    each = each.groupBy("wanted").agg(F.min(F.struct("spread", "key")).alias("r"), F.count("*").alias("known"))
    pairs = F.when(F.size("wanted") > 1, F.expr("size(wanted) * (size(wanted) - 1) / 2")).otherwise(1)
    rarest = each.where(F.col("known") == pairs).select("wanted", F.col("r.key").alias("key"))
    held = keyed.join(rarest, "key").select("wanted", "text").join(texts.select("text", "words"), "text")
    held = held.where(F.size(F.array_except("wanted", "words")) == 0).select("wanted", "text")
    return held.join(labels.select("Subject", "wanted"), "wanted").select("Subject", "text").distinct()


def gain_over_keywords(labels: DataFrame, records: DataFrame, mappings: DataFrame, entailed: DataFrame) -> DataFrame:
    """Per term: records found by its id with all subclasses, by the words of its label, by both, and by the id only.

    Records with the same words and the same mapped terms are handled as one.  Only records that a label's
    words find are looked up among those of its id.
    """
    terms = mappings.where("MappedTermCURIE is not null").groupBy(F.col("SourceTermID").alias("id"))
    terms = terms.agg(F.array_sort(F.collect_set("MappedTermCURIE")).alias("terms"))
    none = F.array().cast("array<string>")
    profiles = records.select("id", distinct_words(F.col("trait")).alias("words")).join(terms, "id", "left")
    profiles = profiles.groupBy("words", F.coalesce("terms", none).alias("terms")).agg(F.count("*").alias("n"))
    profiles = checkpointed(profiles.withColumns({"text": F.xxhash64("words"), "mapped": F.xxhash64("terms")}))

    below = subclass_terms(entailed, labels.select(F.col("Subject").alias("via"))).withColumnRenamed("via", "Subject")
    mapped = profiles.groupBy("mapped", "terms").agg(F.sum("n").alias("n"))
    by_id = mapped.select("mapped", "n", F.explode("terms").alias("match")).join(below, "match").select("Subject", "mapped", "n").distinct()
    by_id = by_id.groupBy("Subject").agg(F.sum("n").alias("ontology_records"))

    texts = profiles.groupBy("text", "words").agg(F.sum("n").alias("n"))
    wanted = labels.select("Subject", distinct_words(F.col("Object")).alias("wanted"))
    found = checkpointed(texts_with_words(wanted, texts))
    by_word = found.join(texts.select("text", "n"), "text").groupBy("Subject").agg(F.sum("n").alias("keyword_records"))

    both = found.join(profiles.select("text", "mapped", "n", F.explode("terms").alias("match")), "text")
    both = both.join(below, ["Subject", "match"], "left_semi").select("Subject", "text", "mapped", "n").distinct()
    both = both.groupBy("Subject").agg(F.sum("n").alias("both_records"))

    rows = labels.select("Subject", "Object").join(by_id, "Subject", "left").join(by_word, "Subject", "left").join(both, "Subject", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("ontology_records", "keyword_records", "both_records")}
    return rows.withColumns(counts).withColumn("missed_by_keywords", F.expr("ontology_records - both_records"))
