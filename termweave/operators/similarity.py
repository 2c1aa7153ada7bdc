"""Text similarity of free-text traits to term texts: TF-IDF over character 3-grams.

Texts are normalised (lower case, runs of anything but letters and digits
become one space, outer spaces removed) and padded with one space on each
side; their features are the overlapping 3-character substrings.  Weights
are term frequency times a smoothed inverse document frequency over the term
texts, and every vector is scaled to unit length, so the score of a pair is
their cosine similarity.

Scoring never pairs every trait with every term text (prefix filtering).
All 3-grams are ranked in one global order, most common among the term
texts last.  Every vector, trait or term text, keeps only its rarer 3-grams:
from the common end, 3-grams are left out while their joint weight (the root
of the sum of squared weights) stays below the score threshold.  If a trait
and a term text share no kept 3-gram, each shared 3-gram lies in the left-out
tail of the side whose tail starts earlier in the global order, so their
score is below the threshold.  Joining kept 3-grams therefore finds every
pair that can qualify.  The 3-grams shared by most texts, the hot keys of the
join, are exactly the ones left out.

Only the best match counts, so each trait gets a bound of its own first: the
score of a term text that shares neighbouring words with it, or 1 if it equals
one.  Each kept 3-gram carries the joint weight of itself and all more common
ones.  What a pair can still score from a shared 3-gram on is at most the
product of the two, so a trait meets only the term texts that can reach its bound.

Each kept 3-gram brings along the weights of its text up to its own place in the
global order.  At the rarest 3-gram that a pair shares, these hold all its shared
3-grams, so the pair is scored right there, as part of a matrix product.  Only the
best matches found at each 3-gram are passed on: what is moved grows with the
texts and not with the pairs of texts that share something.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.operators.materialize import checkpointed

NGRAM = 3
SCORE_DECIMALS = 3
#: Sums of the same weights in another order may differ by less than this.
ROUNDING = 1e-9
#: Documents that give a query its first bound, per pair of words.
PROMISING = 8
#: Documents with a 3-gram for which its queries are dealt to one more part.
PART_DOCUMENTS = 8192
#: Queries and documents in one matrix product.
PRODUCT_QUERIES, PRODUCT_DOCUMENTS = 256, 1024


def normalised_text(text: Column) -> Column:
    """Lower case, non-alphanumeric runs to one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def ngrams(text: Column, n: int = NGRAM) -> Column:
    """Array of the overlapping n-character substrings of ' ' + text + ' '."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - F.lit(n - 1), F.lit(1))),
        lambda i: F.substring(padded, i, n),
    )


def term_frequencies(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, gram, tf) for the distinct normalised texts of ``texts``.

    Texts are dealt out by key before they are cut, so their 3-grams need not be moved to be counted and weighed.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select(key, text).repartition(parts, key).select(key, F.explode(ngrams(F.col(text))).alias("gram"))
        .groupBy(key, "gram")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def idf_table(doc_tf: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """(gram, idf) over the documents of ``doc_tf`` and the idf of a gram no document has."""
    n_docs = doc_tf.select(key).distinct().count()
    df = doc_tf.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("gram", "df", (F.log((F.lit(1.0 + n_docs)) / (F.col("df") + 1.0)) + 1.0).alias("idf"))
    unseen = F.lit(math.log(1.0 + n_docs) + 1.0)
    return idf, unseen


def unit_vectors(tf: DataFrame, idf: DataFrame, key: str, unseen: Column) -> DataFrame:
    """(key, gram, df, w, rest): tf-idf weights scaled to unit length per key.

    ``rest`` is the sum of the squared weights of the 3-gram and of those before it in the global order,
    which begins with the most common (df over the term texts, ties by the 3-gram).
    """
    weighted = tf.join(idf, "gram", "left").select(
        key, "gram", F.coalesce("df", F.lit(0)).alias("df"), (F.col("tf") * F.coalesce("idf", unseen)).alias("w")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    scaled = weighted.select(key, "gram", "df", (F.col("w") / norm).alias("w"))
    order = Window.partitionBy(key).orderBy(F.col("df").desc(), F.col("gram")).rowsBetween(Window.unboundedPreceding, 0)
    return scaled.select(key, "gram", "df", "w", F.sum(F.col("w") * F.col("w")).over(order).alias("rest"))


def word_runs(text: Column) -> Column:
    """Pairs of neighbouring words of a normalised text, or its only word."""
    words = F.split(text, " ")
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.array_join(F.slice(words, i, 2), " "))
    return F.array_distinct(F.when(F.size(words) > 1, pairs).otherwise(words))


def pair_scores(pairs: DataFrame, q_vec: DataFrame, d_vec: DataFrame, q_key: str, d_key: str) -> DataFrame:
    """(q, d, score): the cosine similarity of each pair, over all their shared 3-grams."""
    return (
        pairs.join(q_vec.select(q_key, "gram", F.col("w").alias("wq")), q_key)
        .join(d_vec.select(d_key, "gram", F.col("w").alias("wd")), [d_key, "gram"])
        .groupBy(q_key, d_key)
        .agg(F.sum(F.col("wq") * F.col("wd")).alias("score"))
    )


def promising_pairs(queries: DataFrame, documents: DataFrame, q_key: str, d_key: str) -> DataFrame:
    """One document for each query that shares neighbouring words with one, so that a good score is known early.

    Of each pair of words only the shortest ``PROMISING`` documents are looked at.
    """
    shortest = Window.partitionBy("run").orderBy(F.length("text"), d_key)
    heads = documents.select(d_key, "text", F.explode(word_runs(F.col("text"))).alias("run"))
    heads = heads.withColumn("place", F.row_number().over(shortest)).where(F.col("place") <= PROMISING)
    shared = queries.select(q_key, F.explode(word_runs(F.col("text"))).alias("run")).join(heads, "run")
    shared = shared.groupBy(q_key, d_key).agg(F.count("*").alias("n"), F.min(-F.length("text")).alias("short"))
    best = shared.groupBy(q_key).agg(F.max(F.struct("n", "short", d_key)).alias("b"))
    return best.select(q_key, F.col(f"b.{d_key}").alias(d_key))


def gram_number(gram: Column) -> Column:
    """The three characters of a 3-gram as one number."""
    codes = [F.ascii(F.substring(gram, i, 1)).cast("long") for i in (1, 2, 3)]
    return F.shiftleft(codes[0], 42) + F.shiftleft(codes[1], 21) + codes[2]


def kept_grams(vectors: DataFrame, key: str, least: Column, bounds: DataFrame | None = None) -> DataFrame:
    """(number, df, rest, key, vector) of the 3-grams each vector keeps, and the columns of ``bounds``, which has one row per key.

    Those that come first in the global order are left out while the sum of their squared weights stays
    below ``least`` squared.  ``vector`` holds the weights up to the 3-gram's place in that order.
    """
    entry = F.struct(gram_number(F.col("gram")).alias("number"), "df", "w", "rest")
    whole = vectors.groupBy(key).agg(F.collect_list(entry).alias("entries"))
    if bounds is not None:
        whole = whole.join(bounds, key)
    kept = whole.withColumn("kept", F.explode(F.filter("entries", lambda e: e["rest"] >= least * least)))
    before = F.filter("entries", lambda e: e["rest"] <= F.col("kept.rest"))
    vector = F.transform(before, lambda e: F.struct(e["number"].alias("number"), e["w"].alias("w")))
    return kept.select("kept.number", "kept.df", "kept.rest", vector.alias("vector"), *[c for c in whole.columns if c != "entries"])


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 3-gram and weight of every entry of a column of vectors."""
    flat = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), np.diff(vectors.offsets.to_numpy()))
    return rows, flat.field("number").to_numpy(), flat.field("w").to_numpy()


def _matrix(vectors: pa.Array, numbers: np.ndarray) -> np.ndarray:
    """The vectors as rows of a matrix with one column for each of the sorted 3-grams ``numbers``."""
    rows, grams, weights = _entries(vectors)
    places = np.minimum(np.searchsorted(numbers, grams), len(numbers) - 1)
    known = numbers[places] == grams
    out = np.zeros((len(vectors), len(numbers)))
    out[rows[known], places[known]] = weights[known]
    return out


def _closest(queries: pa.RecordBatch, documents: pa.RecordBatch, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and documents and their scores, for the documents within ``margin`` of each query's best.

    Both are ordered by ``place``: documents fall in what they can reach, queries rise in what they need.
    """
    need, least = queries.column("place").to_numpy(), queries.column("least").to_numpy()
    reach = documents.column("place").to_numpy()
    numbers = np.unique(_entries(queries.column("vector"))[1])
    left = _matrix(queries.column("vector"), numbers)
    found, best = [], least.copy()
    for start in range(0, int(np.searchsorted(reach, -need[0], side="right")), PRODUCT_DOCUMENTS):
        scores = left @ _matrix(documents.column("vector").slice(start, PRODUCT_DOCUMENTS), numbers).T
        best = np.maximum(best, scores.max(axis=1) - margin)
        q, d = np.nonzero(scores >= best[:, None])
        found.append((q, d + start, scores[q, d]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    q, d, score = (np.concatenate(part) for part in zip(*found))
    good = score >= best[q]
    return q[good], d[good], score[good]


def _matches(batches: Iterable[pa.RecordBatch], q_key: str, d_key: str, margin: float) -> Iterator[pa.RecordBatch]:
    """(q, d, score) of the best documents at each 3-gram; its documents come before its queries."""
    group, documents = None, []
    for batch in batches:
        number, part, place = (batch.column(c).to_numpy() for c in ("number", "part", "place"))
        edges = np.flatnonzero((number[1:] != number[:-1]) | (part[1:] != part[:-1]) | ((place[1:] < 0) != (place[:-1] < 0))) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(number)]):
            if start == stop:
                continue
            if group != (number[start], part[start]):
                group, documents = (number[start], part[start]), []
            if place[start] < 0:
                documents.append(batch.slice(start, stop - start))
                continue
            if not documents:
                continue
            documents = [pa.concat_batches(documents)] if len(documents) > 1 else documents
            for first in range(start, stop, PRODUCT_QUERIES):
                queries = batch.slice(first, min(PRODUCT_QUERIES, stop - first))
                q, d, score = _closest(queries, documents[0], margin)
                if len(q):
                    keys = [queries.column(q_key).take(pa.array(q)), documents[0].column(d_key).take(pa.array(d))]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(score)], [q_key, d_key, "score"])


def candidate_pairs(
    queries: DataFrame, documents: DataFrame, q_vec: DataFrame, d_vec: DataFrame, threshold: float, q_key: str, d_key: str
) -> DataFrame:
    """(q, d, score) of every query's best matches that score ``threshold`` or more after rounding.

    Documents whose scores may be equal after rounding are all kept.
    """
    half = 0.5 * 10 ** (-SCORE_DECIMALS)
    bound, margin = max(threshold - half - ROUNDING, 0.0), 2 * half + ROUNDING
    known = documents.select("text", F.lit(max(1 - half - ROUNDING, bound)).alias("equal")).distinct()
    reached = pair_scores(promising_pairs(queries, documents, q_key, d_key), q_vec, d_vec, q_key, d_key)
    reached = reached.select(q_key, (F.col("score") - margin).alias("reached")).hint("merge")
    least = queries.join(known, "text", "left").join(reached, q_key, "left")
    least = least.select(q_key, F.greatest("equal", "reached", F.lit(bound)).alias("least")).hint("merge")

    # the queries of a 3-gram that many documents have are dealt to parts, each of which gets all these documents
    parts = F.floor(F.col("df") / PART_DOCUMENTS).cast("int") + 1
    part = F.pmod(F.xxhash64(q_key), parts).cast("int")
    needs = F.col("least") * F.col("least") / F.col("rest")
    probes = kept_grams(q_vec, q_key, F.col("least"), least).where("df > 0")
    probes = probes.select("number", part.alias("part"), needs.alias("place"), "least", q_key, "vector")
    postings = kept_grams(d_vec, d_key, F.lit(bound)).select(
        "number", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), (-F.col("rest")).alias("place"), d_key, "vector"
    )
    both = postings.unionByName(probes, allowMissingColumns=True)
    both = both.repartition("number", "part").sortWithinPartitions("number", "part", "place")
    schema = T.StructType([q_vec.schema[q_key], d_vec.schema[d_key], T.StructField("score", T.DoubleType())])
    found = both.mapInArrow(lambda batches: _matches(batches, q_key, d_key, margin), schema)
    # at other 3-grams than the rarest one, a pair has only a part of its score
    found = found.groupBy(q_key, d_key).agg(F.max("score").alias("score"))
    best = F.max("score").over(Window.partitionBy(q_key))
    return found.withColumn("best", best).where(F.col("score") >= F.col("best") - margin).drop("best")


def best_matches(
    queries: DataFrame, documents: DataFrame, threshold: float, q_key: str = "q", d_key: str = "d"
) -> DataFrame:
    """(q, d, score) of the best document per query text, score rounded, at or above ``threshold``.

    ``queries`` holds (q, text) and ``documents`` (d, text, rank): the
    smallest ``rank`` wins among equal rounded scores.  Texts are already
    normalised and distinct per key.
    """
    # numbers stand for the texts, which would be repeated with each 3-gram otherwise; the hints keep both
    # tables, which many joins read, from being sent through the driver once for each of them
    documents = documents.select(d_key, "text", "rank").withColumn("d_no", F.monotonically_increasing_id())
    queries = queries.select(q_key, "text").withColumn("q_no", F.monotonically_increasing_id())
    documents, queries = checkpointed(documents).hint("merge"), checkpointed(queries).hint("merge")
    d_tf = checkpointed(term_frequencies(documents, "d_no", "text"))
    idf, unseen = idf_table(d_tf, "d_no")
    # both vector tables are read by the candidate join and the scoring; they are far larger than Spark
    # estimates from the texts, so without the hint it would collect and broadcast them
    d_vec = checkpointed(unit_vectors(d_tf, idf, "d_no", unseen)).hint("merge")
    q_vec = checkpointed(unit_vectors(term_frequencies(queries, "q_no", "text"), idf, "q_no", unseen)).hint("merge")
    pairs = candidate_pairs(queries, documents, q_vec, d_vec, threshold, "q_no", "d_no")
    scored = pairs.withColumn("score", F.round("score", SCORE_DECIMALS))
    scored = scored.where(F.col("score") >= F.lit(threshold))
    ranked = scored.join(documents.select("d_no", d_key, "rank"), "d_no")
    best = ranked.groupBy("q_no").agg(F.min(F.struct((-F.col("score")).alias("s"), "rank", d_key)).alias("b"))
    best = best.join(queries.select("q_no", q_key), "q_no")
    return best.select(q_key, F.col(f"b.{d_key}").alias(d_key), (-F.col("b.s")).alias("score"))
