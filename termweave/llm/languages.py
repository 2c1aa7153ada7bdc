"""Languages of documents as a mixture, from byte n-grams.

Labelled documents give each language a distribution of n-grams.  A document is read as a mixture of
languages: expectation-maximisation estimates which share of its words each language explains, and a
penalty per language decides how many of them the document is granted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.text_batches import SLICE_BYTES, free_name, joined_bytes, text_slices
from termweave.operators.materialize import broadcast_if_small

GRAM_BYTES = 4
BUCKETS = 1 << 15
SMOOTHING = 0.5
ROUNDS = 8
#: Log-likelihood that one more language must add, for each doubling of the number of words.
PENALTY = 2.0
#: Labelled documents read per language, about; a fixed hash of their ids picks them.
TRAINING_DOCUMENTS = 4000
UNKNOWN = "und"

_SPACE = 32


def _letter_table() -> np.ndarray:
    """ASCII letters in lower case and all bytes of non-ASCII characters; everything else parts words."""
    table = np.full(256, _SPACE, dtype=np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalpha():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


_LETTERS = _letter_table()


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the position where each word's n-grams begin, and the words before each text.

    An n-gram ends at every letter of a word and at the space behind it, and may reach back into the
    word before.
    """
    data, starts = joined_bytes(texts)
    letters = _LETTERS[data]
    keep = letters != _SPACE
    keep[1:] |= keep[:-1]  # the first separator behind a word stays
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    letters = letters[keep]
    value = letters.astype(np.uint32)
    code = value.copy()
    for back in range(1, GRAM_BYTES):
        code[back:] += value[:-back] * np.uint32(pow(0x01000193, back, 2**32))
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
    is_start = letters != _SPACE
    is_start[1:] &= letters[:-1] == _SPACE
    words_before = np.concatenate([[0], np.cumsum(is_start)])
    return code.astype(np.int32), np.flatnonzero(is_start), words_before[kept_before[starts]]


@dataclass
class LanguageModel:
    """Log-probability of every n-gram bucket (rows) under every language (columns)."""

    languages: list[str]
    log_p: np.ndarray


def _is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count n-grams per language in rows of (doc_id, text, lang); rows without text or lang are left out.

    Languages with more than ``documents_per_language`` rows are sampled down to about that number by
    a hash of doc_id.  The counts are at most one row per language and bucket.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    sampled = rows.join(broadcast_if_small(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("count") < F.lit(documents_per_language << 20)
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            for lang in batch.column("lang").unique().to_pylist():
                mine = pa.compute.equal(batch.column("lang"), lang)
                codes, _, _ = word_grams(batch.column("text").filter(mine))
                totals[lang] = totals.get(lang, 0) + np.bincount(codes, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counted = sampled.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    column_of = {lang: i for i, lang in enumerate(languages)}
    columns = np.array([column_of[lang] for lang in table.column("lang").to_pylist()], dtype=np.int64)
    counts[table.column("bucket").to_numpy(), columns] += table.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(words: np.ndarray, doc_of: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood these reach.

    ``words`` has the likelihood of each word under each language, relative to its best one.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = words * shares[doc_of]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
    fit = np.log(np.einsum("ij,ij->i", words, shares[doc_of]))
    return shares, np.add.reduceat(fit, first)


def language_shares(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language in each text (zero where it is not granted), and the share no language explains.

    Texts without words get zeros only.
    """
    n, k = len(texts), len(model.languages)
    out, unexplained = np.zeros((n, k)), np.zeros(n)
    codes, begins, words_before = word_grams(texts)
    has_words = np.flatnonzero(np.diff(words_before))
    if not len(has_words) or not k:
        return out, unexplained
    # n-grams overlap, so each letter is counted that many times
    log_p = np.add.reduceat(model.log_p[codes], begins, axis=0) / GRAM_BYTES
    sizes = np.diff(np.append(begins, len(codes)))
    best = log_p.max(axis=1)
    # a word less likely than random letters under every language belongs to none
    by_chance = best < sizes * np.float32(-np.log(BUCKETS) / GRAM_BYTES)
    words = np.maximum(np.exp(log_p - best[:, None]), np.float32(1e-6))
    first = words_before[has_words]
    n_words = np.diff(np.append(first, len(begins)))
    doc_of = np.repeat(np.arange(len(has_words)), n_words)
    unexplained[has_words] = np.add.reduceat(by_chance * sizes, first) / np.add.reduceat(sizes, first)

    everything = np.ones((len(has_words), k), dtype=np.float32)
    shares, _ = _mixture(words, doc_of, first, everything)
    ranked = np.argsort(-shares, axis=1, kind="stable")
    penalty = PENALTY * np.log2(n_words + 1)
    chosen = np.zeros_like(shares)
    reached = np.full(len(has_words), -np.inf)
    open_docs = np.arange(len(has_words))
    for size in range(1, k + 1):  # add languages by share while the gain is worth the penalty
        part = np.isin(doc_of, open_docs) if len(open_docs) < len(has_words) else slice(None)
        counts = n_words[open_docs]
        begin = np.cumsum(counts) - counts
        allowed = np.zeros((len(open_docs), k), dtype=np.float32)
        np.put_along_axis(allowed, ranked[open_docs, :size], 1.0, axis=1)
        fitted, likelihood = _mixture(words[part], np.repeat(np.arange(len(open_docs)), counts), begin, allowed)
        value = likelihood - size * penalty[open_docs]
        better = value > reached[open_docs]
        chosen[open_docs[better]], reached[open_docs[better]] = fitted[better], value[better]
        open_docs = open_docs[better]
        if not len(open_docs):
            break
    out[has_words] = chosen
    return out, unexplained


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score, languages and unexplained to every row, from its whole text alone.

    ``languages`` lists the granted languages with their shares, largest first; the first is
    ``lang_pred`` and its share the ``score``.  ``unexplained`` is the share of text that is less
    likely than chance in every learned language.  A text that is null or has no letter gets `und`,
    score 0 and no languages.  Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "languages", "unexplained"]
    others = [c for c in documents.columns if c not in added]
    has_letter = free_name("has_letter", documents.columns)
    share = pa.struct([("lang", pa.string()), ("share", pa.float64())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        per_slice = SLICE_BYTES // max(4, len(model.languages))
        for batch in text_slices(batches, "text", per_slice):
            shares, unexplained = language_shares(batch.column("text"), model)
            order = np.argsort(-shares, axis=1, kind="stable").tolist()
            lists = []
            for letters, ranked, row in zip(batch.column(has_letter).to_pylist(), order, shares.tolist()):
                granted = [{"lang": model.languages[i], "share": row[i]} for i in ranked if row[i] > 0]
                if letters and not granted and model.languages:
                    granted = [{"lang": model.languages[ranked[0]], "share": 0.0}]
                lists.append(granted if letters else [])
            columns = [batch.column(c) for c in others]
            columns += [pa.array([x[0]["lang"] if x else UNKNOWN for x in lists], pa.string())]
            columns += [pa.array([min(1.0, x[0]["share"]) if x else 0.0 for x in lists], pa.float64())]
            columns += [pa.array(lists, pa.list_(share)), pa.array(unexplained, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, *added])

    fields = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in others)
    rows = documents.select(*(F.col(f"`{c}`") for c in others), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(has_letter))
    return rows.mapInArrow(
        predict, f"{fields}lang_pred string, score double, languages array<struct<lang:string,share:double>>, unexplained double"
    )


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    labelled = documents.select("doc_id", "text", "lang").where(~_is_held_out(F.col("doc_id")))
    predicted = predict_languages(documents.select("doc_id", "text"), fit_languages(labelled))
    return predicted.select("doc_id", _is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages", "unexplained")
