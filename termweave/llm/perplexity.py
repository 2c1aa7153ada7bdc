"""Quality rules for documents: word and line statistics, and perplexity bands per language.

Spark counts the character n-grams of every document.  A modified Kneser-Ney model of each language is
kept in sorted arrays of n-gram codes.  Documents whose perplexity lies outside the band of their
language are rejected, above it as noise and below it as filler.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.text_batches import joined_bytes, text_slices
from termweave.operators.materialize import broadcast_if_small, checkpointed

ORDER = 4
SYMBOL_BITS = 7
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Width of a band, in robust standard deviations of the documents of the language.
BAND_WIDTH = 4.5
#: Below about this many characters a document's perplexity is uncertain, and its band wider.
SURE_CHARS = 200
#: Perplexities are compared as bits per character in steps of this size.
STEP = 0.01

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"


def _symbol_table() -> np.ndarray:
    """White space 0, digits 1, letters and punctuation 2 to 85, bytes of other characters folded into the rest."""
    table, free = np.zeros(256, dtype=np.int32), 2
    for b in range(33, 127):
        table[b] = 1 if 48 <= b <= 57 else free
        free += not 48 <= b <= 57
    table[128:] = free + np.arange(128) % (2**SYMBOL_BITS - free)
    return table


_SYMBOL_OF = _symbol_table()


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, as a number, and the offset where each text begins.

    Before its first byte a text is taken to be white space; one line end follows each text.
    """
    data, starts = joined_bytes(texts)
    symbols = _SYMBOL_OF[data]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back] << SYMBOL_BITS * back
    for nth in range(ORDER - 1):  # the first bytes must not see the text before
        at = starts[:-1] + nth
        at = at[at < starts[1:]]
        codes[at] &= (1 << SYMBOL_BITS * (nth + 1)) - 1
    return codes, starts


def count_grams(documents: DataFrame) -> DataFrame:
    """How often each language has each n-gram: lang, code, n.  A null language counts as the empty one."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in text_slices(batches, "text"):
            for lang in batch.column("lang").unique().to_pylist():
                codes, _ = gram_codes(batch.column("text").filter(pa.compute.equal(batch.column("lang"), lang)))
                found, n = np.unique(codes, return_counts=True)
                if lang in seen:
                    both = np.concatenate([seen[lang][0], found])
                    found, where = np.unique(both, return_inverse=True)
                    n = np.bincount(where, weights=np.concatenate([seen[lang][1], n])).astype(np.int64)
                seen[lang] = found, n
        for lang, (found, n) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32))), pa.array(found), pa.array(n)], ["lang", "code", "n"]
            )

    rows = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return rows.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated modified Kneser-Ney model over symbol codes.

    For every order there is a sorted array of codes with the log-probability of their last symbol,
    and a sorted array of contexts with the weight left to shorter ones.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        levels = [(codes, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            # a shorter n-gram counts once for every symbol it follows
            shorter, n = np.unique(levels[-1][0] & ((1 << SYMBOL_BITS * order) - 1), return_counts=True)
            levels.append((shorter, n.astype(np.float64)))
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        lower_codes, lower_p = np.arange(1 << SYMBOL_BITS), np.full(1 << SYMBOL_BITS, 2.0**-SYMBOL_BITS)
        for order, (level_codes, n) in enumerate(reversed(levels), 1):
            discount = self._discounts(n)[np.minimum(n, 3).astype(np.int64)]
            contexts, first = np.unique(level_codes >> SYMBOL_BITS, return_index=True)
            total, left = np.add.reduceat(n, first), np.add.reduceat(discount, first)
            of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(n))))
            shorter = level_codes & ((1 << SYMBOL_BITS * max(order - 1, 1)) - 1)
            p = (n - discount + left[of] * lower_p[np.searchsorted(lower_codes, shorter)]) / total[of]
            self.grams.insert(0, (level_codes.astype(np.int32), np.log2(p).astype(np.float32)))
            self.contexts.insert(0, (contexts.astype(np.int32), np.log2(left / total).astype(np.float32)))
            lower_codes, lower_p = level_codes, p

    @staticmethod
    def _discounts(n: np.ndarray) -> np.ndarray:
        """What is taken off counts of one, two, and three or more, from how many n-grams have small counts."""
        n1, n2, n3, n4 = (float((n == k).sum()) for k in (1, 2, 3, 4))
        if not (n1 and n2 and n3):
            return np.array([0.0, 0.5, 0.75, 0.9])
        y = n1 / (n1 + 2 * n2)
        found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])

    def log2_p(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the last symbol of each code after the symbols before it."""
        out = np.zeros(len(codes), dtype=np.float32)
        left = np.arange(len(codes))
        for order, grams, contexts in zip(range(ORDER, 0, -1), self.grams, self.contexts):
            codes = codes & ((1 << SYMBOL_BITS * order) - 1)
            found, values = _look_up(grams, codes)
            out[left[found]] += values
            left, codes = left[~found], codes[~found]
            if not len(left):
                return out
            # the context, if it was ever seen, leaves some weight to shorter ones
            found, values = _look_up(contexts, codes >> SYMBOL_BITS)
            out[left[found]] += values
        out[left] -= SYMBOL_BITS
        return out


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table has, and their values."""
    keys, values = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, values[at[found]]


def fit_models(documents: DataFrame) -> dict[str, KneserNey]:
    """One model per language from the counts over all documents.

    A language has at most 2**28 codes, and in practice some hundred thousand, whatever the number of documents.
    """
    table = count_grams(documents).toArrow()
    langs = table.column("lang").combine_chunks().dictionary_encode() if table.num_rows else pa.array([], pa.string()).dictionary_encode()
    of = langs.indices.to_numpy()
    codes, n = table.column("code").to_numpy(), table.column("n").to_numpy()
    models = {}
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        mine = np.flatnonzero(of == i)
        mine = mine[np.argsort(codes[mine])]
        models[lang] = KneserNey(codes[mine], n[mine])
    return models


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbol characters, repeated lines, and words in repeated runs of five."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, _WHITE))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    n_repeated = 0
    if len(set(runs)) < len(runs):
        times = Counter(runs)
        upto = 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                n_repeated += i + 5 - max(i, upto)
                upto = i + 5
    return len(words), len(text) - spaces, n_symbols, len(lines) - len(set(lines)), n_repeated


def score_documents(documents: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """Statistics of every document and its bits per character in the model of its language (null without text)."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            statistics = np.array([text_statistics(t or "") for t in texts.to_pylist()], dtype=np.int64).reshape(-1, 5)
            bits = np.full(batch.num_rows, np.nan)
            for lang in batch.column("lang").unique().to_pylist():
                mine = pa.compute.equal(batch.column("lang"), lang)
                codes, starts = gram_codes(texts.filter(mine))
                sums = np.concatenate([[0], np.cumsum(models[lang].log2_p(codes), dtype=np.float64)])
                sizes = np.diff(starts)
                mean = -np.diff(sums[starts]) / sizes
                bits[mine.to_numpy(zero_copy_only=False)] = np.where(sizes > 1, mean, np.nan)
            columns = [batch.column("doc_id"), batch.column("lang"), *(pa.array(c) for c in statistics.T)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bits, from_pandas=True)], ["doc_id", "lang", *names, "bits"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return rows.mapInArrow(score, f"doc_id {id_type}, lang string, {', '.join(f'{n} long' for n in names)}, bits double")


def perplexity_bands(scored: DataFrame) -> DataFrame:
    """Centre and spread of bits per character in each language: median, and scaled median deviation from it.

    Both come from exact counts per step of ``STEP`` bits.
    """
    steps = scored.where("bits is not null and n_words >= 10").groupBy("lang", F.round(F.col("bits") / STEP).alias("step")).count()
    centre = steps.groupBy("lang").agg(F.expr("percentile(step, 0.5, count)").alias("centre"))
    apart = steps.join(centre, "lang").withColumn("apart", F.abs(F.col("step") - F.col("centre")))
    return apart.groupBy("lang").agg(
        (F.first("centre") * STEP).alias("centre"),
        (F.greatest(F.expr("percentile(apart, 0.5, count)"), F.lit(1.0)) * STEP * 1.4826).alias("spread"),
    )


def quality_report(documents: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    A document fails the base rules with fewer than ten words, or with more than a fifth of its words
    in repeated five-word runs.  The others are kept if their bits per character lie in the band of
    their language.  Null texts have no words; a null language has its own model and band.
    """
    scored = checkpointed(score_documents(documents, fit_models(documents)))
    judged = scored.join(broadcast_if_small(perplexity_bands(scored)), "lang", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    margin = BAND_WIDTH * F.col("spread") * F.sqrt(1 + SURE_CHARS / F.greatest("word_chars", F.lit(1)))
    inside = F.coalesce(F.abs(F.col("bits") - F.col("centre")) <= margin, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
        F.pow(F.lit(2.0), "bits").alias("perplexity"), "centre", "spread", "bits",
    )
