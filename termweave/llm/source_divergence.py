"""How the vocabularies of a corpus's sources differ within each language.

Occurrences are counted in numpy inside the tasks: terms of up to 8 bytes become one 64-bit number, terms
of up to 16 bytes two, and both are sorted by radix and counted as runs.  Longer terms are sorted as
bytes, one bucket per length.  Spark adds the counts up; the divergence of two sources is a sum over
blocks of terms, each computed from a dense table of sources and terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.text_batches import joined_bytes, text_slices
from termweave.operators.materialize import broadcast_if_small, checkpointed

MIN_DOCUMENTS = 10
BEST_TERMS = 10
#: Shares are in parts of this.
SCALE = 1_000_000_000
COUNTED_BYTES = 8 << 20
#: Terms and sources whose shares are compared in one dense table.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 128

#: Terms are runs of letters (A to Z in lower case) and bytes of non-ASCII characters.
_LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint8)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by one or more arrays of 64-bit numbers, the last one most significant."""
    order = np.arange(len(words[0]))
    for word in words:
        digits = np.ascontiguousarray(word).view("<u2").reshape(-1, 4)
        for place in range(4):
            digit = digits[:, place]
            if (digit != digit[0]).any():  # a stable sort of 16-bit numbers is a radix sort
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms by length: where they begin, their bytes as a fixed-width array, and an order that groups equal ones."""
    inside = np.concatenate([[False], letters != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    padded = np.concatenate([letters, np.zeros(16, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(letters) + 9,), (1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    for n_words in (1, 2):
        at = begins[(sizes > 8 * n_words - 8) & (sizes <= 8 * n_words)]
        size = sizes[(sizes > 8 * n_words - 8) & (sizes <= 8 * n_words)]
        if len(at):
            packed = [words[at + 8 * i] & masks[np.minimum(size - 8 * i, 8)] for i in range(n_words)]
            yield at, np.stack(packed, axis=1).view(f"S{8 * n_words}").ravel(), radix_order(packed)
    for size in np.unique(sizes[sizes > 16]).tolist():
        at = begins[sizes == size]
        terms = np.lib.stride_tricks.sliding_window_view(letters, size)[at].view(f"S{size}").ravel()
        yield at, terms, np.argsort(terms, kind="stable")


def term_runs(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group, term, occurrences and texts with the term, bucket by bucket.

    ``groups`` gives the group number of each text, in ascending order.
    """
    data, starts = joined_bytes(texts)
    for begins, terms, order in _buckets(_LETTERS[data]):
        text = np.searchsorted(starts, begins[order], side="right") - 1
        group, terms = groups[text], terms[order]
        new = np.ones((2, len(terms)), dtype=bool)  # a new group or term begins, a new text or term begins
        other = terms[1:] != terms[:-1]
        new[0, 1:], new[1, 1:] = other | (group[1:] != group[:-1]), other | (text[1:] != text[:-1])
        first = np.flatnonzero(new[0])
        yield group[first], terms[first], np.diff(np.append(first, len(terms))), np.add.reduceat(new[1].astype(np.int64), first)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", COUNTED_BYTES):
        batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
        langs, sources = batch.column("lang"), batch.column("source")
        new = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(sources[1:], sources[:-1]))
        groups = np.concatenate([[0], np.cumsum(new.to_numpy(zero_copy_only=False))])
        firsts = np.searchsorted(groups, np.arange(groups[-1] + 1))
        for group, terms, times, texts in term_runs(batch.column("text"), groups):
            rows = pa.array(firsts[group])
            columns = [langs.take(rows), sources.take(rows), pa.array(terms.tolist(), pa.binary()), pa.array(times), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "texts"])


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Kept terms by lang and source: n occurrences there, lang_n in the language.

    A language keeps the terms that at least ``min_documents`` of its documents hold.  ``first`` is true in one row of each term and language.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count, "lang string, source string, term binary, n long, texts long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    term = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("lang_texts", F.sum("texts").over(term))
        .where(F.col("lang_texts") >= min_documents)
        .select(
            "lang", "source", F.col("term").cast("string").alias("term"), "n",
            F.sum("n").over(term).alias("lang_n"), (F.min("source").over(term) == F.col("source")).alias("first"),
        )
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs n times among ``total`` occurrences of ``terms`` kept terms."""
    wide = [c.cast("decimal(20,0)") for c in (n + 2, total + 2 * terms)]
    return F.call_function("div", wide[0] * F.lit(SCALE), wide[1]) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(table: pa.Table) -> pa.Table:
    """Differences of all pairs of sources in one block, summed over its terms.

    Rows without a term name a source, its block, the share of terms it lacks and the kept terms of the block.
    """
    absent = table.filter(table["term"].is_null())
    held = table.filter(table["term"].is_valid())
    sources = absent["source"].combine_chunks()
    side = absent["side"].to_numpy()
    lacking = absent["share"].to_numpy()
    terms = held["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(lacking[:, None], len(terms.dictionary) + 1, axis=1)  # the last column stands for terms no source here has
    shares[pc.index_in(held["source"].combine_chunks(), sources).to_numpy(), terms.indices.to_numpy()] = held["share"].to_numpy()
    unseen = int(absent["terms"][0].as_py()) - len(terms.dictionary)
    low, high = (table[c][0].as_py() for c in ("low", "high"))
    a, b, value = [], [], []
    for i in np.flatnonzero(side == low).tolist():
        others = np.flatnonzero(side == high)
        others = others[others != i]
        difference = (shares[others] - shares[i]) ** 2 // (shares[others] + shares[i])
        sums = difference[:, :-1].sum(axis=1) + unseen * difference[:, -1]
        a += [i] * len(others)
        b += others.tolist()
        value += sums.tolist()
    if low != high:  # the pairs of two blocks are computed once
        a, b, value = a + b, b + a, value * 2
    rows = pa.array(a, pa.int64()), pa.array(b, pa.int64())
    langs = pa.repeat(table["lang"][0], len(a))
    return pa.table({"lang": langs, "source": sources.take(rows[0]), "item": sources.take(rows[1]), "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, best: int = BEST_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source, and the terms it uses most above the language.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item is another source and value
    the sum of (p - q)**2 / (p + q) over all terms of the language, p and q being the smoothed shares of
    a term in the two sources.  In part ``term`` the item is one of the ``best`` terms whose share exceeds that in
    the language.  Larger values rank first, equal ones by item.  Null lang, source and text count as
    empty; repeated rows count as often as they occur; a language without terms has pairs of value 0.
    """
    counts = checkpointed(term_counts(documents, min_documents))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = counts.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("n").alias("lang_total")
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "terms", "lang_total")]
    sizes = groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").select("lang", "source", *zero)
    per_lang = F.count("*").over(Window.partitionBy("lang"))
    sizes = checkpointed(
        sizes.withColumn("sides", F.ceil(per_lang / BLOCK_SOURCES).cast("int"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("source"), F.col("sides")).cast("int"))
    )
    shares = counts.join(broadcast_if_small(sizes), ["lang", "source"]).select(
        "*",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"),
    )

    block_terms = shares.where("first").groupBy("lang", "block").agg(F.count("*").alias("in_block"))
    absent = (
        sizes.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(block_terms, ["lang", "block"], "left")
        .select(
            "lang", "source", "sides", "side", "block", F.lit(None).cast("string").alias("term"),
            F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("share"),
            F.coalesce("in_block", F.lit(0)).alias("terms"),
        )
    )
    rows = absent.unionByName(shares.select("lang", "source", "sides", "side", "block", "term", "share", F.lit(0).alias("terms")))
    other = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    blocks = other.select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    pairs = (
        blocks.groupBy("lang", "block", "low", "high")
        .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    high = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _difference(F.col("share"), F.col("lang_share")).alias("value")
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", ranks).withColumn("part", F.lit("pair")).select(columns)
        .unionByName(high.withColumn("rank", ranks).where(F.col("rank") <= best).withColumn("part", F.lit("term")).select(columns))
    )
