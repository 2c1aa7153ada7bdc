"""Passages that documents repeat, found by hashing lines cut into phrases.

Every unit (a phrase, or a line without cuts) is normalised and hashed, and equal hashes are grouped
over all documents.  Lines are cut after the word with the smallest hash in every stretch of some words,
so a copied passage is cut alike wherever it stands, and holds a whole unit if it is twice as long.  The occurrence in the smallest doc_id, and there
the first, stays.  Other occurrences that follow each other are extended word by word to both sides, as
far as the text around them equals that around the occurrence that stays, and removed if the passage has
some length; removals are given as offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.text_batches import joined_bytes, run_hashes, text_slices
from termweave.operators.materialize import broadcast_if_small, checkpointed

#: Shorter passages are too common to say that a text was copied.
MIN_PASSAGE_WORDS = 25
#: Units of fewer words count as repeated only together with words before them, this many in all.
MIN_UNIT_WORDS = 4
#: Every stretch of so many words in a line has a word that ends a unit: the one with the smallest hash.
PHRASE_WORDS = 12
#: Words on each side of a unit of which one byte each is kept, to see early how far a match can go on.
SEEN_WORDS = 2
#: Characters beside a match that are compared first; where all are equal, more follow.
FIRST_CHARACTERS = 256


def _word_table() -> np.ndarray:
    """White space 0, other bytes as they are, A to Z in lower case."""
    table = np.arange(256, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] += np.uint64(32)
    table[[32, *range(9, 14)]] = 0
    return table


_WORD_BYTES = _word_table()


def _phrase_ends(words: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The last word of each line, and the word of smallest hash in each stretch within one line."""
    closes = np.append(line[1:] != line[:-1], True)
    if len(words) >= PHRASE_WORDS:
        smallest = np.lib.stride_tricks.sliding_window_view(words, PHRASE_WORDS).argmin(axis=1) + np.arange(len(words) - PHRASE_WORDS + 1)
        closes[smallest[line[: len(smallest)] == line[PHRASE_WORDS - 1 :]]] = True
    return closes


def text_units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, hash, start, end, number of words, first word, and words around each unit, in order.

    Offsets count code points.  Of two words before and two after, one byte each is given, the nearest lowest.
    """
    data, starts = joined_bytes(texts)
    values = _WORD_BYTES[data]
    inside = values > 0
    first = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    last = np.flatnonzero(inside & ~np.append(inside[1:], False))
    if not len(first):
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    words = run_hashes(values, first)
    line = np.searchsorted(np.flatnonzero(data == 10), first)  # every text ends with a line end
    ends = np.flatnonzero(_phrase_ends(words, line))
    begins = np.append(0, ends[:-1] + 1)
    n_words = ends - begins + 1
    text = np.searchsorted(starts, first[ends], side="right") - 1
    first_word = np.searchsorted(first, starts[text])
    short = n_words < MIN_UNIT_WORDS
    digests = run_hashes(words, begins)
    digests[short] = 0
    for back in range(MIN_UNIT_WORDS):
        at = ends[short] - back
        known = at >= first_word[short]
        digests[short] = digests[short] * np.uint64(0x9E3779B97F4A7C15) + np.where(known, words[at], np.uint64(back))
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    before = characters[starts[text]]
    # no word stands beyond the ends of a text
    upto = np.searchsorted(first, starts[text + 1])
    around = np.zeros(len(ends), dtype=np.uint64)
    for edge, step, low in ((begins, -1, 0), (ends, 1, 8 * SEEN_WORDS)):
        for k in range(SEEN_WORDS):
            at = edge + step * (k + 1)
            inside = (at >= first_word) & (at < upto)
            around |= np.where(inside, words[np.clip(at, 0, len(words) - 1)] >> np.uint64(56), np.uint64(0)) << np.uint64(low + 8 * k)
    places = characters[first[begins]] - before, characters[last[ends] + 1] - before
    return text, digests.view(np.int64), *places, n_words, begins - first_word, around.astype(np.uint32).view(np.int32)


def _units(documents: DataFrame) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            text, digests, start, end, words, word, around = text_units(batch.column("text"))
            unit = np.arange(len(text)) - np.searchsorted(text, text)
            counts = [pa.array(c, pa.int32()) for c in (unit, start, end, words, word)]
            columns = [pa.array(digests), batch.column("doc_id").take(pa.array(text)), *counts, pa.array(around)]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "unit", "start", "end", "words", "word", "around"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "digest long, doc_id long, unit int, start int, end int, words int, word int, around int"
    )


def _seen_alike(low: int) -> Column:
    """How many of the nearest words may be equal on one side: never too few, and SEEN_WORDS if all or more."""
    apart = F.shiftrightunsigned(F.col("around").bitwiseXOR(F.col("first.around")), low)
    return sum((apart.bitwiseAND((1 << 8 * k) - 1) == 0).cast("int") for k in range(1, SEEN_WORDS + 1))


_WORD = re.compile(r"[^ \t-\r]+")


def common_beginning(a: str, b: str, size: int) -> tuple[int, int, bool]:
    """How many words two texts have in common from their beginning, where the last of them ends in ``a``, and
    whether that is open because a text was cut at ``size`` characters."""
    n = end = 0
    for x, y in zip(_WORD.finditer(a), _WORD.finditer(b)):
        if x.end() == size or y.end() == size:
            return n, end, True
        if x.group().encode().lower() != y.group().encode().lower():
            return n, end, False
        n, end = n + 1, x.end()
    return n, end, size in (len(a), len(b))


def _extensions(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Words and characters by which each run goes on: doc_id, run, more_left, and more_right from its last unit on."""

    def side(name: str) -> DataFrame:
        end = F.col(name)
        columns = F.lit(name == "left").alias("left"), end["own"].alias("at"), end["doc_id"].alias("kept"), end["at"].alias("kept_at")
        return runs.where(end["alike"] > 0).select("doc_id", "run", *columns)

    texts = documents.select(F.col("doc_id").cast("long").alias("_id"), "text")
    sides = checkpointed(side("left").unionByName(side("right")))
    size, done = FIRST_CHARACTERS, []
    while True:
        more = checkpointed(_compared(texts, broadcast_if_small(sides), size))
        done.append(more.where("not open"))
        going = more.where("open").select("doc_id", "run", "left").distinct()
        if going.isEmpty():
            break
        sides, size = checkpointed(sides.join(going, ["doc_id", "run", "left"], "left_semi")), size * 16
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    found = F.struct("n", "size")
    return every.groupBy("doc_id", "run").agg(
        F.max(F.when(F.col("left"), found)).alias("more_left"), F.max(F.when(~F.col("left"), found)).alias("more_right")
    )


def _compared(texts: DataFrame, sides: DataFrame, size: int) -> DataFrame:
    def rest(key: str, at: str, name: str) -> DataFrame:
        first = F.greatest(F.col(at) - size, F.lit(0))
        before = F.reverse(F.substring(F.col("text"), first + 1, F.col(at) - first))
        text = F.when(F.col("left"), before).otherwise(F.substring(F.col("text"), F.col(at) + 1, F.lit(size)))
        return texts.join(sides, F.col("_id") == F.col(key)).select("doc_id", "run", "left", text.alias(name))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common_beginning(a.as_py() or "", b.as_py() or "", size) for a, b in zip(batch.column("mine"), batch.column("other"))]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "run", "left")), *columns], ["doc_id", "run", "left", "n", "size", "open"])

    pairs = rest("doc_id", "at", "mine").join(rest("kept", "kept_at", "other"), ["doc_id", "run", "left"])
    return pairs.mapInArrow(compare, "doc_id long, run int, left boolean, n int, size int, open boolean")


def repeated_passages(documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """One row per passage to remove: doc_id, start, end, n_words and kept_doc_id, where it stays.

    The case of A to Z and white space do not matter.  A passage is a run of consecutive units that all occur
    earlier in the ranking by (doc_id, place), with the words around it that follow there as well, and has at
    least ``min_words`` words; it may also repeat its own document.  Passages that overlap are one.  A copy
    without any whole unit in it is not found.  ``kept_doc_id`` holds the first of its units.  Offsets count code points,
    the end is exclusive.  Null and empty texts have no units; rows without a doc_id are left out, and
    rows that repeat one are taken as one document.
    """
    units = _units(documents.where("doc_id is not null"))
    place = F.struct("doc_id", "start", "around")
    # the smallest place of each hash, combined before the shuffle
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # read back from disk, so that the join is free to split the units of a very common phrase
    later = units.join(checkpointed(firsts.drop("n")), "digest").where("doc_id != first.doc_id or start != first.start")
    in_order = Window.partitionBy("doc_id").orderBy("unit")
    runs = later.withColumn("run", F.col("unit") - F.dense_rank().over(in_order))
    ends = [F.col("first.doc_id"), F.col("first.start").alias("at"), F.col("start").alias("own"), F.col("words")]
    left, right = (F.struct(*ends, _seen_alike(low).alias("alike")) for low in (0, 8 * SEEN_WORDS))
    runs = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.min("word").alias("word"),
        F.min_by(left, "unit").alias("left"), F.max_by(right, "unit").alias("right"),
    )
    # runs that surely stay too short need no look at the texts
    open_end = F.greatest("left.alike", "right.alike") == SEEN_WORDS
    runs = checkpointed(runs.where(open_end | (F.col("n_words") + F.col("left.alike") + F.col("right.alike") >= min_words)))
    more = runs.join(_extensions(documents.where("doc_id is not null"), runs), ["doc_id", "run"], "left")

    def by(side: str, what: str) -> Column:
        return F.coalesce(F.col(f"more_{side}.{what}"), F.lit(0))

    passages = more.select(
        "doc_id", (F.col("start") - by("left", "size")).alias("start"), F.greatest("end", F.col("right.own") + by("right", "size")).alias("end"),
        (F.col("word") - by("left", "n")).alias("word"), (F.col("word") + F.col("n_words") + F.greatest(by("right", "n") - F.col("right.words"), F.lit(0))).alias("upto"),
        F.col("left.doc_id").alias("kept_doc_id"),
    ).where(F.col("upto") - F.col("word") >= min_words)
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    passages = passages.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    passages = passages.withColumn("passage", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        passages.groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"), (F.max("upto") - F.min("word")).cast("long").alias("n_words"),
            F.min_by("kept_doc_id", F.struct("start", "end")).alias("kept_doc_id"),
        )
        .drop("passage")
    )


def drop_repeated_passages(documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Documents with repeated passages cut out of ``text``; all columns are returned.

    ``removed`` (new, or replaced) lists the offsets (start, end) in the original text.
    """
    passages = checkpointed(repeated_passages(documents, min_words))
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    joined = documents.drop("removed").join(cuts, "doc_id", "left")
    start = F.struct(F.lit(0).alias("upto"), F.lit("").alias("text"))
    kept = F.aggregate(
        "removed",
        start,
        lambda s, r: F.struct(
            r["end"].alias("upto"), F.concat(s["text"], F.substring(F.col("text"), s["upto"] + 1, r["start"] - s["upto"])).alias("text")
        ),
        lambda s: F.concat(s["text"], F.substring(F.col("text"), s["upto"] + 1, F.length("text"))),
    )
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    columns = [c for c in documents.columns if c != "removed"]
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in columns), "removed")
