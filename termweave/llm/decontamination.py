"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Texts are reduced to lower-case words joined by single spaces, so a passage matches whatever stands
between its words.  Every run of ten item words is one pattern.  A table of block shifts lets the
search skip positions where no pattern can end, buckets by the last block of a pattern's start pick
the patterns to test, and a comparison of the bytes confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.text_batches import joined_bytes, text_slices
from termweave.operators.materialize import broadcast_if_small, checkpointed

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents; more items take more passes.
#: Its windows take about fifty times as much memory in a Python worker.
PASS_BYTES = 8 << 20
#: Stretch of text that one search position works through.
STRETCH = 256
SHIFT_BITS = 20

_SPACE, _LINE_END = 32, 10


def _normal_table() -> np.ndarray:
    """Word bytes are ASCII digits, letters (in lower case) and all bytes of non-ASCII characters."""
    table = np.full(256, _SPACE, dtype=np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


_NORMAL = _normal_table()


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, words parted by one space, with the offset where each text begins.

    Each text becomes line end, space, words each followed by a space: a pattern with a space at
    both ends can only match whole words, and never across two texts.
    """
    data, starts = joined_bytes(texts)
    out = _NORMAL[data]
    ends = starts[1:] - 1
    out[ends] = _LINE_END
    keep = np.ones(len(out), dtype=bool)
    # of several separators in a row the last stays; one before a line end stays as well
    keep[:-1] = (out[:-1] != _SPACE) | (out[1:] != _SPACE)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    out = out[keep]
    firsts = kept_before[starts[:-1]]
    lasts = kept_before[ends]
    pieces = []
    at = 0
    begin = np.zeros(len(texts) + 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(firsts.tolist(), lasts.tolist())):
        words = out[a:b]
        pieces.append(_EDGE)
        if len(words) and words[0] == _SPACE:
            words = words[1:]
        pieces.append(words)
        size = len(words)
        if size and words[-1] != _SPACE:
            pieces.append(_GAP)
            size += 1
        at += size + 2
        begin[i + 1] = at
    return (np.concatenate(pieces) if pieces else np.zeros(0, np.uint8)), begin


_EDGE = np.array([_LINE_END, _SPACE], dtype=np.uint8)
_GAP = np.array([_SPACE], dtype=np.uint8)


def item_windows(text: str | None) -> list[bytes]:
    """Runs of ten consecutive words, each with a space at both ends; a shorter item is one run."""
    words = bytes(_NORMAL[np.frombuffer((text or "").encode(), dtype=np.uint8)]).split()
    n = max(1, len(words) - WINDOW_WORDS + 1) if words else 0
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(n)]


def _hashes(data: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    """A 64-bit hash of the ``block`` bytes that end at each of the given offsets."""
    value = np.zeros(len(last), dtype=np.uint64)
    for back in range(block - 1, -1, -1):
        value = value * np.uint64(0x100000001B3) + data[last - back]
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


class PatternSet:
    """Shift table and buckets for patterns of similar length.

    ``reach`` is the length of the shortest pattern.  Only the first ``reach`` bytes of each pattern
    enter the tables, and blocks of ``block`` bytes decide how far the search may move on.
    """

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.block = max(1, min(12, self.reach // 2))
        heads = np.frombuffer(b"".join(p[: self.reach] for p in patterns), dtype=np.uint8)
        firsts = np.arange(len(patterns), dtype=np.int64) * self.reach
        self.shift = np.full(1 << SHIFT_BITS, self.reach - self.block + 1, dtype=np.int32)
        for end in range(self.block - 1, self.reach):  # later ends overwrite with smaller shifts
            hashes = _hashes(heads, firsts + end, self.block)
            self.shift[hashes & np.uint64((1 << SHIFT_BITS) - 1)] = self.reach - 1 - end
        last = _hashes(heads, firsts + self.reach - 1, self.block)
        self.order = np.argsort(last, kind="stable")
        self.buckets = last[self.order]

    def find(self, data: np.ndarray, raw: bytes) -> Iterator[tuple[int, int]]:
        """Every (offset, pattern number) at which a pattern occurs in ``data``; ``raw`` is the same as bytes.

        Many positions move through the text at once, each over its own stretch.
        """
        at = np.arange(self.reach - 1, len(data), STRETCH, dtype=np.int64)
        stop = np.minimum(at + STRETCH, len(data))
        while len(at):
            hashes = _hashes(data, at, self.block)
            shift = self.shift[hashes & np.uint64((1 << SHIFT_BITS) - 1)]
            hit = np.flatnonzero(shift == 0)
            if len(hit):
                low = np.searchsorted(self.buckets, hashes[hit], side="left")
                high = np.searchsorted(self.buckets, hashes[hit], side="right")
                for i in np.flatnonzero(high > low).tolist():
                    start = int(at[hit[i]]) - self.reach + 1
                    for number in self.order[low[i] : high[i]].tolist():
                        if raw.startswith(self.patterns[number], start):
                            yield start, number
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]


def pattern_sets(windows: Iterable[bytes]) -> list[PatternSet]:
    """Patterns by length class, so that a few short ones do not shorten every shift."""
    classes = defaultdict(list)
    for window in windows:
        classes[min(len(window), 32).bit_length()].append(window)
    return [PatternSet(patterns) for patterns in classes.values()]


def _search(documents: DataFrame, items: list[tuple[str, str | None]]) -> DataFrame:
    """One pass over the documents: word count, hit word ranges and item ids for every row."""
    owners: dict[bytes, list[str | None]] = defaultdict(list)
    for item_id, text in items:
        for window in dict.fromkeys(item_windows(text)):
            owners[window].append(item_id)
    shared = documents.sparkSession.sparkContext.broadcast((pattern_sets(owners), dict(owners)))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, owners = shared.value
        for batch in text_slices(batches, "text"):
            data, begin = normal_words(batch.column("text"))
            raw = data.tobytes()
            words_before = np.concatenate([[0], np.cumsum(data == _SPACE)])
            ranges, found = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for patterns in sets:
                for start, number in patterns.find(data, raw):
                    window = patterns.patterns[number]
                    row = int(np.searchsorted(begin, start, side="right")) - 1
                    first = int(words_before[start] - words_before[begin[row]])
                    ranges[row].append((first, first + window.count(b" ") - 1))
                    found[row].update(owners[window])
            # a text with words has one space more than words, one without has a single space
            n_words = words_before[begin[1:]] - words_before[begin[:-1]] - 1
            spans = pa.array(
                [[{"first": a, "end": b} for a, b in _merged(r)] for r in ranges],
                pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])),
            )
            items = pa.array([sorted(f - {None}) for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names[:-1]), pa.array(n_words), spans, items],
                [*batch.schema.names[:-1], "n_words", "hit_words", "items"],
            )

    kept = [f for f in documents.schema if f.name != "text"]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return documents.select(*(F.col(f"`{f.name}`") for f in kept), "text").mapInArrow(
        scan, f"{fields}n_words long, hit_words array<struct<first:long,end:long>>, items array<string>"
    )


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any occurrence) and the ids of the items found.

    Null texts have no words; items without words match nothing; repeated items and repeated
    documents are treated as separate rows.  Items without an id are searched for, but not listed.  The benchmark is read in parts of at most about
    ``pass_bytes`` of text (one item at least), each broadcast and searched for in one pass; with
    several parts the hits of a row are united.
    """
    return _passages(documents, benchmark, pass_bytes).drop("_digest")


def _passages(documents: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // pass_bytes) or 1
    # repeated rows are told apart by doc_id and text only, so a digest of the text goes with them
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("_digest"))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    if parts == 1:
        found = _search(documents, [tuple(r) for r in items.collect()])
    else:
        passes = [_search(documents, [tuple(r) for r in items.where(part_of == p).collect()]) for p in range(parts)]
        found = passes[0]
        for more in passes[1:]:
            found = found.unionByName(more)
        # every pass gives each row once; rows that repeat a document have equal hits in every pass
        found = found.groupBy("doc_id", "_digest", "n_words").agg(
            F.array_sort(F.flatten(F.collect_set("hit_words"))).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
            (F.count("*") / parts).cast("int").alias("_rows"),
        )
        found = found.withColumn("_row", F.explode(F.array_repeat(F.lit(0), F.col("_rows"))))
    covered = F.aggregate(
        "hit_words",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, r: F.struct(
            (s["n"] + F.greatest(r["end"] - F.greatest(r["first"], s["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["upto"], r["end"]).alias("upto"),
        ),
        lambda s: s["n"],
    )
    return found.select("doc_id", "_digest", "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words and items per document, with a digest of the sorted item ids."""
    found = find_benchmark_passages(documents, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark passage, with all their columns; rows are told apart by doc_id and text."""
    hit = _passages(documents, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"), "_digest").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("_digest"))
    return documents.join(broadcast_if_small(checkpointed(hit)), same, "left_anti")
