"""Lines that many documents repeat, dropped everywhere but in the newest document that holds them.

Lines are compared by a 128-bit hash of their normal form.  Hashes of repeated lines are indexed by
minimal perfect hash functions, one per shard, over compact arrays of fingerprints, document counts
and newest holders.  Line hashes stream past the arrays of their shard; lines are never joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.text_batches import free_name, text_slices
from termweave.operators.materialize import checkpointed

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Repeated lines that one shard indexes, about: its arrays then take some two megabytes.
SHARD_LINES = 1 << 16
#: A shard with more line hashes than this many times the mean is dealt to several tasks.
HOT_SHARD = 2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends, A to Z in lower case."""
    return line.strip().translate(_LOWER)


def key_hashes(lines: list[bytes], min_chars: int) -> list[bytes]:
    """16-byte hashes of the keys of lines; empty for keys of fewer code points."""
    from xxhash import xxh3_128_digest

    out = []
    for line in lines:
        key = line_key(line)
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append(xxh3_128_digest(key) if long_enough else b"")
    return out


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: doc_id and the two halves of the hash."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, parts = [], []
            for text in batch.column("text").to_pylist():
                keys = set(key_hashes((text or "").encode().split(b"\n"), min_chars))
                keys.discard(b"")
                sizes.append(len(keys))
                parts.extend(keys)
            halves = np.frombuffer(b"".join(parts), dtype="<i8").reshape(-1, 2)
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [batch.column("doc_id").take(rows), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "slot", "mark"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, slot long, mark long")


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another hash of the keys for every level."""
    x = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 .. n-1 with a few bits per key.

    On each level the keys left fall into twice as many cells; those alone in their cell are placed,
    the others go to the next level.  A key's number is the count of filled cells before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.ranks = []
        base = 0
        for cells in levels:
            self.ranks.append(base + np.cumsum(cells) - cells)
            base += int(cells.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            cell = (_mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(cell, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[cell]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; keys that were not indexed get any number or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (cells, rank) in enumerate(zip(self.levels, self.ranks)):
            if not len(left):
                break
            cell = (_mixed(keys[left], level) % np.uint64(len(cells))).astype(np.int64)
            placed = cells[cell]
            out[left[placed]] = rank[cell[placed]]
            left = left[~placed]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], dtype=np.int64)
        return sizes.tobytes() + b"".join(np.packbits(cells).tobytes() for cells in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        levels, at = [], 8 * (n + 1)
        for size in np.frombuffer(data, np.int64, n, offset=8).tolist():
            packed = np.frombuffer(data, np.uint8, -(-size // 8), offset=at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)


_ARRAYS = "cells binary, marks binary, counts binary, newest binary"


def _index(repeated: DataFrame) -> DataFrame:
    """One row per shard: its perfect hash and the arrays it numbers."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("slot").to_numpy()
        # two lines that agree in one half of their hashes only would need a second table
        keys, first = np.unique(keys, return_index=True)
        numbering = PerfectHash.build(keys)
        order = np.empty(len(keys), dtype=np.int64)
        order[numbering.numbers(keys)] = first
        arrays = [table.column(c).to_numpy()[order].astype(t).tobytes() for c, t in (("mark", "<i8"), ("n", "<i8"), ("newest", "<i8"))]
        rows = int(table.column("n").to_numpy().sum())
        row = {"shard": table.column("shard")[:1], "rows": [rows], "cells": [numbering.to_bytes()]}
        return pa.table(row | {name: [a] for name, a in zip(("marks", "counts", "newest"), arrays)})

    return repeated.groupBy("shard").applyInArrow(build, f"shard int, rows long, {_ARRAYS}")


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, its arrays first: look the line hashes that follow up in them."""
    shard, numbering, marks, newest = None, None, None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        is_index = batch.column("cells").is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((shards[1:] != shards[:-1]) | is_index[1:] | is_index[:-1]) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(shards)]):
            if a == b:
                continue
            if is_index[a]:
                shard = shards[a]
                numbering = PerfectHash.from_bytes(batch.column("cells")[a].as_py())
                marks, newest = (np.frombuffer(batch.column(c)[a].as_py(), "<i8") for c in ("marks", "newest"))
                continue
            if shards[a] != shard:
                continue  # no repeated line in this shard
            part = batch.slice(a, b - a)
            number = numbering.numbers(part.column("slot").to_numpy())
            ids = part.column("doc_id")
            held_back = newest[number] != ids.fill_null(-(2**63)).to_numpy()
            drop = (number >= 0) & (marks[number] == part.column("mark").to_numpy()) & held_back
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(drop)) for c in (ids, part.column("slot"), part.column("mark"))], ["doc_id", "slot", "mark"]
            )


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines to drop, as (doc_id, slot, mark): their documents and the two halves of their hashes."""
    spark = documents.sparkSession
    hashes = checkpointed(_line_hashes(documents, min_chars))
    lowest = F.lit(-(2**63))
    repeated = checkpointed(
        hashes.groupBy("slot", "mark")
        .agg(F.count("*").alias("n"), F.coalesce(F.max("doc_id"), lowest).alias("newest"))
        .where(F.col("n") >= min_documents)
    )
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-repeated.count() // SHARD_LINES))
    shard = F.pmod("slot", F.lit(shards)).cast("int").alias("shard")
    index = checkpointed(_index(repeated.select(shard, "slot", "mark", "n", "newest")))

    # a hot line brings its shard more rows than others have: copy the arrays to several tasks
    share = hashes.count() / shards
    copies = F.ceil(F.col("rows") / F.lit(max(1.0, HOT_SHARD * share))).cast("int")
    # fewer rows than there are shards
    hot = index.select("shard", copies.alias("copies")).where("copies > 1")
    probes = hashes.select("doc_id", "slot", "mark", shard).join(F.broadcast(hot), "shard", "left")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("copies")), F.lit(0)).cast("int")
    probes = probes.select("shard", part.alias("part"), "doc_id", "slot", "mark")
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), copies - 1)).alias("part"), "cells", "marks", "newest")
    mixed = arrays.unionByName(probes, allowMissingColumns=True).repartition("shard", "part")
    ordered = mixed.sortWithinPartitions("shard", "part", F.col("cells").isNull())
    return ordered.select("shard", "cells", "marks", "newest", "doc_id", "slot", "mark").mapInArrow(
        _probe, "doc_id long, slot long, mark long"
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents with the lines removed that at least ``min_documents`` of them share.

    Lines are parted by line ends and compared without white space at their ends and without regard
    to the case of A to Z; keys of fewer than ``min_chars`` code points always stay.  A shared line
    stays in the documents with the largest doc_id that holds it.  All columns are returned, with
    ``text`` replaced and ``n_lines`` and ``n_dropped`` added (replacing columns of these names).  A null or empty text is
    one empty line.  Repeated rows count as several documents and rows of the same doc_id lose the same lines; a null doc_id ranks below all others.
    """
    marks = repeated_lines(documents, min_chars, min_documents)
    marked_lines, marked_id = (free_name(name, documents.columns) for name in ("marked_lines", "marked_id"))
    # no more entries than the document has lines
    per_document = marks.groupBy("doc_id").agg(F.collect_list(F.struct("slot", "mark")).alias(marked_lines))
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.join(
        per_document.withColumnRenamed("doc_id", marked_id), F.col("doc_id").eqNullSafe(F.col(marked_id)), "left"
    ).select(*(F.col(f"`{c}`") for c in others), "text", marked_lines)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, before, dropped = [], [], []
            for text, marked in zip(batch.column("text").to_pylist(), batch.column(marked_lines)):
                lines = (text or "").encode().split(b"\n")
                kept = lines
                if marked.is_valid:
                    halves = np.stack([marked.values.field(i).to_numpy() for i in (0, 1)], axis=1).astype("<i8")
                    drop = {h.tobytes() for h in halves}
                    kept = [line for line, key in zip(lines, key_hashes(lines, min_chars)) if key not in drop]
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = [batch.column(c) for c in others] + [pa.array(texts, pa.string()), pa.array(before), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "text", "n_lines", "n_dropped"])

    fields = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in others)
    return joined.mapInArrow(cut, f"{fields}text string, n_lines long, n_dropped long")


def line_dedup_report(documents: DataFrame) -> DataFrame:
    """Lines before and dropped per document, with a digest of the text that stays."""
    kept = drop_repeated_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
