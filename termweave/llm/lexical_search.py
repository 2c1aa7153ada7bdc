"""The best documents for each of a set of texts, ranked by exact lexical scores.

Scores are sums of term weight times impact of the term in the document, all whole numbers.  Items and
documents become dense tiles over the vocabulary of the items, which one matrix product in float64
multiplies.  Weights are cut into digits and tiles are bounded in width, so that no sum reaches 2**53
and every product is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.text_batches import text_slices

BEST = 10
#: Item text searched for in one pass over the documents; more items take more passes.
PASS_BYTES = 4 << 20
ITEM_TILE = 256
DOCUMENT_TILE = 1024
#: 2**12 terms times weight digits below 2**20 times impacts below 2**20 stay below 2**53.
TERM_TILE = 1 << 12
WEIGHT_BITS = 20
#: Rankings of single partitions are merged in so many groups per item before the last merge.
MERGE_GROUPS = 32

#: Terms are runs of ASCII digits, letters (in lower case) and bytes of non-ASCII characters.
_NORMAL = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, only A to Z in lower case."""
    return (text or b"").translate(_NORMAL).split()


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class ItemSet:
    """The items of one pass: their vocabulary, numbered from 1, and per item the terms with their repeats."""

    def __init__(self, texts: list[bytes | None]) -> None:
        self.numbers: dict[bytes, int] = {}
        entries: dict[tuple[int, int], int] = {}
        for item, text in enumerate(texts):
            for term in terms_of(text):
                key = item, self.numbers.setdefault(term, len(self.numbers) + 1)
                entries[key] = entries.get(key, 0) + 1
        self.size = len(texts)
        self.items, self.terms = np.array(list(entries), dtype=np.int64).reshape(-1, 2).T
        self.repeats = np.array(list(entries.values()), dtype=np.int64)

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """First item, term numbers, matrix of weight digits (terms x items) and its factor, tile by tile."""
        values = self.repeats * weights[self.terms]
        for first in range(0, self.size, ITEM_TILE):
            inside = (self.items >= first) & (self.items < first + ITEM_TILE)
            vocabulary = np.unique(self.terms[inside & (values > 0)])
            for at in range(0, len(vocabulary), TERM_TILE):
                terms = vocabulary[at : at + TERM_TILE]
                here = np.flatnonzero(inside & (values > 0) & (self.terms >= terms[0]) & (self.terms <= terms[-1]))
                rows, left, factor = np.searchsorted(terms, self.terms[here]), values[here], 1
                while left.any():
                    digits = np.zeros((len(terms), min(ITEM_TILE, self.size - first)))
                    digits[rows, self.items[here] - first] = left & ((1 << WEIGHT_BITS) - 1)
                    yield first, terms, digits, factor
                    left, factor = left >> WEIGHT_BITS, factor << WEIGHT_BITS


def _counts(texts: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, then text, term number and occurrences for every item term that a text holds."""
    lengths, found = [], []
    for text in texts.to_pylist():
        terms = terms_of(text)
        lengths.append(len(terms))
        found.append(np.fromiter(filter(None, map(numbers.get, terms)), dtype=np.int64))
    width = len(numbers) + 1
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    cells, times = np.unique(np.concatenate(found) + rows * width, return_counts=True)
    return np.array(lengths, dtype=np.int64), cells // width, cells % width, times


def _statistics(documents: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each numbered term."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value) + 1, dtype=np.int64)
        total = 0
        for batch in text_slices(batches, "text"):
            lengths, _, terms, _ = _counts(batch.column("text"), shared.value)
            holders += np.bincount(terms, minlength=len(holders))
            holders[0] += np.count_nonzero(lengths)
            total += int(lengths.sum())
        held = np.flatnonzero(holders)
        columns = [pa.array(np.append(held, -1)), pa.array(np.append(holders[held], total))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    # one row per term of the items at most
    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holders = np.zeros(len(numbers) + 1, dtype=np.int64)
    total = 0
    for term, n in sums:
        if term < 0:
            total = n
        else:
            holders[term] = n
    return int(holders[0]), total, holders


class Ranking:
    """The best documents seen so far for each item; equal scores go by ascending doc_id, null last."""

    def __init__(self, items: int, best: int) -> None:
        self.best = best
        self.floor = np.ones(items, dtype=np.int64)
        self.rows = np.zeros((0, 4), dtype=np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        """Take in a tile of scores (documents x items); a score equal to the last one kept may still win."""
        document, item = np.nonzero(scores >= self.floor[first : first + scores.shape[1]])
        new = np.stack([item + first, -scores[document, item], unknown[document], ids[document]], axis=1)
        rows = np.concatenate([self.rows, new])
        rows = rows[np.lexsort(rows.T[::-1])]
        begins = np.searchsorted(rows[:, 0], np.arange(len(self.floor)))
        place = np.arange(len(rows)) - begins[rows[:, 0]]
        last = rows[place == self.best - 1]
        self.floor[last[:, 0]] = -last[:, 1]
        self.rows = rows[place < self.best]


def _search(documents: DataFrame, items: list[tuple], item_type: str, best: int) -> DataFrame:
    """One pass: the best documents of every partition for every item."""
    wanted = ItemSet([text for _, text in items])
    n_documents, n_terms, holders = _statistics(documents, wanted.numbers)
    weights = np.array([0] + [term_weight(n_documents, int(h)) for h in holders[1:]], dtype=np.int64)
    ids = [item_id for item_id, _ in items]
    shared = documents.sparkSession.sparkContext.broadcast((wanted, weights, ids))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, names = shared.value
        ranking = Ranking(wanted.size, best)
        for piece in text_slices(batches, "text"):
            for at in range(0, piece.num_rows, DOCUMENT_TILE):
                batch = piece.slice(at, DOCUMENT_TILE)
                lengths, rows, terms, times = _counts(batch.column("text"), wanted.numbers)
                lengthening = np.array([25 + 75 * n * n_documents // max(n_terms, 1) for n in lengths.tolist()], dtype=np.int64)
                impacts = 1_000_000_000 * times // (1000 * times + 8 * lengthening[rows])
                scores = np.zeros((batch.num_rows, wanted.size), dtype=np.int64)
                tile_of = None
                for first, vocabulary, digits, factor in wanted.tiles(weights):
                    if tile_of is not vocabulary:
                        tile_of, tile = vocabulary, np.zeros((batch.num_rows, len(vocabulary)))
                        column = np.searchsorted(vocabulary, terms)
                        held = vocabulary[np.minimum(column, len(vocabulary) - 1)] == terms
                        tile[rows[held], column[held]] = impacts[held]
                    scores[:, first : first + digits.shape[1]] += (tile @ digits).astype(np.int64) * factor
                doc_ids = batch.column("doc_id")
                ranking.add(0, scores, doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False))
        item, score, unknown, doc_id = ranking.rows.T
        columns = [
            pa.array(item),
            pa.array([names[i] for i in item.tolist()], pa_type),
            pa.array(doc_id, mask=unknown.astype(bool)),
            pa.array(-score),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    pa_type = to_arrow_type(documents.sparkSession.createDataFrame([], f"item_id {item_type}").schema[0].dataType)
    return documents.mapInArrow(scan, f"item long, item_id {item_type}, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``best`` documents with a score above 0 for each item: item_id, rank (from 1), doc_id, score.

    Documents need doc_id (long) and text, items item_id and text.  Null and empty texts have no terms,
    so they find nothing and are not found.  Equal scores rank by ascending doc_id, null last.
    Repeated documents count and rank as often as they occur.  Repeated items are one item; rows that
    share an item_id but not the text are ranked apart.  The items are read in parts of about
    ``pass_bytes`` of text (one item at least), each broadcast and searched for in one pass.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // pass_bytes) or 1
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for part in range(parts):
        rows = [(r.item_id, r.text and bytes(r.text)) for r in items.where(part_of == part).collect()]
        one = _search(documents, rows, item_type, best).withColumn("part", F.lit(part))
        found = one if found is None else found.unionByName(one)

    def ranked(*keys: str) -> Window:
        return Window.partitionBy("part", "item", *keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())

    # each partition brings its best, so the rows of an item grow with the partitions: merge them in two steps
    grouped = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    merged = grouped.withColumn("rank", F.row_number().over(ranked("group"))).where(F.col("rank") <= best)
    merged = merged.withColumn("rank", F.row_number().over(ranked())).where(F.col("rank") <= best)
    return merged.select("item_id", "rank", "doc_id", "score")
