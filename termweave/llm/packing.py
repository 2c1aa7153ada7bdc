"""Packing of tokenised documents into sequences of a fixed size by minimum bin slack.

Only the lengths decide a packing, so Spark counts them, the packing is found on this bounded
histogram (one entry per possible length), and Spark deals every piece its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.text_batches import joined_bytes, run_hashes, text_slices
from termweave.operators.materialize import checkpointed

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Words whose token ids a Python worker remembers before it starts anew (about 50 bytes each).
REMEMBERED_WORDS = 2_000_000
#: Pieces of one length are dealt to parts while they are numbered: one more for so many pieces of any length, up to a bound
#: that keeps the table of their counts small.
PIECES_PER_PART = 1_000_000
MIN_PARTS, MAX_PARTS = 32, 1024


def _unit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are small letters, and which ASCII marks that end a word before them."""
    letters, marks = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    letters[ord("a") : ord("z") + 1] = True
    for b in range(33, 127):
        marks[b] = not chr(b).isalnum()
    return letters, marks


_IS_LETTER, _IS_MARK = _unit_tables()
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class WordIds:
    """Token ids of texts, from remembered ids of their words.

    The tokenizer drops white space, ignores case and ends a word before any mark, so text parts at
    spaces, at line ends, and between an ASCII letter and the mark behind it are encoded independently.
    Parts are remembered under 64-bit hashes, new ones are encoded by the tokenizer.
    """

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.array([np.iinfo(np.uint64).max], dtype=np.uint64)  # stands for the end of a text
        self.first, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([END_OF_DOCUMENT], dtype="<u4")

    def _ids_of(self, parts: list[bytes]) -> list[list[int]]:
        out, others = [[]] * len(parts), []
        bare = self.tokenizer.model.tokenize
        for i, part in enumerate(parts):
            if part.isalpha() and part.isascii():  # one word, as the tokenizer's own rules would pass it on
                out[i] = [token.id for token in bare(part.decode())]
            else:
                others.append(i)
        encoded = self.tokenizer.encode_batch_fast([parts[i].decode() for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded):
            out[i] = e.ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the offset where each text's begin.

        Texts that spell out a special token, such as the tokenizer's own end mark, are encoded whole.
        """
        marked = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            marked |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_words(texts)
        ids, begin = self._encode_words(pc.if_else(pa.array(marked), "", texts))
        parts = np.split(ids, begin[1:-1])
        for i in np.flatnonzero(marked).tolist():
            whole = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
            parts[i] = np.array([*whole, END_OF_DOCUMENT], dtype=ids.dtype)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = joined_bytes(texts)
        small = _SMALL[data]
        # a capital letter with an accent behind it may have no small form of one character
        accented = np.flatnonzero((data[1:] == 0xCC) | (data[1:] == 0xCD))
        small[accented] = data[accented]
        space = (small == 32) | (small == 10)
        begins = ~space
        begins[1:] &= space[:-1] | (_IS_LETTER[small[:-1]] & _IS_MARK[small[1:]])
        ends = starts[1:] - 1
        begins[ends] = True
        first = np.flatnonzero(begins)
        values = small.astype(np.uint64) + np.uint64(1)
        values[space] = 0
        hashes = run_hashes(values, first)
        is_end = np.searchsorted(first, ends)
        hashes[is_end] = self.keys[-1]
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, different)
        new = self.keys[at] != different
        if new.any():
            raw = small.tobytes()
            stops = np.append(first[1:], len(small))
            parts = [raw[a:b].rstrip(b" \n") for a, b in zip(first[example[new]].tolist(), stops[example[new]].tolist())]
            found = self._ids_of(parts)
            count = np.array([len(x) for x in found])
            begin = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], dtype="<u4")])
            self.keys = np.insert(self.keys, at[new], different[new])
            self.first = np.insert(self.first, at[new], begin)
            self.count = np.insert(self.count, at[new], count)
            at = np.searchsorted(self.keys, different)
        count, begin = self.count[at][which], self.first[at][which]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.concatenate([[0], is_end + 1])]


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, if wanted, the ids.

    A document is its token ids followed by the end id.  Longer documents are cut into pieces of
    ``capacity`` tokens; the last may be shorter.  A null or empty text is the end id alone.  The
    tokenizer must drop white space between words, as its words are then encoded independently and
    remembered.  ``tokenizer_file`` is read once, on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(model.value)
        for batch in text_slices(batches, "text"):
            ids, begin = words.encode(batch.column("text"))
            sizes = np.diff(begin)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            first = begin[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32())]
            columns += [pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                offsets = np.append(first, len(ids)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that one bin, holding the longest one left, is as full as possible.

    Bit s of ``sums`` says whether some combination of the lengths seen so far adds up to s.
    """
    longest = max(counts)
    room = capacity - longest
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    used, total = {longest: 1}, sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins as (how many alike, times each length is used in one), until no piece is left."""
    counts = {length: n for length, n in counts.items() if n > 0}
    bins = []
    while counts:
        used = fullest_bin(counts, capacity)
        alike = min(counts[length] // n for length, n in used.items())
        bins.append((alike, used))
        for length, n in used.items():
            counts[length] -= alike * n
            if not counts[length]:
                del counts[length]
    return bins


def _places(bins: list[tuple[int, dict[int, int]]], capacity: int) -> dict[str, np.ndarray]:
    """For each length, which runs of its numbered pieces go to which sequences, sorted by (length, first number)."""
    rows, given, sequence = [], {}, 0
    for alike, used in bins:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            first = given.get(length, 0)
            rows.append((length, first, n, sequence, offset))
            given[length] = first + alike * n
            offset += length * n
        sequence += alike
    rows.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(rows, dtype=np.int64).reshape(-1, 5).T))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    A piece of full capacity is a sequence by itself, with a negative number.  Other pieces of one length
    are interchangeable: each gets a number within its length, counted in parts so that a length many
    pieces share does not meet in one task.  Repeated rows are packed as separate pieces; an empty table
    gives an empty result.
    """
    pieces = checkpointed(pieces)  # the numbers below must refer to the rows that are placed
    alone = (-1 - F.monotonically_increasing_id()).alias("sequence_id")
    full = pieces.where(F.col("length") == capacity).select("*", alone, F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    n_parts = min(MAX_PARTS, MIN_PARTS + rest.count() // PIECES_PER_PART)
    parted = rest.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_parts)).cast("int"))
    # at most capacity x MAX_PARTS rows
    sizes = np.zeros((capacity + 1, n_parts), dtype=np.int64)
    for row in parted.groupBy("length", "_part").count().toLocalIterator():
        sizes[row["length"], row["_part"]] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    bins = pack_lengths({length: int(n) for length, n in enumerate(sizes.sum(axis=1)) if length and n}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast((before, _places(bins, capacity)))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, places = shared.value
        span = np.int64(1) << 44  # more pieces than one length can have
        keys = places["length"] * span + places["first"]
        for batch in batches:
            length, part, nth = (batch.column(c).to_numpy() for c in ("length", "_part", "_nth"))
            number = before[length, part] + nth - 1
            at = np.searchsorted(keys, length * span + number, side="right") - 1
            bin_of, slot = np.divmod(number - places["first"][at], places["each"][at])
            columns = [batch.column(c) for c in batch.schema.names[:-2]]
            columns += [pa.array(places["sequence"][at] + bin_of), pa.array(places["offset"][at] + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], "sequence_id", "offset"])

    alike = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = parted.withColumn("_nth", F.row_number().over(alike).cast("long"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long").unionByName(full)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents: one row per piece with its sequence and its place there."""
    return pack_pieces(tokenized_pieces(documents, tokenizer_file, capacity), capacity)
