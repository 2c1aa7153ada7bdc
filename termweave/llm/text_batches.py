"""Arrow helpers shared by the operators that scan texts in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line end, and the offset where each begins.

    A null text counts as empty.  The offsets have one more entry, the total length.
    """
    padded = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    _, offsets, data = padded.buffers()
    starts = np.frombuffer(offsets, dtype=np.int32, count=len(padded) + 1).astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8, count=int(starts[-1])) if len(padded) else np.zeros(0, np.uint8), starts


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows that follow each other with the same key, each run as one batch of two rows or more.

    The batches must be ordered by ``key``, which no other partition may share.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        firsts = np.concatenate([[0], edges])
        lasts = np.concatenate([edges, [len(keys)]])
        if waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield from _joined_run(waiting)
            waiting = []
        # single rows in the middle are passed over at once
        for a, b in zip(firsts.tolist(), lasts.tolist()) if len(firsts) < 3 else _longer_or_outer(firsts, lasts):
            part = batch.slice(a, b - a)
            if b == len(keys):
                waiting.append(part)
            elif waiting:
                waiting.append(part)
                yield from _joined_run(waiting)
                waiting = []
            else:
                yield from _joined_run([part])
    yield from _joined_run(waiting)


def _longer_or_outer(firsts: np.ndarray, lasts: np.ndarray) -> list[tuple[int, int]]:
    wanted = lasts - firsts > 1
    wanted[[0, -1]] = True
    return list(zip(firsts[wanted].tolist(), lasts[wanted].tolist()))


def _joined_run(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(p.num_rows for p in parts) > 1:
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


_POWERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of byte values; run i begins at ``first[i]`` and ends where the next begins.

    Zeros at the end of a run do not count, so separators may stay there.
    """
    begins = np.append(first, len(values)).astype(np.int32)
    place = np.arange(len(values), dtype=np.int32)
    place[first[0] :] -= np.repeat(begins[:-1], np.diff(begins))
    weights = _POWERS[place & 63]
    if len(values) and place.max() > 63:
        weights += (place >> 6).astype(np.uint64)
    return scrambled(np.add.reduceat(values * weights, first))


def free_name(name: str, columns: Iterable[str]) -> str:
    """The name with as many underscores before it as make it differ from all columns."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
