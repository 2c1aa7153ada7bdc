"""Near-duplicate documents: a self-join on the Jaccard similarity of their word n-grams.

MinHash banding finds candidates: every document has one signature per tree, and documents whose
signatures begin alike lie in one branch.  The matched beginning has one length for all documents, the
longest at which a pair at the similarity threshold is found with the wanted probability.  Documents of a branch whose whole
signatures agree well enough form families, and within a family all similarities are computed exactly.

Nothing here grows with the square of a group in rows: branches pass on one link per document, and
families return one row per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.components import connected_components
from termweave.llm.text_batches import joined_bytes, run_hashes, runs_of, scrambled, text_slices
from termweave.operators.materialize import broadcast_if_small, checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
TREES = 12
TREE_DEPTH = 5
#: Signatures that agree in less than this share cannot belong to documents at the threshold
#: (six standard deviations below it).
FAMILY_AGREEMENT = 0.5
#: Signatures that agree in this share stand for documents so close that one can represent the other.
LEADER_AGREEMENT = 0.95
#: Documents of a branch that are searched for families together with as many others.
BLOCK_DOCUMENTS = 1 << 14
#: Word n-grams of a family that one task compares with as many others.
BLOCK_SHINGLES = 1 << 20
#: Documents of a family that one task compares with as many others; its matrices grow with their square.
BLOCK_MEMBERS = 1 << 11

_MASK = (1 << 64) - 1
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, _MASK, TREES * TREE_DEPTH, dtype=np.uint64) | np.uint64(1)


def _word_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint64)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


_WORD_BYTES = _word_table()


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of five words in each text, and the offset where each text's begin.

    Words are ASCII letters (in lower case) and digits and all non-ASCII characters.  A text with fewer
    words is one run; a text without words has none.
    """
    data, starts = joined_bytes(texts)
    values = _WORD_BYTES[data]
    inside = values > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    words = run_hashes(values, first)
    words_before = np.searchsorted(first, starts)
    counts = np.diff(words_before)
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        runs[: max(len(words) - k, 0)] += words[k:] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    # runs that reach into the next text are left out, but a short text keeps one of its own words only
    number = np.arange(len(words)) - np.repeat(words_before[:-1], counts)
    keep = number <= np.repeat(counts, counts) - SHINGLE_WORDS
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)).tolist():
        at = words_before[i]
        mine = words[at : at + counts[i]]
        runs[at] = scrambled(mine + np.arange(len(mine), dtype=np.uint64)).sum(dtype=np.uint64)
        keep[at] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return scrambled(runs[keep]), kept_before[words_before]


def expected_recall(similarity: float, trees: int, depth: int) -> float:
    """Chance that two documents of this similarity share a branch of this depth in at least one tree."""
    return 1 - (1 - similarity**depth) ** trees


def matched_depth(similarity: float, target_recall: float) -> int:
    """The longest beginning of signatures that still finds pairs at the threshold often enough."""
    depth = TREE_DEPTH
    while depth > 1 and expected_recall(similarity, TREES, depth) < target_recall:
        depth -= 1
    return depth


def _sketches(documents: DataFrame, depth: int) -> DataFrame:
    """Per document with words: a digest of its set of runs, their number, its branches and its signature."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in text_slices(batches, "text"):
            hashes, begin = shingles(batch.column("text"))
            rows = np.flatnonzero(np.diff(begin))
            if not len(rows):
                continue
            sets = [np.unique(hashes[begin[i] : begin[i + 1]]) for i in rows]
            digests = np.frombuffer(b"".join(xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
            first = begin[rows]
            signature = np.empty((len(rows), len(_FACTORS)), dtype=np.uint32)
            for k, factor in enumerate(_FACTORS):
                signature[:, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), first)
            branches = np.empty((len(rows), TREES), dtype=np.uint64)
            for tree in range(TREES):
                value = np.full(len(rows), tree, dtype=np.uint64)
                for k in range(depth):
                    value = scrambled(value * np.uint64(31) + signature[:, tree * TREE_DEPTH + k])
                branches[:, tree] = value
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * TREES
            short = scrambled(signature.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(branches.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                ["doc_id", "set_a", "set_b", "n", "branches", "signature"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, set_a long, set_b long, n long, branches array<long>, signature binary"
    )


def _family_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In every block of a branch, link each document to one document of its family.

    Documents are compared with leaders only.  A document that nearly equals a leader needs no
    comparisons of its own: whatever is similar to it agrees with the leader well enough, too.
    """
    for branch in runs_of(batches, "block"):
        ids = branch.column("doc_id").to_numpy()
        signatures = np.frombuffer(b"".join(branch.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        family = np.arange(len(ids))
        waiting = np.ones(len(ids), dtype=bool)
        for leader in range(len(ids)):
            if not waiting[leader]:
                continue
            agreement = (signatures == signatures[leader]).mean(axis=1)
            members = agreement >= FAMILY_AGREEMENT
            waiting &= agreement < LEADER_AGREEMENT
            joined = np.unique(family[members])
            if len(joined) > 1:
                family[np.isin(family, joined)] = joined[0]
        linked = family != np.arange(len(ids))
        if linked.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[family[linked]])], ["a", "b"])


def _compare(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Exact similarities between all documents of a block, or between two blocks, of one family.

    Returns per document how many documents it is similar to, and the smallest of its class in here.
    """
    for block in runs_of(batches, "block"):
        ids, side, copies = (block.column(c).to_numpy() for c in ("doc_id", "side", "copies"))
        lists = block.column("shingles")
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.float64)
        _, which, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), sizes.astype(np.int64))
        shared = seen[which] > 1  # others add nothing to any intersection
        row, which = row[shared], which[shared]
        columns, which = np.unique(which, return_inverse=True)
        order = np.argsort(which, kind="stable")
        row, which = row[order], which[order]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        step = max(64, (1 << 24) // max(1, len(ids)) // 4)
        for a in range(0, len(columns), step):
            low, high = np.searchsorted(which, [a, a + step])
            present = np.zeros((len(ids), min(step, len(columns) - a)), dtype=np.float32)
            present[row[low:high], which[low:high] - a] = 1
            common += present @ present.T
        alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(alike, False)
        if side[0]:  # two blocks: pairs within one are compared elsewhere
            alike &= side[:, None] != side[None, :]
        links = alike @ copies
        label = np.arange(len(ids))
        while True:  # spread the smallest number along the links
            new = np.minimum(label, np.where(alike, label[None, :], len(ids)).min(axis=1))
            new = new[new]
            if (new == label).all():
                break
            label = new
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(links.astype(np.int64)), pa.array(ids[label])], ["doc_id", "links", "root"]
        )


def _in_blocks(rows: DataFrame, group: str, blocks: DataFrame) -> DataFrame:
    """Deal the rows of each group to blocks, so that each row meets every other one of its group in some block.

    ``blocks`` has the number of parts of each group; groups without an entry stay whole.  Adds ``block``
    and ``side``: 0 for a part by itself, 1 and 2 for the two parts of a pair.
    """
    rows = rows.join(blocks, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    block = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return rows.select("*", block.alias("block"), side.alias("side")).drop("blocks", "own", "other")


def _family_blocks(members: DataFrame) -> DataFrame:
    """The number of parts of each family, so that neither its word n-grams nor its documents are too many for a task."""
    parts = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)
    return members.groupBy("component").agg(F.ceil(parts).cast("int").alias("blocks"))


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id it is linked to, directly or through others) and n_links.

    Two documents are linked if the Jaccard similarity of their sets of five-word runs is at least
    ``similarity``.  ``n_links`` counts the documents linked to this one, exact copies included.
    Documents with equal sets are handled as one, so groups of copies cost one comparison.  Documents
    without words, also null ones, are linked to nothing, and a null doc_id has no class.  Rows that
    repeat a doc_id share one class.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(_sketches(documents.where("doc_id is not null"), matched_depth(similarity, target_recall)))
    texts = sketches.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n")
    )
    texts = checkpointed(texts)
    # one sketch for each different text
    different = checkpointed(
        sketches.join(texts.withColumnRenamed("first", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
    )
    branches = different.select(F.explode("branches").alias("branch"), "doc_id", "signature")
    large = branches.groupBy("branch").count().where(F.col("count") > BLOCK_DOCUMENTS)
    large = checkpointed(large.select("branch", F.ceil(F.col("count") / BLOCK_DOCUMENTS).cast("int").alias("blocks")))
    dealt = _in_blocks(branches, "branch", broadcast_if_small(large)).select("block", "doc_id", "signature")
    links = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_family_links, "a long, b long")
    families = checkpointed(connected_components(links))

    members = families.join(texts.select(F.col("first").alias("node"), "copies", "n"), "node").withColumnRenamed("node", "doc_id")
    members = _in_blocks(members, "component", _family_blocks(members)).select("doc_id", "copies", "block", "side")
    listed = _shingle_sets(documents.join(families.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"))
    rows = listed.join(members, "doc_id").select("block", "doc_id", "side", "copies", "shingles")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, similarity)

    compared = rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "doc_id long, links long, root long")
    compared = checkpointed(compared)
    classes = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("doc_id").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")

    by_text = texts.join(linked.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_a", "set_b",
        F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = sketches.select("doc_id", "set_a", "set_b").join(by_text, ["set_a", "set_b"])
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    out = documents.select("doc_id").join(found, "doc_id", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """The distinct runs of five words of every document."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, begin = shingles(batch.column("text"))
            sets = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))], ["doc_id", "shingles"]
            )

    return documents.select("doc_id", "text").mapInArrow(listed, "doc_id long, shingles array<long>")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents without the near-duplicates of others: of each class the smallest doc_id stays.

    Of rows with the same doc_id and text one stays, and so of rows without a doc_id and with the same text.
    """
    classes = near_duplicate_classes(documents, similarity)
    gone = checkpointed(classes.where("class_id != doc_id").select("doc_id").distinct())
    kept = documents.join(broadcast_if_small(gone), "doc_id", "left_anti").select(documents.columns)
    repeated = documents.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated"))
    repeated = checkpointed(repeated)
    if repeated.isEmpty():
        return kept
    repeated, same = broadcast_if_small(repeated), F.col("doc_id").eqNullSafe(F.col("_repeated"))
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)
