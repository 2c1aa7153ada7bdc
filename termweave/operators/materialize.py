"""Materialisation helpers: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.session import checkpoint_root

BROADCAST_MAX_ROWS = 1_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The result is a leaf of every later plan, so iterative jobs keep plans of
    constant size, and a lost executor recomputes nothing before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def round_result(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise one round of an iterative job; returns it with its row count.

    The round is computed once: cached while it is counted and written to the
    checkpoint folder, then read back from there as a leaf of later plans.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    # the count computes the round into the cache; the checkpoint files are then written from the cache
    out = cached.checkpoint(eager=False)
    n = out.count()
    cached.unpersist()
    return out, n


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is returned
    unchanged, leaving the join to a shuffle (and to adaptive execution).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
