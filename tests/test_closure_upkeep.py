"""An updated closure equals one computed anew, after random edits of a made-up graph with cycles."""

from __future__ import annotations

import random

from termweave.operators import closure_upkeep


def plain_closure(edges):
    """Distances by breadth-first search from every node."""
    up = {}
    for s, o in edges:
        up.setdefault(s, set()).add(o)
        up.setdefault(o, set())
    out = set()
    for start in up:
        distance, level = {start: 0}, [start]
        while level:
            level = [o for s in level for o in up[s] if o not in distance and not distance.update({o: distance[s] + 1})]
        out |= {(start, o, d) for o, d in distance.items()}
    return out


def test_updates_equal_a_new_computation(spark):
    rng = random.Random(8)
    edges = {(f"t{i}", f"t{rng.randrange(max(i - 9, 0), i)}") for i in range(1, 60) for _ in range(2)}
    edges |= {("t3", "t30"), ("t30", "t50"), ("self", "self"), ("lone", "t1")}  # cycles, and a node of its own
    schema = "Subject string, Object string"
    closure = spark.createDataFrame(sorted(plain_closure(edges)), f"{schema}, min_distance int")
    for step in range(3):
        removed = set(rng.sample(sorted(edges), 12 if step < 2 else 0)) | {("self", "self"), ("lone", "t1")} if step else set()
        edges = (edges - removed) | {(f"t{rng.randrange(70)}", f"t{rng.randrange(70)}") for _ in range(4 * (step < 2))}
        updated = closure_upkeep.updated_closure(closure, spark.createDataFrame(sorted(edges), schema))
        assert {tuple(r) for r in updated.collect()} == plain_closure(edges)
        changes = {tuple(r)[:2] for r in closure_upkeep.closure_changes(closure, updated).collect()}
        before, after = ({tuple(r) for r in c.collect()} for c in (closure, updated))
        assert changes == {r[:2] for r in before ^ after}
        closure = updated
