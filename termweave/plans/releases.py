"""Stored ontology tables brought up to a new release of the ontology."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termweave.operators import closure_upkeep, hierarchy
from termweave.operators.materialize import checkpointed
from termweave.plans.context import Inputs
from termweave.sources import sinks

CLOSURE = "subclass_closure"


def store_closure(inp: Inputs, db_dir: str) -> None:
    """Compute the subclass closure of the asserted edges and store it."""
    sinks.write_table(inp.closure, db_dir, CLOSURE)


def update_stored_closure(inp: Inputs, db_dir: str) -> DataFrame:
    """Bring the stored closure up to the asserted edges of ``inp``.

    Returns the changed pairs as (Subject, Object, previous_distance, distance), null where a pair is absent.
    Without changes nothing is written.
    """
    stored = sinks.read_current(inp.spark, db_dir, CLOSURE)
    current = closure_upkeep.updated_closure(stored, hierarchy.closure_input(inp.asserted))
    changes = checkpointed(closure_upkeep.closure_changes(stored, current))
    if not changes.isEmpty():
        sinks.write_table(current, db_dir, CLOSURE)
    return changes
