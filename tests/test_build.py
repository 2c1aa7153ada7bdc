"""The database build: every table written, edge tables not swapped, reruns replace instead of append."""

from __future__ import annotations

import tempfile
from termweave.plans.context import Inputs

TABLES = (
    "records_metadata", "records_references", "records_mappings", "mapping_counts", "version_info",
    "XFO_edges", "XFO_entailed_edges", "XFO_synonyms", "XFO_dbxrefs", "XFO_labels", "XFO_version", "XFO_terms",
)


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_all_records_come_with_the_ontology_tables_already_derived(spark, small_dir):
    whole, none = Inputs(spark, small_dir), Inputs(spark, small_dir, {"study_records": "false"})
    closure = none.closure_numbers
    assert none.references.isEmpty() and none.current_records.isEmpty()
    later = none.with_all_records()
    assert later.closure_numbers is closure
    assert later.references.count() == whole.references.count() > 0
    assert later.current_records.count() == whole.current_records.count() > 0
