"""Pairs of (job, DuckDB SQL) that must return the same rows."""

from __future__ import annotations

from termweave.plans import counts, databases, indexed_search, ontology, records, search, text_mapping
from termweave.plans import duckdb_sql as Q

# name: (job, sql, sorted_by) -- sorted_by names a column the job's rows must be ordered by
CASES = {
    "refresh_search_database": (databases.refresh_search_database, Q.LABELS_WITH_COUNTS_SQL, None),
    "search_gain_over_keywords": (search.search_gain_over_keywords, Q.GAIN_OVER_KEYWORDS_SQL, None),
    "iri_to_curie": (ontology.iri_to_curie, Q.IRI_TO_CURIE_SQL, None),
    "normalize_identifier_lists": (ontology.normalize_identifier_lists, Q.NORMALIZED_EDGE_OBJECTS_SQL, None),
    "curie_to_iri": (ontology.curie_to_iri, Q.CLASS_IRIS_SQL, None),
    "countable_terms": (ontology.countable_terms, Q.COUNTABLE_TERMS_SQL, None),
    "extract_term_labels": (ontology.extract_term_labels, Q.TERM_LABELS_SQL, None),
    "extract_exact_synonyms": (ontology.extract_exact_synonyms, Q.EXACT_SYNONYMS_SQL, None),
    "extract_cross_references": (ontology.extract_cross_references, Q.CROSS_REFERENCES_SQL, None),
    "ontology_version": (ontology.ontology_version, Q.ONTOLOGY_VERSION_SQL, None),
    "shared_synonyms": (ontology.shared_synonyms, Q.SHARED_SYNONYMS_SQL, None),
    "extract_asserted_edges": (ontology.extract_asserted_edges, Q.ASSERTED_EDGES_SQL, None),
    "extract_entailed_edges": (ontology.extract_entailed_edges, Q.ENTAILED_EDGES_SQL, None),
    "compute_subclass_closure": (ontology.compute_subclass_closure, Q.SUBCLASS_CLOSURE_SQL, None),
    "direct_parents": (ontology.direct_parents, Q.DIRECT_PARENTS_SQL, None),
    "multi_parent_terms": (ontology.multi_parent_terms, Q.MULTI_PARENT_TERMS_SQL, None),
    "term_depth": (ontology.term_depth, Q.TERM_DEPTH_SQL, None),
    "term_descendant_counts": (ontology.term_descendant_counts, Q.TERM_DESCENDANT_COUNTS_SQL, None),
    "subclass_cycles": (ontology.subclass_cycles, Q.SUBCLASS_CYCLES_SQL, None),
    "orphan_terms": (ontology.orphan_terms, Q.ORPHAN_TERMS_SQL, None),
    "dangling_edges": (ontology.dangling_edges, Q.DANGLING_EDGES_SQL, None),
    "universal_restriction_fillers": (ontology.universal_restriction_fillers, Q.UNIVERSAL_RESTRICTION_FILLERS_SQL, None),
    "subclass_restrictions": (ontology.subclass_restrictions, Q.SUBCLASS_RESTRICTIONS_SQL, None),
    "asserted_disease_locations": (ontology.asserted_disease_locations, Q.ASSERTED_LOCATIONS_SQL, None),
    "inherited_disease_locations": (ontology.inherited_disease_locations, Q.INHERITED_LOCATIONS_SQL, None),
    "select_best_mappings": (counts.select_best_mappings, Q.BEST_MAPPINGS_SQL, None),
    "split_multi_term_mappings": (counts.split_multi_term_mappings, Q.SPLIT_MAPPINGS_SQL, None),
    "mapping_instances": (counts.mapping_instances, Q.MAPPING_INSTANCES_SQL, None),
    "direct_mapping_counts": (counts.direct_mapping_counts, Q.DIRECT_MAPPING_COUNTS_SQL, None),
    "inherited_mapping_counts": (counts.inherited_mapping_counts, Q.INHERITED_MAPPING_COUNTS_SQL, None),
    "compute_mapping_counts": (counts.compute_mapping_counts, Q.MAPPING_COUNTS_SQL, None),
    "mapping_counts_per_ontology": (counts.mapping_counts_per_ontology, Q.MAPPING_COUNTS_PER_ONTOLOGY_SQL, None),
    "unresolvable_mappings": (counts.unresolvable_mappings, Q.UNRESOLVABLE_MAPPINGS_SQL, None),
    "mapping_score_histogram": (counts.mapping_score_histogram, Q.SCORE_HISTOGRAM_SQL, None),
    "labels_with_counts": (counts.labels_with_counts, Q.LABELS_WITH_COUNTS_SQL, None),
    "exclude_eqtl_records": (records.exclude_eqtl_records, Q.EXCLUDE_EQTL_SQL, None),
    "clean_publication_ids": (records.clean_publication_ids, Q.CLEAN_PMID_SQL, None),
    "ingest_study_records": (records.ingest_study_records, Q.INGEST_RECORDS_SQL, None),
    "upsert_study_records": (records.upsert_study_records, Q.UPSERT_RECORDS_SQL, None),
    "duplicate_study_records": (records.duplicate_study_records, Q.DUPLICATE_RECORDS_SQL, None),
    "build_references_table": (records.build_references_table, Q.REFERENCES_SQL, None),
    "update_references_incremental": (records.update_references_incremental, Q.REFERENCES_SQL, None),
    "records_per_publication": (records.records_per_publication, Q.RECORDS_PER_PUBLICATION_SQL, None),
    "mapping_coverage_by_batch": (records.mapping_coverage_by_batch, Q.COVERAGE_BY_BATCH_SQL, None),
    "unmapped_records": (records.unmapped_records, Q.UNMAPPED_RECORDS_SQL, None),
    "search_exact_term": (search.search_exact_term, Q.SEARCH_EXACT_SQL, "RecordID"),
    "search_with_direct_subclasses": (search.search_with_direct_subclasses, Q.SEARCH_DIRECT_SQL, "RecordID"),
    "search_with_all_subclasses": (search.search_with_all_subclasses, Q.SEARCH_ALL_SQL, "RecordID"),
    "search_mode_counts": (search.search_mode_counts, Q.SEARCH_MODE_COUNTS_SQL, None),
    "run_example_queries": (search.run_example_queries, Q.EXAMPLE_QUERIES_SQL, None),
    "search_indexed_database": (indexed_search.search_indexed_database, Q.EXAMPLE_QUERIES_SQL, None),
    "search_records_batch": (search.search_records_batch, Q.SEARCH_REQUESTS_SQL, None),
    "term_lookup_by_text": (search.term_lookup_by_text, Q.TERM_LOOKUP_SQL, None),
    "search_records_by_label": (search.search_records_by_label, Q.SEARCH_BY_LABEL_SQL, "RecordID"),
    "records_by_cross_reference": (search.records_by_cross_reference, Q.RECORDS_BY_XREF_SQL, "RecordID"),
    "records_by_disease_location": (search.records_by_disease_location, Q.RECORDS_BY_LOCATION_SQL, "RecordID"),
    "search_results_with_publications": (search.search_results_with_publications, Q.SEARCH_WITH_PUBLICATIONS_SQL, None),
    "records_per_top_level_branch": (search.records_per_top_level_branch, Q.TOP_LEVEL_BRANCH_SQL, None),
    "search_requests_by_branch": (search.search_requests_by_branch, Q.REQUESTS_BY_BRANCH_SQL, None),
    "mappings_by_branch": (counts.mappings_by_branch, Q.MAPPINGS_BY_BRANCH_SQL, None),
    "closure_vs_entailment": (ontology.closure_vs_entailment, Q.CLOSURE_VS_ENTAILMENT_SQL, None),
    "mapping_candidate_terms": (text_mapping.mapping_candidate_terms, Q.MAPPING_CANDIDATES_SQL, None),
}
