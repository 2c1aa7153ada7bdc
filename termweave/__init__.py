"""termweave: ontology-aware search and analytics as Spark DataFrame jobs.

The package maps study records to ontology terms, extracts term, synonym and
hierarchy tables from ontology triples, computes subclass closures and
inherited attributes, counts records per term, and finds records by a term or
its descendants.  Every operator is a lazy DataFrame transformation; jobs in
``termweave.plans`` bind them to tables read from a folder of Parquet files.
"""

__all__ = ["session"]
