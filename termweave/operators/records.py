"""Study records: cleanup, current versions, duplicates and cited publications.

The raw dump holds one row per record per snapshot.  Aggregations keyed by
record id or publication id use partial (map-side) aggregation only, so a
single id holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.functions.text import publication_id
from termweave.operators.materialize import checkpointed
from termweave.sources import sinks

EXPRESSION_STUDY_MARK = "eqtl-a"
UNKNOWN_PMIDS = ("nan", "0")
CURRENT_COLUMNS = ("id", "trait", "pmid", "sample_size", "updated_at", "fetched_at")


def without_expression_studies(records: DataFrame) -> DataFrame:
    """Rows whose id does not contain 'eqtl-a' (null ids are dropped too)."""
    return records.where(~F.col("id").contains(EXPRESSION_STUDY_MARK))


def with_clean_pmid(records: DataFrame) -> DataFrame:
    """Replace the float pmid by its string id, keeping column order."""
    return records.withColumn("pmid", publication_id(F.col("pmid")))


def ingest(records: DataFrame) -> DataFrame:
    """The metadata table: expression studies dropped, pmid cleaned, all rows kept."""
    return with_clean_pmid(without_expression_studies(records))


def version_order(columns) -> Column:
    """Ordering struct of versions; its ``max`` is the version that wins.

    Newest updated_at, then newest fetched_at.  Remaining ties (rows of one
    snapshot time that still differ) go to set values over nulls, a known
    pmid over 'nan' or '0', then the greater value, column by column.
    """
    fields = [F.col("updated_at"), F.col("fetched_at")]
    for c in columns:
        if c in ("id", "updated_at", "fetched_at"):
            continue
        fields.append(F.col(c).isNotNull().alias(f"{c}__set"))
        if c == "pmid":
            fields.append((~F.col(c).isin(*UNKNOWN_PMIDS)).alias("pmid__known"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def current_records(records: DataFrame, columns=CURRENT_COLUMNS) -> DataFrame:
    """One row per record id: the newest version, plus version_count.

    ``max`` over the ordering struct picks the newest version
    deterministically; it is a partial aggregate, so hot ids are combined
    map-side before the shuffle.
    """
    kept = ingest(records)
    agg = kept.groupBy("id").agg(F.max(version_order(columns)).alias("v"), F.count(F.lit(1)).alias("version_count"))
    return agg.select(*[F.col("id") if c == "id" else F.col(f"v.{c}").alias(c) for c in columns], "version_count")


def merged_versions(parts: DataFrame, columns=CURRENT_COLUMNS) -> DataFrame:
    """One row per id from several :func:`current_records` results over different rows."""
    agg = parts.groupBy("id").agg(F.max(version_order(columns)).alias("v"), F.sum("version_count").alias("version_count"))
    return agg.select(*[F.col("id") if c == "id" else F.col(f"v.{c}").alias(c) for c in columns], "version_count")


def merge_current(state: DataFrame, batch: DataFrame, batch_name: str, columns=CURRENT_COLUMNS) -> DataFrame:
    """Fold the rows of one named batch into a current-records table.

    ``state`` has ``columns``, version_count and ``batch_rows``, the number of rows each batch held for
    the id.  The newest version wins (updated_at, then fetched_at), and version_count is the sum over
    batches.  A batch merged again replaces its own entry, so replays and any order of batches give the
    same table, and a snapshot may be split over several batches.
    """
    incoming = current_records(batch, columns).select(
        F.col("id"),
        version_order(columns).alias("new"),
        F.create_map(F.lit(batch_name), F.col("version_count").cast("long")).alias("new_rows"),
    )
    known = state.select("id", version_order(columns).alias("old"), "batch_rows")
    both = known.join(incoming, "id", "full")
    none = F.create_map().cast("map<string,bigint>")
    others = F.map_filter(F.coalesce("batch_rows", none), lambda name, _: name != batch_name)
    # a batch that no longer holds the id keeps its entry: rows are never taken back
    rows = F.when(F.col("new_rows").isNull(), F.col("batch_rows")).otherwise(F.map_concat(others, F.col("new_rows")))
    merged = both.select("id", F.greatest("old", "new").alias("v"), rows.alias("batch_rows"))
    return merged.select(
        *[F.col("id") if c == "id" else F.col(f"v.{c}").alias(c) for c in columns],
        F.aggregate(F.map_values("batch_rows"), F.lit(0).cast("long"), lambda n, rows: n + rows).alias("version_count"),
        "batch_rows",
    )


def upsert_snapshots(
    spark: SparkSession, batch: DataFrame, db_dir: str, batch_name: str, columns=CURRENT_COLUMNS
) -> DataFrame:
    """Merge ``batch`` into the current-records table of ``db_dir`` and publish a new version.

    ``batch_name`` names these rows for good: merging them again under this name changes nothing.
    Records and row counts are one table, so a version holds both or neither.
    """
    schema = current_records(batch, columns).schema.add("batch_rows", T.MapType(T.StringType(), T.LongType()))
    path = sinks.current_version(spark, db_dir, "current_records")
    state = spark.read.parquet(path) if path else spark.createDataFrame([], schema)
    new = sinks.write_table(merge_current(state, batch, batch_name, columns), db_dir, "current_records")
    return spark.read.parquet(new).drop("batch_rows")


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids with two or more rows, how many versions they have and which columns changed."""
    cols = records.columns
    names = sorted(c for c in cols if c != "id")

    def changed(c: str) -> Column:
        nonnull = F.count(F.col(c))
        return (~F.min(c).eqNullSafe(F.max(c))) | ((nonnull > 0) & (nonnull < F.count(F.lit(1))))

    agg = records.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct(*cols)).alias("distinct_versions"),
        F.array_compact(F.array(*[F.when(changed(c), F.lit(c)) for c in names])).alias("changed_columns"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "id",
        F.col("versions").cast("long"),
        F.col("distinct_versions").cast("long"),
        "changed_columns",
        "first_fetched",
        "last_fetched",
    )


def cited_pmids(records: DataFrame) -> DataFrame:
    """Distinct cleaned publication ids of kept records, unknown ids excluded."""
    return (
        ingest(records).select("pmid").where(~F.col("pmid").isin(*UNKNOWN_PMIDS)).distinct()
    )


def latest_publications(publications: DataFrame) -> DataFrame:
    """One publication row per pmid: latest fetched_at, ties by smallest title.

    A single partial aggregate: ``min_by`` with the key (newest first, then
    title) keeps one candidate per pmid and partition before the shuffle.
    """
    key = F.struct((-F.unix_micros(F.col("fetched_at"))).alias("newest"), F.col("title"))
    best = publications.groupBy("pmid").agg(
        F.min_by(F.struct("title", "journal", "abstract", "year", "url"), key).alias("p")
    )
    return best.select(
        "pmid",
        F.col("p.journal").alias("Journal"),
        F.col("p.title").alias("Title"),
        F.col("p.abstract").alias("Abstract"),
        F.col("p.year").alias("Year"),
        F.col("p.url").alias("URL"),
    )


def references(pmids: DataFrame, publications: DataFrame) -> DataFrame:
    """Article details of the given pmids; pmids without a publication are dropped."""
    return latest_publications(publications.join(pmids.select("pmid"), "pmid", "left_semi"))


def append_new_references(spark: SparkSession, table_path: str, pmids: DataFrame, publications: DataFrame) -> int:
    """Append details of ``pmids`` missing from the references table at ``table_path``.

    Existing rows are never rewritten; returns the number of rows appended
    (0 when every pmid is present already, so a rerun changes nothing).
    """
    existing = spark.read.parquet(table_path).select("pmid")
    missing = pmids.select("pmid").distinct().join(existing, "pmid", "left_anti")
    # materialised before the append, so the rows never depend on files being added
    added = checkpointed(references(missing, publications))
    n = added.count()
    if n:
        sinks.append_rows(added, table_path)
    return n


def record_batch(id_col: Column) -> Column:
    """The id up to, not including, its second '-' (the whole id with fewer)."""
    return F.substring_index(id_col, "-", 2)


def records_per_publication(current: DataFrame, refs: DataFrame) -> DataFrame:
    """(pmid, record_count, has_details) over current records with a known pmid.

    The count is a partial aggregate, so the publication cited by a large
    share of the records is combined map-side.
    """
    counts = (
        current.where(~F.col("pmid").isin(*UNKNOWN_PMIDS))
        .groupBy("pmid")
        .agg(F.count(F.lit(1)).cast("long").alias("record_count"))
    )
    known = refs.select("pmid", F.lit(True).alias("has_details"))
    return counts.join(known, "pmid", "left").select(
        "pmid", "record_count", F.coalesce("has_details", F.lit(False)).alias("has_details")
    )


def coverage_by_batch(current: DataFrame, mapped_ids: DataFrame) -> DataFrame:
    """(batch, records, mapped, coverage): share of current records with an accepted mapping."""
    flags = mapped_ids.select("id").distinct().withColumn("is_mapped", F.lit(1))
    rows = current.select("id").join(flags, "id", "left").withColumn("batch", record_batch(F.col("id")))
    agg = rows.groupBy("batch").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.coalesce(F.sum("is_mapped"), F.lit(0)).cast("long").alias("mapped"),
    )
    return agg.select("batch", "records", "mapped", (F.col("mapped") / F.col("records")).cast("double").alias("coverage"))
