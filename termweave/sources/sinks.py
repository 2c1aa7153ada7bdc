"""Table sinks: versioned Parquet tables of a search database and TSV exports.

A database folder holds one sub-folder per table.  Each write of a table
creates a new version folder ``v=<utc stamp>-<random>`` and readers take the
newest committed version, so rewriting a table replaces it as a whole for
every reader while no earlier file is deleted or overwritten in place.
Column names are cleaned on write: spaces are removed and ':' becomes '_'.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def clean_column_name(name: str) -> str:
    return name.replace(" ", "").replace(":", "_")


def with_clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(name)
    return sorted(out)


def version_stamp() -> str:
    """UTC time stamp with microseconds, from one clock reading, so later versions sort later."""
    now_ns = time.time_ns()
    seconds, rest = divmod(now_ns, 1_000_000_000)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{rest // 1000:06d}"


def write_table(
    df: DataFrame, db_dir: str, name: str, partition_by: list[str] | None = None, version: str | None = None
) -> str:
    """Write ``df`` as the new current version of table ``name``; returns the version path.

    ``version`` names the version explicitly (it must sort after earlier
    ones); by default it is a UTC time stamp with a random suffix.
    """
    if version is None:
        version = f"{version_stamp()}-{uuid.uuid4().hex[:8]}"
    path = f"{db_dir.rstrip('/')}/{name}/v={version}"
    writer = with_clean_names(df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*[clean_column_name(c) for c in partition_by])
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, version_path: str) -> None:
    """Add files with new rows to an existing table version (used for incremental updates)."""
    with_clean_names(df).write.mode("append").parquet(version_path)


def current_version(spark: SparkSession, db_dir: str, name: str) -> str | None:
    versions = _versions(spark, f"{db_dir.rstrip('/')}/{name}")
    return f"{db_dir.rstrip('/')}/{name}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, db_dir: str, name: str) -> DataFrame:
    """The newest committed version of table ``name``."""
    path = current_version(spark, db_dir, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name!r} in {db_dir}")
    return spark.read.parquet(path)


#: Values keep their outer spaces, and values with line ends or quotes are quoted.
TSV_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_tsv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a tab-separated export with a header line (all columns strings unless ``schema`` is given)."""
    reader = spark.read.options(**TSV_OPTIONS).option("multiLine", True)
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def export_tsv(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "none") -> None:
    """Write a tab-separated export with a header line into a new folder; ``read_tsv`` gives back the same values.

    ``compression`` names a codec for large exports, such as gzip.
    """
    writer = df.write.mode("errorifexists").options(**TSV_OPTIONS).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
