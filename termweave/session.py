"""Session helpers: a local session for development and shared work folders.

Intermediate results that must survive executor loss are written under the
folder the cluster names in ``spark.checkpoint.dir``.  When that setting is
missing (local development and tests) a private folder is created once per
process and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: str | None = None


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "termweave") -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one is made only when none is set."""
    global _LOCAL_ROOT
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="termweave-")
    sc.setCheckpointDir(_LOCAL_ROOT)
    return _LOCAL_ROOT


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared root.

    ``termweave.warehouse`` overrides the root; otherwise the checkpoint
    folder is used.  The name carries a time stamp and a random suffix so
    that concurrent or repeated runs never share files.
    """
    root = spark.conf.get("termweave.warehouse", None) or checkpoint_root(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(time.time()))
    return f"{root.rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
