"""Session settings and the shared working area for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC time, adaptive execution (skew splits, partition
# coalescing) and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "riskloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). Where neither is
    set, the session's warehouse directory, which a cluster places on shared storage, hosts
    a ``_checkpoints`` folder that is then registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working area, e.g. ``work_path(spark, 'clean', 'loans')``."""
    return "/".join([checkpoint_root(spark), "riskloom", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the working area (for per-run outputs such as models)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end (its success marker is there)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes when a table's files do (names, sizes or times); reads no content."""
    files = spark.read.format("binaryFile").load(path)
    row = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scanned table that has fewer splits than the cluster has cores over all cores.

    Only a table of a few splits is ever shuffled; a larger one keeps the splits of its scan.
    ``df`` must be a scan with row-wise steps, whose splits are known without running it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
