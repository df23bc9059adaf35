"""Spark session settings and the shared folder for lineage cuts and scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every contrail job expects: a fixed session zone, adaptive execution that sizes
# shuffle partitions at run time (about 128 MB each, so they fit executor memory without
# spilling) and splits skewed join partitions, and scan splits of 256 MB.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "contrail", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `master` is only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir, also used for checkpoint().

    When the session names none and runs in local mode, a fresh folder is made
    and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="contrail-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's tables."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def file_system(spark: SparkSession, path: str):
    """Hadoop's class of paths, and the file system that `path` is on (local, HDFS or an object store)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop, hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    hadoop, files = file_system(spark, path)
    return files.exists(hadoop(path))


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """When the file or folder at `path` last changed, its files and their bytes; None where there is nothing."""
    hadoop, files = file_system(spark, path)
    if not files.exists(hadoop(path)):
        return None
    content = files.getContentSummary(hadoop(path))
    return files.getFileStatus(hadoop(path)).getModificationTime(), content.getFileCount(), content.getLength()


@contextmanager
def scratch_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """`rows` written once to a new folder under the shared one and read from there; the folder goes at the end.

    Whatever is computed from the table must be complete by then.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop, files = file_system(spark, path)
        files.delete(hadoop(path), True)
