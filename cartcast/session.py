"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; outputs go below it
unless ``spark.cartcast.outputDir`` names another shared folder. Only a local-mode
session without either setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cartcast.outputDir"


def build_session(app_name: str = "cartcast", master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the log's semantics rely on.

    The log's hours carry no zone; they are read as UTC so that timestamps shown to
    users equal the delivered strings.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a private folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    private = tempfile.mkdtemp(prefix="cartcast-checkpoint-")
    sc.setCheckpointDir(private)
    return sc.getCheckpointDir() or private


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, "cartcast-output")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared output root."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def remove_output(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_output_dir` named in this run, once nothing reads it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
