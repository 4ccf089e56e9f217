"""Session helpers: working folders and a local session for tests and scripts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(
    app: str = "vellum", cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session from the cluster's own configuration instead;
    every job in this package only reads settings from the session it is given.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that jobs use for checkpoints and derived tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session uses a folder under its SQL warehouse; on a
    cluster that folder may lie on one machine, so there the setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # The context appends a random child folder; its parent is the root.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_vellum_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` through the session's Hadoop configuration."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, name, length, modified`` of every file of a stored table, at any depth, listed without reading them.

    ``name`` is the path as a scan of the table gives it in ``_metadata.file_path``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", F.col("_metadata.file_path").alias("name"), "length", F.col("modificationTime").alias("modified"))


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of all files of the given tables.

    Derived tables are kept under this digest, so a changed source never reuses a
    table built from an older copy, however deep the changed file lies.
    """
    digest = hashlib.sha1()
    for path in paths:
        mark = F.xxhash64("path", "length", "modified").cast("decimal(38, 0)")
        digest.update(repr((path, *stored_files(spark, path).agg(F.count("*"), F.sum(mark)).first())).encode())
    return digest.hexdigest()[:16]
