"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "railpulse", shuffle_partitions: int = 8) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    Times are bucketed in UTC, adaptive execution re-plans shuffles at run time
    (coalescing small partitions, splitting skewed join partitions) and the web
    UI stays off.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.parquet.aggregatePushdown", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext) is used as it is. Only a local session may have none: a fresh
    temporary folder is then made and registered. On a cluster, whose machines
    don't share such a folder, this raises a ``ValueError``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="railpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/railpulse/{job}/{uuid.uuid4().hex}"


def pin_utc(spark: SparkSession) -> None:
    """Make the session read and write times in UTC, as every bucket here is UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
