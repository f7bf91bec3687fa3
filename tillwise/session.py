"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on.  ``requireAllClusterKeysForCoPartition`` is off
# so that lines and headers hash-partitioned by order key alone can be joined
# on (source_db, order_key) without a second shuffle, and the check roll-up
# reuses the same partitioning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams that keep a state for each order hold it on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.requireAllClusterKeysForCoPartition",
                "spark.sql.session.timeZone"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, the same in every application.

    It is the cluster's ``spark.checkpoint.dir`` itself, not the random
    sub-folder that Spark makes below it for each application, so a later run
    finds what an earlier one stored.  Only a local session without that
    setting gets a fresh folder of its own (as in tests); on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured and sc.getCheckpointDir():
        configured = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tillwise-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_folder(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A sub-folder of the shared work folder for one job's stored output.

    With ``source`` (the input folder) the sub-folder is keyed by it, so runs
    over different inputs never share stored state.
    """
    if source is None:
        return os.path.join(work_dir(spark), name)
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), name, digest)
