"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every marquee job relies on; a cluster deployment passes the same
# values through spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state (one row per page or movie) lives in RocksDB, off the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "marquee",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The web UI stays off: batch jobs do not need it and it opens a port.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor can reach.  Only when it is unset (local runs and tests) is
    a folder under the session's warehouse directory chosen and registered as
    the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marquee_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the shared work root for one run."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
