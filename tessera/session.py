"""Session defaults and the shared work folder.

Jobs that write intermediate or result tables (quarantine folders, key-value stores,
stream checkpoints) put them under one *work root*. On a cluster that root is the
shared folder named by ``spark.checkpoint.dir``; it is only filled in here when the
session leaves it unset (local runs and tests), and then it points under the SQL
warehouse folder, never a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes:
    UTC session time, adaptive execution with skew-join splitting, Arrow transfer."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job relies on to a session someone else built."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; if the session has none, a folder under the
    warehouse location is used (and given to the context for ``checkpoint()``)."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        # The setting cannot change once the context runs; the same folder is derived
        # from the warehouse location on every call and handed to the context instead.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        root = os.path.join(warehouse, "_tessera_work")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the work root."""
    return os.path.join(work_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
