"""Loading the platform's raw tables.

Every table is stored as ``<data_dir>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .session import prepare

TABLES = (
    "order_feed", "click_feed", "text_lines", "access_log", "students", "student_cells",
    "score_lines", "labelled_docs", "libsvm_lines", "rating_lines", "edge_lines", "tag_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read a table. ``spread=True`` is for inputs whose per-row work is heavy (JSON,
    regexes, tokenising): see :func:`spread_small_input`."""
    prepare(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_small_input(df) if spread else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table is read as many splits and this is a no-op; a file stored as a single
    row group is read by one task, so its rows are dealt round-robin to all cores before
    the expensive per-row parsing."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
