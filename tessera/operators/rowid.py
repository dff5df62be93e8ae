"""Consecutive row ids in a required order, without a single-partition window.

1. Range-partition and sort by the order columns, and *checkpoint* the result, so
   the partition boundaries are fixed once (a second sampling pass could cut the
   ranges differently).
2. Count rows per partition (one small row per partition) and turn the counts
   into starting offsets.
3. Number rows inside each partition from ``monotonically_increasing_id`` (its low
   33 bits are the row's position within its partition) and add the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root


def add_row_id(df: DataFrame, order: list[Column], name: str = "row_id",
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (ties broken arbitrarily but stably)."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    fixed = sorted_df.checkpoint(eager=True)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_pid", "_offset")
    # one row per partition: bounded by the partition count, safe to broadcast
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
            .drop("_pid", "_pos", "_offset"))
