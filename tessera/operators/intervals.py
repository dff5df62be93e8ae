"""Merging intervals that touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(rows: DataFrame, by: list[str], gap: int, sums: tuple[str, ...] = ()) -> DataFrame:
    """Join the intervals ``first`` to ``last`` of equal ``by`` columns (nulls are equal) that overlap or
    lie at most ``gap`` apart; the columns ``sums`` are added up.

    Intervals can be merged in any order and grouping: parts merged before give the same result. So
    the rows of one key can be merged in slices first, and only their few results together."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (rows.withColumn("_begins", F.coalesce(F.col("first") > reach + gap, F.lit(True)).cast("long"))
                .withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*by, "_number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums]).drop("_number"))
