"""Keyed aggregates.

All of these are ``groupBy().agg()`` plans, so Spark combines map-side before the
shuffle: a hot key costs one partial row per input partition, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_and_sum(df: DataFrame, keys: list[str] | str, value: str,
                  count_name: str = "orders", sum_name: str = "total_price") -> DataFrame:
    """Rows and the sum of ``value`` per key (the sum is ``bigint`` for integral values)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum(value).alias(sum_name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def average_by_key(df: DataFrame, key: str, value: str, truncate: bool = False,
                   name: str = "average") -> DataFrame:
    """Mean per key. ``truncate=True`` gives the integer form (sum div count)."""
    if truncate:
        avg = F.expr(f"sum({value}) div count({value})")
    else:
        avg = F.avg(value)
    return df.groupBy(key).agg(avg.alias(name))


def sorted_values_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Value list per key, sorted ascending (deterministic, unlike arrival order).

    The list is the result itself, so its size is the group size; use it only where
    the list is what the caller wants."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def concat_by_key(df: DataFrame, key: str, value: str, order_by: str, sep: str = "",
                  name: str = "joined") -> DataFrame:
    """Count and concatenation of strings per key in a required order."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {order_by})").alias(name))


def share_of_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``col / sum(col)`` over all rows. The total is one number, computed by a
    partial aggregate and used as a literal, so no single-partition window is needed."""
    total = df.agg(F.sum(col)).collect()[0][0]
    share = F.col(col) / F.lit(total) if total else F.lit(None).cast("double")
    return df.withColumn(name, share)


def grand_total(df: DataFrame, value: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("orders"),
                  F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total_price"))


def weekday_name(ts: Column) -> Column:
    """Three-letter lower-case weekday of a timestamp (session time zone)."""
    return F.element_at(F.array(*[F.lit(d) for d in ("sun", "mon", "tue", "wed", "thu", "fri", "sat")]),
                        F.dayofweek(ts))
