"""Joins for skewed keys and positional pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rowid import add_row_id


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int = 16, how: str = "inner",
                hot_keys: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` where a few key values hold a large share of ``big``.

    Rows of ``big`` with a hot key get a random salt in ``[0, salts)``; the matching
    rows of ``small`` are replicated once per salt, so a hot key's work spreads over
    ``salts`` tasks. Cold keys keep salt 0 and are not replicated. ``hot_keys``
    (one column ``key``) defaults to keys holding more than 1/(4 * salts) of ``big``,
    found with a grouped count."""
    if hot_keys is None:
        total = big.count()
        hot_keys = (big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > F.lit(total / (4.0 * salts))).select(key))
    hot = hot_keys.withColumn("_hot", F.lit(True))
    # the hot-key table holds at most 4 * salts keys: safe to broadcast
    b = (big.join(F.broadcast(hot), key, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.floor(F.rand(17) * salts)).otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    s = (small.join(F.broadcast(hot), key, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                        .otherwise(F.array(F.lit(0)))))
         .drop("_hot"))
    return b.join(s, [key, "_salt"], how).drop("_salt")


def zip_rows(left: DataFrame, right: DataFrame, left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its order);
    rows beyond the shorter side are dropped."""
    a = add_row_id(left, left_order, name="_i")
    b = add_row_id(right, right_order, name="_i")
    return a.join(b, "_i").drop("_i")


def sliding_blocks(df: DataFrame, order: list[Column], value: str, size: int, step: int = 1) -> DataFrame:
    """Blocks of ``size`` consecutive rows (in ``order``) starting every ``step`` rows,
    as ``(block, values)``; no block when there are fewer than ``size`` rows. Each row is
    copied into the at most ``size / step`` blocks that contain it, and each block
    collects exactly ``size`` values."""
    numbered = add_row_id(df, order, name="_i").select("_i", value)
    starts = F.filter(F.sequence(F.greatest(F.col("_i") - size + 1, F.lit(1)), F.col("_i")),
                      lambda s: (s - 1) % step == 0)
    placed = numbered.select(F.explode(starts).alias("block"), "_i", value)
    blocks = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("_i", value))).alias("_v"),
                                         F.count(F.lit(1)).alias("_n"))
    return blocks.where(F.col("_n") == size).select("block", F.col(f"_v.{value}").alias("values"))
