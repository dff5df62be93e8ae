"""Approximate counting structures built from grouped counts.

Count-min sketch: ``depth`` rows of ``width`` counters. Each item adds to one counter
per row, chosen by a seeded hash; an item's estimate is the minimum of its counters.
With ``width = ceil(e / eps)`` and ``depth = ceil(ln(1 / delta))`` the estimate exceeds
the true count by at most ``eps * N`` with probability ``1 - delta``, and is never low.

The sketch is a ``groupBy(row, bucket).count()`` - a table of at most
``depth * width`` rows whatever the data size - so broadcasting it is safe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def _cells(df: DataFrame, item: str, depth: int, width: int, seed: int) -> DataFrame:
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    return (df.select(item, F.explode(rows).alias("_row"))
            .withColumn("_bucket", F.pmod(F.xxhash64(F.col("_row") + F.lit(seed), F.col(item)), F.lit(width))))


def count_min_sketch(df: DataFrame, item: str, eps: float = 0.001, delta: float = 0.01,
                     seed: int = 1) -> DataFrame:
    """The sketch table ``(_row, _bucket, _count)``."""
    depth, width = sketch_shape(eps, delta)
    return _cells(df, item, depth, width, seed).groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_count"))


def count_min_estimates(df: DataFrame, item: str, eps: float = 0.001, delta: float = 0.01,
                        seed: int = 1, name: str = "est_count") -> DataFrame:
    """Estimated count for every distinct item of ``df``."""
    depth, width = sketch_shape(eps, delta)
    sketch = count_min_sketch(df, item, eps, delta, seed)
    items = _cells(df.select(item).distinct(), item, depth, width, seed)
    return (items.join(F.broadcast(sketch), ["_row", "_bucket"])
            .groupBy(item).agg(F.min("_count").alias(name)))
